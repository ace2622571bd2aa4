"""Imports delimited by end markers, with an import ledger and freshness checks."""
