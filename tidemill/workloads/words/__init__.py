"""Workloads for word lists, such as leaked passwords and dictionaries."""
