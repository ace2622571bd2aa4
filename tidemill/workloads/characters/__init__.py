"""Catalogs of fictional characters, their species and their organizations."""
