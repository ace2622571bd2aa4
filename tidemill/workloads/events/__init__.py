"""User events: mergeable rollups, cohort retention, expiry and archival."""
