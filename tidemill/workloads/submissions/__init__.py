"""Sign-up form submissions: validation, deduplication by email and daily anomaly counts."""
