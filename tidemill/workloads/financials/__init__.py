"""Annual financial statements, stored as one CSV file per company."""
