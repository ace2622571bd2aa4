"""Query execution and inspection: shared work folders, concurrent actions and plan checks."""
