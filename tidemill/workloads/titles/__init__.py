"""Movie and TV catalog: cleaning and reporting by year, type and genre."""
