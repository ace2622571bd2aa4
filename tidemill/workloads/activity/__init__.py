"""Product usage analytics over session logs and daily device activity."""
