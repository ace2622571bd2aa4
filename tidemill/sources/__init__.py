"""Sources and sinks: files, stored tables, message topics and relational databases."""
