"""Change data capture (CDC): classifying changes, logging updates and maintaining a replica."""
