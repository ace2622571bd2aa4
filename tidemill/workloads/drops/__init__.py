"""CSV file-drop ingestion: filtering, publishing, archiving and inventory reporting."""
