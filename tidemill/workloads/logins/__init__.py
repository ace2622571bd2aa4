"""Login pipeline: relay an outbox to a topic and ingest the topic into tables."""
