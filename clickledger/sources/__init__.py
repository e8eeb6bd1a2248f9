"""Data sources and sinks: files, Kafka and result tables."""
