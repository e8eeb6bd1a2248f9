"""Event log serialization, validation and delivery quality metrics."""
