"""Training, persistence, inference and inspection for home win models."""
