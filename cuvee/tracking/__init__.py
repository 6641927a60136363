"""The run log and the model registry, stored as regular tables."""
