"""Saved models: input signatures, serialization formats and batch scoring."""
