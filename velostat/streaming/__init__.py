"""Structured Streaming jobs over the ride-message feed."""
