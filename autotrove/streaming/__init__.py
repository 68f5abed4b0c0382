"""Structured Streaming versions of the cleaning, alerting and sighting-feed jobs."""
