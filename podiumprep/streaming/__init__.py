"""Structured Streaming jobs for the update feed and file deliveries."""
