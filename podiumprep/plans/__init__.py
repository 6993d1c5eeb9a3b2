"""Batch jobs for athlete entries and medal tallies, composed from the generic operators."""
