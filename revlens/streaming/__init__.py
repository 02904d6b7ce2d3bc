"""Structured Streaming jobs for comments and label changes that keep arriving."""
