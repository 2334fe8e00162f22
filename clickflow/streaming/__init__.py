"""Structured Streaming monitors over the event topic."""
