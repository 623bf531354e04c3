"""Structured Streaming jobs that keep the fact, the feed sample and derived tables current."""
