"""Structured Streaming jobs that keep listener, play and story tables current."""
