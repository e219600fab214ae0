"""Structured Streaming jobs over app export files arriving in a folder."""
