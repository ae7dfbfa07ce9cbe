"""Structured Streaming: landing, parsing and running reports over event lines."""
