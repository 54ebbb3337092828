"""Structured Streaming jobs over the sign-up topic."""
