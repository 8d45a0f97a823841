"""Structured Streaming jobs over basic applicant records arriving as files."""

__all__ = [
]
