"""Structured Streaming jobs: speed views, stream counts, de-duplication, audits, shipping."""
