"""Structured Streaming versions of the fact load and of the fetch monitors."""
