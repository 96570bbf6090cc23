"""Structured Streaming versions of the row checks and of the cut-off cascade."""
