"""Column-level parsers and helpers for the feed's text formats."""
