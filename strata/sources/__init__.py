"""Table storage and file sources."""
