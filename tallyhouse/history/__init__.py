"""Change detection between releases, and the history tables that accumulate those changes."""
