"""Graph analysis of handles that report the same issues."""
