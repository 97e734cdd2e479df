"""Dashboard filters and views."""
