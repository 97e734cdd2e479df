"""Row-level parsing and cleaning of the exports."""
