"""Data quality checks, reconciliations and diffs between exports."""
