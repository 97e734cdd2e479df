"""Batch jobs that persist their output. Each can be safely interrupted and rerun at any point."""
