"""The batch report, its sections and the income exports."""
