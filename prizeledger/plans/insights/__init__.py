"""In-depth analyses of sponsors, cohorts, careers and competition."""
