"""Building, replacing and querying the stored snapshot."""
