"""DataFrame-to-DataFrame transformations. Monetary amounts stay decimal throughout."""
