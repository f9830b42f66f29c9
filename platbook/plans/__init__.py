"""Core transformations that build the ZIP slices, the ZIP catalog and the three output tables from record tables."""
