"""Price indexes, regressions and machine learning models."""
