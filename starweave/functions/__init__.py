"""Column expressions: validity checks, similarity measures, hashes and error metrics."""
