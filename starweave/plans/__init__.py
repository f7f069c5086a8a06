"""Query plan helpers shared by the operators: scratch tables, skew-safe joins and ordering."""
