"""Domain-agnostic DataFrame operators for merges, skew handling, ranking and graph algorithms."""
