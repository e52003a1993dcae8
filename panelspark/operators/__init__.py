"""Feed-agnostic DataFrame transformations, parameterized by keys, sort order and thresholds."""
