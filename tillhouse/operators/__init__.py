"""Domain-independent DataFrame operators that are robust to heavy key skew."""
