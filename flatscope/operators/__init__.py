"""Domain-independent DataFrame operators that stay distributed under data skew."""
