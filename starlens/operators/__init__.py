"""Domain-agnostic DataFrame transformations that take columns and rules as arguments."""
