"""Research activity over time."""
