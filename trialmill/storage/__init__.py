"""Storage for intermediate and published job results."""
