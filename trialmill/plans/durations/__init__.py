"""Trial duration statistics that complement the mean, which is inflated by a long right tail."""
