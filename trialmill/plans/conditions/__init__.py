"""Condition counts that account for spelling variants in free-text condition names."""
