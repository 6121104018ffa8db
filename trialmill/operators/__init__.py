"""Domain-agnostic DataFrame operators.

All operators assume skewed data, where one key may account for a third of the rows. They aggregate
before shuffling, and send a key's rows to a single task only when the row count is bounded.
"""
