"""Network analysis: condition co-occurrence, collaboration networks and trial similarity."""
