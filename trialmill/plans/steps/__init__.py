"""Individual steps of the core analysis, for inspecting intermediate results."""
