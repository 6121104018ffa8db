"""The core analysis: clean and profile an export, then answer four questions about it."""
