"""Process the feed of changes posted after an export."""
