"""Structured Streaming jobs that incrementally update tables and metrics as data arrives.

Updates can arrive weeks late and duplicates months apart, so no job uses a watermark. Results do
not depend on batch boundaries, arrival order or restarts.
"""
