"""Structured Streaming versions of the loads: staged inputs read as they land,
with checkpoints so a restart neither loses nor repeats work."""
