"""End-to-end loads: read, clean, match, append, publish and report."""
