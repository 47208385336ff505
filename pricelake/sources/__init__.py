"""Readers that turn staged raw inputs (CSV text, JSON tick records, queue
messages) into typed-as-text rows with a declared schema."""
