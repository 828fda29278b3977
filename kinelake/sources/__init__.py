"""Readers and decoders: tables, JSON request bodies and CSV recordings."""
