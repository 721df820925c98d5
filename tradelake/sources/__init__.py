"""Readers, writers and payload decoders."""
