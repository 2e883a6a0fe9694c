"""Readers for the raw message tables, in batch and streaming form."""
