"""Readers, writers and state persisted between runs."""
