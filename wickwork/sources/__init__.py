"""Readers, writers and table abstractions."""
