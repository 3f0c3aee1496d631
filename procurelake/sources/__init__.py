"""Readers and writers for landing files and stored tables."""
