"""Readers and writers for the text formats the jobs consume and produce."""
