"""Readers: warehouse tables, text files and file listings."""
