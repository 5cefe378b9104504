"""Readers of raw inputs and stored tables, and writers of results."""
