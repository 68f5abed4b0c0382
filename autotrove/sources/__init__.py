"""Readers of the inputs and writers of the stored tables."""
