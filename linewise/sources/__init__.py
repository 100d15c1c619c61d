"""Readers of text files and writers of text output."""
