"""Readers: files of any format, lines of text, fetched URLs, messages."""
