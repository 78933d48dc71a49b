"""Readers for tables, text lines and message-topic records."""
