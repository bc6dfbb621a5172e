"""Readers for the review tables and parsers for the delivered text files."""
