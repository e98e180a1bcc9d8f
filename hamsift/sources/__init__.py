"""Readers and parsers that turn stored or raw input into message rows."""
