"""Parsers that convert captured responses and saved files into typed rows."""
