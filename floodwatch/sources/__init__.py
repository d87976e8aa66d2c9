"""Readers, parsers and writers: capture text, live feeds, port catalogue, flow records."""
