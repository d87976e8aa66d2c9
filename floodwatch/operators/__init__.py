"""Analyses over typed records: traffic breakdowns, flows, statistics and detection."""
