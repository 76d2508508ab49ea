"""Readers for the metric feeds."""
