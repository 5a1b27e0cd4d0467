"""Readers of trip tables and delivered trip files; the report CSV writer."""
