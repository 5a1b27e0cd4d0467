"""Audit checks, cleaning steps, reports and the feed merge, as DataFrame transformations."""
