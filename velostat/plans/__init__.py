"""Runnable jobs: each reads the trip tables of a data folder and returns its result."""
