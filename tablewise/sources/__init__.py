"""Readers: typed tables, raw text feeds with quarantine, and generated data."""
