"""Readers for the record tables, raw CSV feeds and saved models."""
