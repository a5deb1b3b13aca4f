"""Validation and parsing of raw rows into access events, parking stays, payments and courts."""
