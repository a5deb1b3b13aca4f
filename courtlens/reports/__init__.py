"""Exact reports that supplement the nightly tables, organised by subject area."""
