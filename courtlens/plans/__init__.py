"""Nightly jobs that populate the dashboard result tables, and their orchestration."""
