"""Court-level summaries and organisation hierarchy reports."""
