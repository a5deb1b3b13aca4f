"""Data quality audits that detect missing, duplicated or incorrect data in the nightly tables."""
