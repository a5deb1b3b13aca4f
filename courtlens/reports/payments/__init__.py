"""Reports on payments made in the residents' app."""
