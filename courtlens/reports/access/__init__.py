"""Reports on door access events: traffic, users, devices and contacts."""
