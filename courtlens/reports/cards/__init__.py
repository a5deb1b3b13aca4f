"""Reports on access cards and on device and credential grants."""
