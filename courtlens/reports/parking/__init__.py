"""Reports on car parks: occupancy, stays, plates and fees."""
