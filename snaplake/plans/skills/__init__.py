"""Reports on team skills and service coverage."""
