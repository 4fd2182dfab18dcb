"""Standard reports on the roster, services and audit log tables."""
