"""Read-only reports and models on top of the service's tables and feeds."""
