"""Operational health checks for the warehouse: settings validity and run completeness."""
