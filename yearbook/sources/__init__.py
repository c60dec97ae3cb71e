"""Data sources and sinks: input tables, the raw and Silver stores, the warehouse and CSV."""
