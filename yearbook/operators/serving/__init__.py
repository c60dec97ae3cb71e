"""Serving layer for dashboards and tools: labelled views, catalogs and searches over the active run."""
