"""Dashboard marts for a single run: the metric catalog, long- and wide-format marts, and derived metrics."""
