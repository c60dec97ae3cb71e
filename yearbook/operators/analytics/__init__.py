"""Statistics computed across all series and metrics of a run at once."""
