"""Statistical models of the study panel. Spark reduces the data to small aggregates, which are solved on a single node."""
