"""Transform landed API pages into validated Silver rows, for all ingest runs at once."""
