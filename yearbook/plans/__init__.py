"""Scalable query plan building blocks: bounded broadcasts, skew joins, ranking and materialization."""
