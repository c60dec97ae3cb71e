"""Yearbook: country x indicator x year statistics on Spark, from raw API pages to query results.

The library maintains four invariants:

1. Missing values stay null and are never filled with zero.
2. A metric is identified by its source, indicator code and dimension slice, never by the code alone.
3. Dimension slices are never merged silently; ambiguous input is reported or rejected.
4. Every value retains its provenance: run, source, unit and slice.
"""

__version__ = "0.1.0"
