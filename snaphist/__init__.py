"""snaphist: turn periodic full snapshots of a price list into a queryable type 2 history.

The library is a set of DataFrame -> DataFrame operators (``operators``), column
functions (``functions``), readers and writers (``sources``, ``sinks``), batch jobs
and report queries (``plans``) and Structured Streaming jobs (``streaming``).
"""

__version__ = "0.1.0"
