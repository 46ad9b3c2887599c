"""tunestar: dimensional ETL for a music streaming service on Apache Spark.

The library turns a song catalog and a listening-activity log into a star
schema (one play fact, users/songs/artists/time dimensions), lookup tables for
session and listener queries, quality reports and activity analytics. Every
builder takes and returns Spark DataFrames; only the modules in ``sources``,
``sinks``, ``operators.loads`` and the job functions in ``plans`` touch storage.
"""

__all__ = ["session", "schemas"]
