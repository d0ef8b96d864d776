"""starmart: star-schema warehouse loads as Spark DataFrame jobs.

The package builds and refreshes dimensional marts over Parquet sources:
Type 1 dimension upserts, fact upserts on a declared grain, insert-only and
change-detecting loads, dense surrogate keys, calendar dimensions, integrity
checks and an audit log of every load.

Layout:

- ``functions``  column expressions (date keys, quarter rules, exact rounding)
- ``operators``  load operators from DataFrames to the target's next state
- ``sources``    declared source schemas, readers and the versioned warehouse
- ``plans``      the five marts, source checks and reports, composed from the above
- ``streaming``  Structured Streaming jobs that keep marts current
"""

from datetime import datetime

__all__ = ["DEFAULT_LOAD_TIME"]

# Load time used by the ready-made jobs when the caller gives none.  Every
# row a load inserts is stamped with it, so reruns with the same inputs give
# identical tables.
DEFAULT_LOAD_TIME = datetime(2025, 2, 1, 0, 0, 0)
