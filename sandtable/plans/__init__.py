"""Job entry points. Each takes a SparkSession and a data directory, and returns a DataFrame.

Jobs that write output accept an ``out_dir``. If it is omitted, they use a new directory under the
cluster's ``spark.checkpoint.dir``. Jobs never modify the data directory.
"""

from datetime import datetime, timezone

# Reports use an explicit as-of timestamp, never the current time, so that they are reproducible.
DEFAULT_AS_OF = datetime(2026, 3, 16, tzinfo=timezone.utc)
