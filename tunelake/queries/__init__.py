"""Predefined queries. Each takes a SparkSession and the input table directory, and returns a DataFrame.

Queries that write output use a new directory under `spark.checkpoint.dir`. To retain the output
tables, call the job in `tunelake.plans` or `tunelake.streaming` with your own paths.
"""

from datetime import datetime

# Default reference time for freshness and schedule checks.
AS_OF = datetime(2025, 5, 1)
# Default start of the holdout period; plays from this time on are excluded from training.
HOLDOUT_START = datetime(2025, 4, 21)
