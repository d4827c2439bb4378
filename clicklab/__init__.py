"""clicklab: clickstream cleaning, experiment marts and A/B statistics on Spark.

The package is a set of DataFrame -> DataFrame functions:

* ``functions``  column expressions (lenient casts, event-name rules, statistics)
* ``sources``    readers and writers at the edges (Parquet, CSV, warehouse tables)
* ``operators``  relational building blocks: staging, cleaning, marts, quality
                 checks, activity reports, experiment statistics, regression
* ``plans``      end-to-end jobs over a folder of raw tables
* ``streaming``  Structured Streaming versions of the incremental jobs
"""

from clicklab.config import ExperimentSpec

__all__ = ["ExperimentSpec"]
