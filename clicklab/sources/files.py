"""File sinks and sources: Parquet tables, day-partitioned tables and CSV exports."""

from __future__ import annotations

import re

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType


# Entries a table folder written by Spark may hold: data parts, partition folders,
# commit markers and their checksums, staging folders and the streaming sink log.
_TABLE_ENTRY = re.compile(r"^(part-.*|\.part-.*|_SUCCESS|\._SUCCESS\.crc|_spark_metadata|"
                          r"_temporary|\.spark-staging-.*|[A-Za-z_][A-Za-z0-9_]*=.*)$")


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its (Hadoop-compatible) filesystem."""
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def ensure_replaceable(spark: SparkSession, path: str) -> None:
    """Refuse to replace a folder that is not a table written by Spark.

    Jobs replace their previous output; a path that holds anything else (a typo
    pointing at a home folder, say) is left alone and reported.
    """
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return
    if not fs.getFileStatus(p).isDirectory():
        raise ValueError(f"refusing to replace {path}: it is a file, not a table folder")
    foreign = [st.getPath().getName() for st in fs.listStatus(p)
               if not _TABLE_ENTRY.match(st.getPath().getName())]
    if foreign:
        raise ValueError(f"refusing to replace {path}: it holds {foreign[:5]}, "
                         "which no table write produces")


def write_parquet(df: DataFrame, path: str) -> None:
    """Replace the Parquet table at ``path`` with ``df``."""
    ensure_replaceable(df.sparkSession, path)
    df.write.mode("overwrite").parquet(path)


def write_by_day(df: DataFrame, root: str, *, day_col: str = "dt") -> None:
    """Write one ``dt=YYYY-MM-DD`` folder per day present in ``df``, replacing those days only.

    Dynamic partition overwrite stages the new files and swaps each touched day in at
    commit, so a rerun after a failure replaces every day it writes in full, and days
    absent from ``df`` stay untouched. The rows are rebalanced by day: adaptive
    execution splits a large day over several writer tasks and merges small ones, so
    files stay near the advisory partition size whatever the day's volume.
    """
    ensure_replaceable(df.sparkSession, root)
    (df.hint("rebalance", day_col)
       .write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic")
       .partitionBy(day_col)
       .parquet(root))


def _holds_parquet(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    files = fs.listFiles(p, True)
    while files.hasNext():      # stops at the first one
        if files.next().getPath().getName().endswith(".parquet"):
            return True
    return False


def load_clean_events(spark: SparkSession, root: str, schema: StructType | None = None) -> DataFrame:
    """Read every day folder under ``root``; raise if there are no Parquet files at all."""
    reader = spark.read.option("pathGlobFilter", "*.parquet")
    if schema is not None:
        reader = reader.schema(schema)
    try:
        df = reader.parquet(root)
    except AnalysisException as exc:
        raise FileNotFoundError(f"no clean event files under {root}") from exc
    if not _holds_parquet(spark, root):
        raise FileNotFoundError(f"no clean event files under {root}")
    return df


# Rows of a CSV file. A file with quoted line breaks is read by one task, so it stays small.
CSV_FILE_ROWS = 100_000


def write_csv(df: DataFrame, path: str, file_rows: int = CSV_FILE_ROWS) -> None:
    """Headered CSV with doubled-quote escaping; NULL is an empty unquoted field and
    empty text a quoted empty field, so the two stay distinct on read-back. No file has
    more than ``file_rows`` rows."""
    ensure_replaceable(df.sparkSession, path)
    (df.write.mode("overwrite")
       .option("header", True)
       .option("maxRecordsPerFile", file_rows)
       .option("quote", '"')
       .option("escape", '"')
       .option("ignoreLeadingWhiteSpace", False)
       .option("ignoreTrailingWhiteSpace", False)
       .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS")
       .csv(path))


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read headered CSV with a declared schema, matching columns by header name.

    Fields may hold quoted line breaks, so each file is parsed whole (``multiLine``);
    writers should produce many moderate files rather than one large one.
    Raises ``ValueError`` naming any declared column missing from the header.
    """
    header = (spark.read.option("header", True).option("multiLine", True)
              .option("escape", '"').csv(path).columns)
    missing = [f.name for f in schema.fields if f.name not in header]
    if missing:
        raise ValueError(f"CSV at {path} lacks declared columns {missing}; header has {header}")
    # Read by header order, then select the declared order.
    by_header = StructType([schema[name] if name in schema.fieldNames()
                            else StructField(name, StringType()) for name in header])
    df = (spark.read.schema(by_header)
          .option("header", True)
          .option("multiLine", True)
          .option("quote", '"')
          .option("escape", '"')
          # Unquoted empty fields are NULL and quoted empty fields are '': a sentinel
          # null token keeps the parser from folding '' into NULL.
          .option("nullValue", "\u0000")
          .option("enforceSchema", False)
          .option("mode", "FAILFAST")
          .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss[.SSSSSS]")
          .csv(path))
    return df.select(*schema.fieldNames())
