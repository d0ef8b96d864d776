"""Plain Parquet folders that streaming micro-batches append to.

A micro-batch appends the rows it changed, marked with its number; the table's
state is the newest row of every key.  After a stop, Spark runs the batch at
hand again from its streaming checkpoint.  The batch then appends its rows once
more under the same number, and these count instead of what the first run left,
so neither a half-written nor a whole first run shows in the state.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.sources import files


def stream_source(spark: SparkSession, folder: str, table: str, ddl: str, files_per_batch: int | None = None) -> DataFrame:
    """A source table as a stream of Parquet files with a declared schema.

    A table stored as a directory is streamed as that directory; a table
    stored as one file is picked out of its folder by name.
    """
    reader = spark.readStream.schema(ddl)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    path = f"{folder.rstrip('/')}/{table}.parquet"
    if files.is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{table}.parquet").parquet(folder)


def append_batch(rows: DataFrame, path: str, batch_id: int, *partition_by: str) -> None:
    """Append one micro-batch's rows, stored by batch and the columns ``partition_by``."""
    marked = rows.withColumns({"batch_id": F.lit(batch_id).cast("long"), "written_at": F.current_timestamp()})
    marked.write.mode("append").partitionBy("batch_id", *partition_by).parquet(path)


def read_batches(spark: SparkSession, path: str, ddl: str) -> DataFrame:
    """All rows appended so far, with ``batch_id`` and ``written_at``.  A batch that ran twice has its rows twice."""
    ddl += ", batch_id long, written_at timestamp"
    return spark.read.schema(ddl).parquet(path) if files.exists(spark, path) else spark.createDataFrame([], ddl)


def newest_rows(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The newest of the appended ``rows`` for every key.  Null keys are equal, as in grouping."""
    others = [c for c in rows.columns if c not in (*keys, "batch_id", "written_at")]
    newest = rows.groupBy(*keys).agg(F.max_by(F.struct(*others), F.struct("batch_id", "written_at")).alias("_row"))
    return newest.select(*[F.col(f"_row.{c}").alias(c) if c in others else F.col(c) for c in rows.columns if c in (*keys, *others)])
