"""The warehouse folder: versioned Parquet tables with commit markers.

Parquet files cannot be updated in place and a half-written directory must
never be read as a table.  Each load therefore writes the table's next state
into a new version directory, and only after it has been validated writes a
small commit marker.  Readers take the newest committed version, so a load
that fails or stops part-way leaves the previous table in force, and a rerun
simply writes another version with the same contents.

Layout under ``root``::

    <table>/version=<v>/part-*.parquet     data of one version
    <table>/_commits/<v>.json              marker: version, time, row counts

Version names start with their UTC creation time, so the newest marker is
the greatest name.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from starmart.operators.merge import AFFECTED
from starmart.sources import files
from starmart.sources.locations import utc_now


@dataclass(frozen=True)
class WriteStats:
    version: str
    row_count: int
    rows_affected: int
    max_key: int | None = None


class Warehouse:
    """Tables of one mart under one folder (local, HDFS or object store)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        # Versions this process committed; others are found from the markers.
        self._known: dict[str, WriteStats] = {}

    def table_path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def exists(self, path: str) -> bool:
        """Whether a path exists, asked of the file system that holds it."""
        return files.exists(self.spark, path)

    def current(self, name: str) -> WriteStats | None:
        """The newest committed version of a table, or None."""
        if name in self._known:
            return self._known[name]
        markers = sorted(n for n in files.list_names(self.spark, f"{self.table_path(name)}/_commits") if n.endswith(".json"))
        if not markers:
            return None
        m = json.loads(files.read_text(self.spark, f"{self.table_path(name)}/_commits/{markers[-1]}"))
        mk = m.get("max_key")
        return WriteStats(m["version"], int(m["row_count"]), int(m["rows_affected"]), None if mk is None else int(mk))

    def read(self, name: str, schema: str | None = None, stats: WriteStats | None = None) -> DataFrame | None:
        """The committed table, or None when it has never been committed."""
        cur = stats or self.current(name)
        if cur is None:
            return None
        return self.staged(name, cur, schema)

    def stage(
        self, name: str, df: DataFrame, ddl: str, surrogate: str | None = None, partition_by: str | None = None
    ) -> WriteStats:
        """Write ``df`` as a new, uncommitted version conformed to ``ddl``.

        Row count and rows affected (the sum of the ``_affected`` flag, when
        present) are observed during the write itself, with no second pass.
        """
        version = f"{utc_now():%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
        target = self.spark.createDataFrame([], ddl).schema
        affected = F.col(AFFECTED).cast("long") if AFFECTED in df.columns else F.lit(1).cast("long")
        obs = Observation(f"write_{name}_{version}".replace("-", "_"))
        metrics = [F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum(affected), F.lit(0)).alias("affected")]
        if surrogate:
            metrics.append(F.coalesce(F.max(F.col(surrogate).cast("long")), F.lit(0).cast("long")).alias("max_key"))
        observed = df.observe(obs, *metrics)
        out = observed.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in target.fields])
        # A version folder is new for every load, so nothing is ever replaced.
        path = f"{self.table_path(name)}/version={version}"
        if not partition_by:
            out.write.mode("errorifexists").parquet(path)
        else:
            # A value's rows go to a few files of even size, not to one from every task.
            out.hint("rebalance", partition_by).write.mode("errorifexists").partitionBy(partition_by).parquet(path)
        m = obs.get
        mk = m.get("max_key")
        return WriteStats(version, int(m.get("rows", 0)), int(m.get("affected", 0)), None if mk is None else int(mk))

    def staged(self, name: str, stats: WriteStats, ddl: str | None = None) -> DataFrame:
        path = f"{self.table_path(name)}/version={stats.version}"
        if ddl is None:
            return self.spark.read.parquet(path)
        # Spark puts a column that the files are stored by last.
        return self.spark.read.schema(ddl).parquet(path).select(self.spark.createDataFrame([], ddl).columns)

    def commit(self, name: str, stats: WriteStats) -> None:
        """Make a staged version the table's current state."""
        marker = {
            "version": stats.version,
            "committed_at": utc_now().isoformat(),
            "row_count": stats.row_count,
            "rows_affected": stats.rows_affected,
            "max_key": stats.max_key,
        }
        files.write_text(self.spark, f"{self.table_path(name)}/_commits", f"{stats.version}.json", json.dumps(marker))
        self._known[name] = stats
