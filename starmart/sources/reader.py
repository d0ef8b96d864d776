"""Reading source extracts."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from starmart.sources import files
from starmart.sources.schemas import SOURCE_DDL, SOURCE_TABLES

# Stored bytes of order lines for one shuffle partition: about 240,000 lines, which a task sorts
# and sums in a few hundred megabytes.  Shuffled rows take about twice the space.
LINE_BYTES, SHUFFLE_BYTES = 4 << 20, 8 << 20

# Order lines stored with their headers, when a refresh has staged them.
STAGED_LINES = "staged_order_lines"


class Sources:
    """Source tables in one folder, one Parquet file or directory per table,
    each read once with its declared schema and reused by every load."""

    def __init__(self, spark: SparkSession, folder: str, tables: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self._tables: dict[str, DataFrame] = dict(tables or {})

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._tables:
            if name not in SOURCE_DDL:
                raise KeyError(f"unknown source table {name!r}")
            self._tables[name] = self.spark.read.schema(SOURCE_DDL[name]).parquet(self.path(name))
        return self._tables[name]

    def __contains__(self, name: str) -> bool:
        return name in self._tables or name in SOURCE_DDL

    def with_table(self, name: str, df: DataFrame) -> "Sources":
        """A copy of these sources with one table replaced."""
        tables = dict(self._tables)
        if name in ("order_lines", "order_headers"):
            tables.pop(STAGED_LINES, None)  # made from the tables before
        tables[name] = df
        return Sources(self.spark, self.folder, tables)

    def load(self, names: Iterable[str] = SOURCE_TABLES) -> dict[str, DataFrame]:
        return {n: self[n] for n in names}


def fit_shuffles(spark: SparkSession, line_bytes: int) -> None:
    """Give the session enough shuffle partitions for order lines of ``line_bytes``.

    A fixed number of partitions makes tasks grow with the tables.  The number
    is only ever raised, and the size up to which Spark joins small partitions
    only lowered, so tables that fit change nothing.  Both settings stay, as
    results are computed after the jobs return.
    """
    wanted = -(-line_bytes // LINE_BYTES)
    if wanted <= spark.sparkContext.defaultParallelism:
        return
    number, joined = "spark.sql.shuffle.partitions", "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    if wanted > int(spark.conf.get(number)):
        spark.conf.set(number, wanted)
    in_bytes = spark.sparkContext._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    if in_bytes(spark.conf.get(joined)) > SHUFFLE_BYTES:
        spark.conf.set(joined, SHUFFLE_BYTES)


def read_sources(spark: SparkSession, folder: str) -> Sources:
    """The source tables in ``folder``, with the session's shuffles fitted to them."""
    src = Sources(spark, folder)
    fit_shuffles(spark, files.size(spark, src.path("order_lines")))
    return src
