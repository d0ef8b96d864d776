"""Running a load: audit, validate, write, commit.

A load is a function from the target's current state to its next state
(see ``merge``).  ``LoadContext.run`` wraps it in the warehouse's rules:

1. append a ``Running`` audit event;
2. check the prepared source rows (conflicting business keys, required
   values, text lengths) before anything is written;
3. write the next state as a new, uncommitted version, counting rows and
   rows affected during the write;
4. check the written rows' foreign keys against the committed dimensions;
5. commit the version and append a ``Completed`` event,

or, on any error, append a ``Failed`` event with 0 rows and re-raise.  The
previous committed version stays in force whenever a load fails.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.audit import COMPLETED, FAILED, AuditLog
from starmart.operators.checks import LoadRejected, violation_summary
from starmart.operators.keys import known_max_key
from starmart.sources.warehouse import Warehouse, WriteStats


@dataclass(frozen=True)
class ForeignKey:
    """``columns`` of a fact reference ``ref`` columns of dimension ``table``."""

    columns: tuple[str, ...]
    table: str
    ref: tuple[str, ...]


@dataclass(frozen=True)
class TableSpec:
    """A warehouse table: its schema, keys and the rules its rows obey."""

    name: str
    ddl: str
    keys: tuple[str, ...]
    surrogate: str | None = None
    required: tuple[str, ...] = ()
    max_lengths: Mapping[str, int] = field(default_factory=dict)
    foreign_keys: tuple[ForeignKey, ...] = ()
    # The column whose values get folders of their own, so that readers skip the others.
    partition_by: str | None = None


class LoadContext:
    """Where and when a group of loads runs: one warehouse, one audit log,
    one load time and one run id shared by every table of a refresh."""

    def __init__(
        self,
        spark: SparkSession,
        warehouse_root: str,
        load_time: datetime,
        run_id: str | None = None,
        audit_path: str | None = None,
        shared: Mapping[str, Warehouse] | None = None,
    ):
        self.spark = spark
        self.warehouse = Warehouse(spark, warehouse_root)
        self.audit = AuditLog(spark, audit_path or f"{self.warehouse.root}/_audit")
        self.load_time = load_time
        self.run_id = run_id or uuid.uuid4().hex
        # Tables this mart reads from another mart's warehouse, by name.
        self.shared: dict[str, Warehouse] = dict(shared or {})

    def home(self, spec: TableSpec) -> Warehouse:
        """The warehouse that holds ``spec``'s table."""
        return self.shared.get(spec.name, self.warehouse)

    def empty(self, spec: TableSpec) -> DataFrame:
        return self.spark.createDataFrame([], spec.ddl)

    def target(self, spec: TableSpec) -> DataFrame:
        """The committed table, or an empty one on a first load."""
        cur = self.home(spec).read(spec.name, spec.ddl)
        return cur if cur is not None else self.empty(spec)

    def read(self, spec: TableSpec) -> DataFrame:
        return self.target(spec)

    def lookup(self, spec: TableSpec, cols: Sequence[str]) -> DataFrame:
        """Columns of a committed dimension."""
        home = self.home(spec)
        cur = home.current(spec.name)
        if cur is None:
            raise LoadRejected(f"dimension {spec.name} has not been loaded")
        return home.read(spec.name, spec.ddl, cur).select(*cols)

    def check_source(self, spec: TableSpec, rows: DataFrame, conflict_rows: DataFrame | None = None) -> None:
        """Refuse rows that would break the table's declared rules.

        Conflicts (one business key on two different rows) are looked for in
        ``conflict_rows`` when given, such as the raw extract the prepared
        rows were projected from, and otherwise in ``rows``.
        """
        keyed = rows if conflict_rows is None else conflict_rows
        summary = violation_summary(rows, spec.required, spec.max_lengths, keyed, spec.keys)
        counts = {r["rule"]: int(r["n"]) for r in summary.collect()}
        counts.pop("rows", None)
        broken = {k: v for k, v in counts.items() if v}
        if broken:
            raise LoadRejected(f"{spec.name}: rows break declared rules {broken}")

    def check_written(self, spec: TableSpec, written: DataFrame, dims: Mapping[str, TableSpec]) -> None:
        """Required fact columns must have values, and every non-null fact
        key must name a committed dimension row.

        All rules are tested in one pass: the fact is left-joined to each
        dimension's key set, and misses and NULLs are summed.
        """
        probe = written
        misses = [F.sum(F.col(c).isNull().cast("long")).alias(f"null:{c}") for c in spec.required]
        for i, fk in enumerate(spec.foreign_keys):
            flag = f"_fk{i}"
            # Dimension keys are unique, so the left join keeps one row per fact row.
            dim = self.lookup(dims[fk.table], fk.ref)
            dim = dim.select(*[F.col(r).alias(f"{flag}_{j}") for j, r in enumerate(fk.ref)]).withColumn(flag, F.lit(1))
            cond = None
            for j, c in enumerate(fk.columns):
                e = F.col(c) == F.col(f"{flag}_{j}")
                cond = e if cond is None else cond & e
            probe = probe.join(dim, cond, "left")
            present = None
            for c in fk.columns:
                e = F.col(c).isNotNull()
                present = e if present is None else present & e
            misses.append(F.sum((present & F.col(flag).isNull()).cast("long")).alias(",".join(fk.columns)))
        row = probe.agg(*misses).first()
        broken = {k: int(v) for k, v in row.asDict().items() if v}
        if broken:
            raise LoadRejected(f"{spec.name}: fact rows without a required value or dimension row {broken}")

    def run(
        self,
        spec: TableSpec,
        build: Callable[[DataFrame], DataFrame],
        source: DataFrame | None = None,
        dims: Mapping[str, TableSpec] | None = None,
        conflict_rows: DataFrame | None = None,
    ) -> WriteStats:
        """Load one table; see the module docstring for the steps."""
        entry = self.audit.start(self.run_id, spec.name)
        try:
            if source is not None:
                self.check_source(spec, source, conflict_rows)
            # The target's commit marker holds its largest surrogate key.
            home = self.home(spec)
            cur = home.current(spec.name)
            start = None
            if spec.surrogate:
                start = 0 if cur is None else cur.max_key
            with known_max_key(start):
                next_state = build(self.target(spec))
                stats = self.warehouse.stage(spec.name, next_state, spec.ddl, spec.surrogate, spec.partition_by)
            if spec.foreign_keys:
                self.check_written(spec, self.warehouse.staged(spec.name, stats, spec.ddl), dims or {})
            self.warehouse.commit(spec.name, stats)
        except Exception:
            self.audit.finish(entry, FAILED, 0)
            raise
        self.audit.finish(entry, COMPLETED, stats.rows_affected)
        return stats

