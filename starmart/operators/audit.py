"""Load audit log.

Every load appends a ``Running`` event when it starts and a ``Completed`` or
``Failed`` event when it ends.  Events are only ever appended, never updated,
so a crashed load leaves its ``Running`` row visible.  The log view keeps the
latest event of each (run, table, start) and gives one row per load with
status, UTC start and end times and rows affected.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.sources import files
from starmart.sources.warehouse import utc_now

RUNNING, COMPLETED, FAILED = "Running", "Completed", "Failed"

_EVENT_DDL = (
    "run_id string, table_name string, status string, start_time timestamp_ntz, "
    "end_time timestamp_ntz, rows_affected bigint, event_time timestamp_ntz, event_seq int"
)
# Timestamps in event files, written by Python and parsed by Spark.
_TS = "%Y-%m-%dT%H:%M:%S.%f"
_TS_SPARK = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
AUDIT_DDL = (
    "run_id string, table_name string, status string, start_time timestamp_ntz, "
    "end_time timestamp_ntz, rows_affected bigint"
)


@dataclass(frozen=True)
class AuditEntry:
    run_id: str
    table_name: str
    start_time: datetime


class AuditLog:
    """An append-only audit table in its own folder."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _append(self, entry: AuditEntry, status: str, end: datetime | None, rows: int | None, seq: int) -> None:
        now = utc_now()
        event = {
            "run_id": entry.run_id,
            "table_name": entry.table_name,
            "status": status,
            "start_time": entry.start_time.strftime(_TS),
            "end_time": end.strftime(_TS) if end else None,
            "rows_affected": rows,
            "event_time": now.strftime(_TS),
            "event_seq": seq,
        }
        name = f"{now:%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}.json"
        files.write_text(self.spark, self.path, name, json.dumps(event) + "\n")

    def start(self, run_id: str, table_name: str) -> AuditEntry:
        entry = AuditEntry(run_id, table_name, utc_now())
        self._append(entry, RUNNING, None, None, 0)
        return entry

    def finish(self, entry: AuditEntry, status: str, rows_affected: int) -> None:
        end = max(utc_now(), entry.start_time)
        self._append(entry, status, end, rows_affected, 1)

    def view(self) -> DataFrame:
        """One row per load: its latest status, times and rows affected."""
        if not files.list_names(self.spark, self.path):
            return self.spark.createDataFrame([], AUDIT_DDL)
        events = self.spark.read.schema(_EVENT_DDL).option("timestampNTZFormat", _TS_SPARK).json(self.path)
        latest = events.groupBy("run_id", "table_name", "start_time").agg(
            F.max_by(F.struct("status", "end_time", "rows_affected"), F.struct("event_seq", "event_time")).alias("e")
        )
        return latest.select(
            "run_id", "table_name", "e.status", "start_time", "e.end_time", "e.rows_affected"
        )
