"""Where ready-made jobs keep the tables they write.

Jobs that take only a session and a source folder write their warehouse
under the shared folder the cluster names in ``spark.checkpoint.dir``, so
every executor can read what another wrote and a lost executor loses
nothing.  When the session names no checkpoint folder, the session's
``spark.sql.warehouse.dir`` is used and registered as the checkpoint folder.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import SparkSession


def utc_now() -> datetime:
    """Current UTC time as a zone-less value, to microseconds."""
    return datetime.now(timezone.utc).replace(tzinfo=None)


def shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    base = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_starmart"
    sc.setCheckpointDir(base + "/checkpoints")
    return sc.getCheckpointDir().rstrip("/")


def job_root(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared root."""
    return f"{shared_root(spark)}/starmart/{job}/{utc_now():%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
