"""Session helpers: run instants and the shared working folder for written tables."""

from __future__ import annotations

import re
import tempfile
import uuid
from datetime import datetime, timezone

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_CONF = "spark.checkpoint.dir"


def run_instant(value: datetime | str | None = None) -> datetime:
    """One UTC instant for a run: the given one, or now truncated to the second."""
    if value is None:
        return datetime.now(timezone.utc).replace(microsecond=0)
    if isinstance(value, str):
        text = value.strip().replace(" ", "T", 1)
        if text.endswith("Z"):
            text = text[:-1] + "+00:00"
        value = datetime.fromisoformat(text)
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    return value.astimezone(timezone.utc)


def instant_literal(value: datetime | str | None) -> Column:
    """A TIMESTAMP literal for a run instant that does not depend on the session zone."""
    ts = run_instant(value)
    return F.lit(ts.strftime("%Y-%m-%dT%H:%M:%S.%fZ")).cast("timestamp")


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir`` (or the checkpoint folder already set on
    the SparkContext).  Only a local session that has neither, as in tests, gets a
    fresh private folder; on a cluster, executors would not share it, so that is
    an error.
    """
    configured = spark.conf.get(CHECKPOINT_CONF, None)
    if configured:
        return configured.rstrip("/")
    if not re.match(r"local(\[|$)", spark.conf.get("spark.master", "")):
        raise ValueError(f"set {CHECKPOINT_CONF} to a folder that all executors share")
    context = spark.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerlens-"))
    return context.getCheckpointDir().rstrip("/")


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the shared root for one run's tables."""
    return f"{shared_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"
