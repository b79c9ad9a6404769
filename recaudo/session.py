"""Session and storage helpers.

Jobs that write intermediate results put them under the shared folder the
cluster names in ``spark.checkpoint.dir``; the setting is read from the running
session and only filled in when it is missing.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import SparkSession

# Settings every session of the library should run with: adaptive execution
# (runtime re-planning, skew-join splitting, partition coalescing), UTC as the
# session time zone, and no web UI.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "recaudo",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's defaults."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and stored stages.

    Uses ``spark.checkpoint.dir`` (or the context's checkpoint dir) when the
    cluster names one; otherwise places one under the SQL warehouse folder and
    registers it as the checkpoint dir, so ``DataFrame.checkpoint`` works too.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    named = sc.getConf().get("spark.checkpoint.dir", None)
    if not named:
        try:
            named = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            named = None
    if not named:
        named = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_recaudo_checkpoints"
    sc.setCheckpointDir(named)
    return (sc.getCheckpointDir() or named).rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/recaudo/{name}/{uuid.uuid4().hex}"


def stored_table(spark: SparkSession, name: str, source: str) -> str:
    """The fixed place of the table ``name`` made from ``source``, which each run replaces."""
    return f"{checkpoint_root(spark)}/recaudo/tables/{name}-{hashlib.sha256(source.encode()).hexdigest()[:12]}"


def kept_results(spark: SparkSession, name: str, source: str) -> str:
    """The place of results made from ``source`` that later sessions take up.

    Spark gives every session its own folder for checkpoints; this one lies beside
    them, directly under ``spark.checkpoint.dir`` where the cluster names one.
    """
    shared = (spark.sparkContext.getConf().get("spark.checkpoint.dir", None) or checkpoint_root(spark)).rstrip("/")
    return f"{shared}/recaudo-kept/{name}-{hashlib.sha256(source.encode()).hexdigest()[:12]}"
