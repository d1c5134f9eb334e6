"""Spark session defaults and the shared working folder of the library's jobs."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC calendar arithmetic, adaptive query execution
# (runtime join selection, partition coalescing and skew splitting) and no web UI.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "tillroll",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the library's defaults plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs that save tables or keep streaming checkpoints write below it, so
    their output survives the loss of any executor.  The setting is read from
    the session; without it, the folder already registered for
    ``checkpoint()`` is used, else a folder under the SQL warehouse (shared
    storage on a cluster).  The folder is registered for ``checkpoint()``
    when no folder is.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    registered = spark.sparkContext.getCheckpointDir()
    if configured:
        root = configured
    elif registered:
        root = registered
    else:
        root = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_tillroll_checkpoints"
    if not registered:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def job_folder(spark: SparkSession, job: str, source: str | None = None,
               fresh: bool = False) -> str:
    """Folder for one job's saved tables below :func:`checkpoint_root`.

    ``source`` (such as the input folder) gives each input its own tables, so
    jobs over different inputs never mix their state.  With ``fresh`` the
    folder is new for this run, for jobs whose rerun must start from nothing
    (for example a stream replayed from its first file).
    """
    base = f"{checkpoint_root(spark)}/tillroll/{job}"
    if source is not None:
        base = f"{base}/{hashlib.sha1(source.encode()).hexdigest()[:16]}"
    return f"{base}/run-{uuid.uuid4().hex}" if fresh else base
