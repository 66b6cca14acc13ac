"""Session construction and shared storage locations.

Jobs that persist results or cut lineage write below one shared folder.  On a
cluster that folder is the one named by ``spark.checkpoint.dir``; it is read
from the running session.  Only when it is unset (local runs, tests) does the
library fall back to the session's warehouse directory and register that as
the checkpoint directory.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "curricula", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the settings every job assumes (UTC, AQE)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """Return the shared folder for job output and checkpoints.

    ``spark.checkpoint.dir`` wins; otherwise the warehouse directory is used and
    registered as the checkpoint directory so ``DataFrame.checkpoint`` works.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        try:
            configured = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            configured = None
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    base = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_curricula"
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(base + "/_checkpoints")
    return base


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder for one run of ``job`` below the shared folder."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{shared_dir(spark)}/{job}/{stamp}-{uuid.uuid4().hex[:12]}"
