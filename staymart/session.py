"""Session helpers: a tuned session for command-line runs and the shared work folder."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

# Settings the jobs rely on: ANSI semantics stay on (bad casts fail unless try_* is
# used), UTC session time so date parts never shift, and adaptive execution for
# runtime coalescing and skew-join splitting.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "staymart", conf: dict | None = None) -> SparkSession:
    """Create or reuse a session with the settings in DEFAULT_CONF plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs put checkpoints and intermediate tables there, never in a machine-local
    folder. The setting must be present; ``ensure_shared_dir`` sets one for local runs.
    """
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getCheckpointDir()
    if not value:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    return value.rstrip("/")


def ensure_shared_dir(spark: SparkSession, fallback: str) -> str:
    """Use the session's ``spark.checkpoint.dir``; set it to ``fallback`` only when unset."""
    value = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not value:
        os.makedirs(fallback, exist_ok=True)
        spark.conf.set("spark.checkpoint.dir", fallback)
        spark.sparkContext.setCheckpointDir(fallback)
        value = fallback
    elif spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(value)
    return value.rstrip("/")


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder path under the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/staymart/{purpose}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df):
    """Materialise ``df`` in the shared checkpoint folder so retries restart from it."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir(df.sparkSession))
    return df.checkpoint(eager=True)
