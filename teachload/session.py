"""Spark session settings and the shared work folder of a job.

Jobs that write tables or checkpoints put them under the folder the cluster
names in ``spark.checkpoint.dir``. A local session (tests, a laptop) without
that setting gets a fresh temporary folder; a cluster session without it is
an error, because a machine-local folder would not survive a lost executor.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

LOCAL_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str = "local[*]",
    app_name: str = "teachload",
    shuffle_partitions: int = 8,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """A session with adaptive execution on and the web UI off."""
    builder = SparkSession.builder.master(master).appName(app_name)
    settings = dict(LOCAL_DEFAULTS)
    settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _configured_dir(spark: SparkSession) -> str | None:
    value = spark.conf.get(CHECKPOINT_CONF, None)
    if not value:
        value = spark.sparkContext.getCheckpointDir()
    return value or None


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The shared work folder; a new temporary one only for an unset local session."""
    value = _configured_dir(spark)
    if value is None:
        if not _is_local(spark):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder shared by the cluster")
        value = tempfile.mkdtemp(prefix="teachload-")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(value)
    return value


def work_path(spark: SparkSession, *parts: str, fresh: bool = False) -> str:
    """A path under the shared work folder; ``fresh`` adds a unique run folder."""
    base = ensure_checkpoint_dir(spark)
    if base.startswith("file:"):
        base = base[len("file:") :]
    path = os.path.join(base, "teachload", *parts)
    if fresh:
        path = os.path.join(path, uuid.uuid4().hex)
    return path


def source_state_path(spark: SparkSession, source_dir: str, *parts: str) -> str:
    """A path under the work folder that later runs over the same source find again."""
    place = source_dir if ":/" in source_dir else os.path.abspath(source_dir)
    return work_path(spark, parts[0], hashlib.sha1(place.encode("utf-8")).hexdigest()[:16], *parts[1:])
