"""Session-level settings the jobs rely on.

Jobs write warehouse versions and lineage cuts under the shared folder the
cluster names as its checkpoint directory; they never pick a machine-local
folder themselves.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.filterPushdown": "true",
}


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    On a cluster it must be set (``spark.checkpoint.dir``); only a local-mode
    session without one gets a fresh temporary folder of its own.
    """
    sc = spark.sparkContext
    folder = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir (a folder every executor can reach) before running jobs")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="salesmart-"))
        folder = sc.getCheckpointDir()
    return folder.rstrip("/")


def apply_recommended_conf(spark: SparkSession) -> None:
    """Turn on AQE, skew-join splitting and UTC time, where the session allows it."""
    for key, value in RECOMMENDED_CONF.items():
        try:
            spark.conf.set(key, value)
        except Exception:  # a static or locked setting keeps the cluster's value
            pass
