"""Session settings the jobs are written for."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings every paysift job expects. Adaptive execution re-plans joins and
# coalesces small shuffle partitions at runtime; UTC keeps time-derived
# columns independent of the machine; RocksDB keeps the streams' per-employee
# state off the JVM heap, so it can outgrow executor memory (it applies to
# streams started with a new checkpoint).
DEFAULT_CONF = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "paysift", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """Create or get a session with :data:`DEFAULT_CONF` plus ``conf``.

    On a cluster, pass ``spark.checkpoint.dir`` pointing at a shared folder;
    jobs that stage intermediate tables write there.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()
