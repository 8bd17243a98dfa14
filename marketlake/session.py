"""Session settings the library relies on, and the shared scratch folder."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import SparkSession

UTC_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "marketlake",
                  extra: dict | None = None) -> SparkSession:
    """A session with the settings every job here assumes (UTC clock, adaptive execution)."""
    builder = (SparkSession.builder.master(master).appName(app)
               .config("spark.ui.enabled", "false").config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions)))
    for k, v in {**UTC_SETTINGS, **(extra or {})}.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def ensure_utc(spark: SparkSession) -> None:
    """All times in the tables are UTC instants; day and hour bins are taken in UTC."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs that cut lineage or keep stored tables between runs write under it. On a
    cluster it must be set to shared storage, or this raises ``ValueError``; it is read from
    the session and never replaced once set.
    """
    d = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not d:
        master = spark.sparkContext.master
        if master != "local" and not master.startswith("local["):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        # Unset (a local session): fall back to a folder inside the session's warehouse, the
        # place its managed tables live, and use it as the checkpoint folder too.
        d = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_marketlake"
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(d)
    return d.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under the shared directory for one run of a job."""
    return f"{shared_dir(spark)}/{job}/{uuid.uuid4().hex}"


def job_dir(spark: SparkSession, job: str, base: str) -> str:
    """The folder under the shared directory in which a job over the tables of ``base`` keeps what it stores.

    It is the same on every run, so a rerun finds, replaces or continues the run before."""
    return f"{shared_dir(spark)}/{job}/{hashlib.sha256(base.rstrip('/').encode()).hexdigest()[:16]}"


def materialize(df):
    """Write a reused intermediate result once to the shared checkpoint folder and continue from it.

    Used where one derived table feeds several branches of a plan (scalar subqueries, both sides
    of a self join, several aggregates), so it is computed once instead of once per branch, and
    its lineage is cut: a lost executor recomputes from the checkpoint, not from the raw tables."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
