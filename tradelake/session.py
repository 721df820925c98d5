"""Session helpers: building a session and choosing where jobs write.

Jobs that land or rebuild tables write below a *work root* shared by the whole
cluster.  The root is the session's ``spark.checkpoint.dir`` when the cluster
names one; a local session may fall back to the SQL warehouse directory.
Intermediate tables get a fresh, uniquely named folder below it.  Lake tables
live in a database of their own for each landing folder (see :func:`home`), so
a rerun replaces what the last one built.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", app: str = "tradelake",
                  shuffle_partitions: int = 8, **conf: str) -> SparkSession:
    """A session configured the way the jobs in this package expect."""
    builder = (
        SparkSession.builder.master(master).appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    for key, value in conf.items():
        builder = builder.config(key.replace("__", "."), value)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The shared folder this session's jobs may write below."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if master != "local" and not master.startswith("local["):
            raise RuntimeError("set spark.checkpoint.dir to a folder that the whole cluster shares")
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def home(spark: SparkSession, data_dir: str) -> tuple[str, str]:
    """Database and folder of the lake that is built from the landing tables in ``data_dir``.

    A session whose catalog ends with it has a lake of its own, as it can't know
    the tables of earlier ones; with a lasting catalog (Hive) all sessions share it.
    """
    lasting = spark.conf.get("spark.sql.catalogImplementation", "in-memory") == "hive"
    owner = "" if lasting else spark.sparkContext.applicationId
    name = "lake_" + hashlib.sha256(f"{owner} {data_dir.rstrip('/')}".encode()).hexdigest()[:12]
    return name, f"{work_root(spark)}/tradelake/{name}"


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder path below the work root for one run of a job."""
    return f"{work_root(spark)}/tradelake/{name}-{uuid.uuid4().hex[:12]}"


def unique_name(prefix: str) -> str:
    """A catalog-safe unique name (tables, databases, views) for one run."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"
