"""Session helpers: the shared working folder and a local session for tests and the CLI."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_SHARED_KEY = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared working folder, named by ``spark.checkpoint.dir``.

    Checkpoints, intermediate tables and job outputs without an explicit path
    go there, so every executor can read them and a lost executor loses
    nothing.  The folder is read from the session.  Only a local session (one
    machine, as in tests) without the setting gets a fresh folder of its own;
    on a cluster a missing setting is an error."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get(_SHARED_KEY, None)
    if not configured:
        try:
            configured = spark.conf.get(_SHARED_KEY)
        except Exception:
            configured = None
    if configured:
        sc.setCheckpointDir(configured)
    elif sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerloom-"))
    else:
        raise RuntimeError(f"{_SHARED_KEY} is not set: name a folder every executor can reach")
    return sc.getCheckpointDir()


def ensure_local_shared_dir(spark: SparkSession) -> str:
    """Make sure the session has a shared folder (see :func:`shared_dir`)."""
    return shared_dir(spark)


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the shared folder for one run of a job."""
    return f"{shared_dir(spark).rstrip('/')}/runs/{name}-{uuid.uuid4().hex[:12]}"


def local_session(cores: int = 8, app: str = "ledgerloom") -> SparkSession:
    """A local session configured like the cluster jobs expect (ANSI on, AQE on,
    UTC, no UI).  Partition counts are sized for one machine."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.ansi.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    ensure_local_shared_dir(spark)
    return spark
