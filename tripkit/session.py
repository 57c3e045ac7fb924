"""Session helpers: where shared output goes and how a local session is built.

Jobs that write tables, reports or checkpoints put them under one shared root.
On a cluster that root is the folder named by ``spark.checkpoint.dir`` (or the
SparkContext checkpoint directory), which every executor can reach. Only when
neither is configured, as in local tests, do we create a private folder and
register it as the checkpoint directory.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_ROOT_KEY = "tripkit.root"


def shared_root(spark: SparkSession) -> str:
    """Return the shared folder for this session's tables, reports and state."""
    root = spark.conf.get(_ROOT_KEY, None)
    if root:
        return root
    try:
        sc = spark.sparkContext
    except Exception:  # sessions without a SparkContext (Spark Connect)
        sc = None
    base = (sc.getCheckpointDir() if sc else None) or spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        if sc and not sc.master.startswith("local") or not sc:
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors can reach")
        base = tempfile.mkdtemp(prefix="tripkit-")
        sc.setCheckpointDir(base)
        base = sc.getCheckpointDir() or base
    root = base.rstrip("/") + "/tripkit"
    spark.conf.set(_ROOT_KEY, root)
    return root


def run_folder(spark: SparkSession, kind: str) -> str:
    """A fresh folder under the shared root for one run of one job."""
    return f"{shared_root(spark)}/{kind}/{uuid.uuid4().hex[:12]}"


def table_path(spark: SparkSession, name: str) -> str:
    """A new storage location for a catalog table that tripkit writes.

    Tables go under the folder in ``tripkit.tables.dir`` if that is set, else under
    the shared root. Each time a table is replaced it gets a new location, so frames
    that read the old version stay valid.
    """
    root = spark.conf.get("tripkit.tables.dir", None) or f"{shared_root(spark)}/warehouse"
    return f"{root}/{name}/{uuid.uuid4().hex[:12]}"


def local_session(app: str = "tripkit", cores: str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session with settings suited to tests and small runs."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
