"""Session helpers: a local session for tests and the shared work folder.

Jobs that must write intermediate or published data take a folder from the
caller.  When none is given they use a fresh sub-folder of the cluster's
shared checkpoint folder (``spark.checkpoint.dir``).  Only a local-mode
session may fall back to a private temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_OWN_ROOT: dict[int, str] = {}
_SHIPPED: set[str] = set()


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "tillroll") -> SparkSession:
    """A local session configured the way the library expects (UTC, AQE on, no UI)."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder).  If it
    is unset and the session is local, a private temporary folder is created
    and registered as the checkpoint folder; on a cluster an unset value is an
    error, because executors cannot share a machine-local folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        key = id(spark.sparkContext)
        if key not in _OWN_ROOT:
            master = spark.sparkContext.master or ""
            if not master.startswith("local"):
                raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
            _OWN_ROOT[key] = tempfile.mkdtemp(prefix="tillroll-")
        root = _OWN_ROOT[key]
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` materialised as a reliable checkpoint in the shared folder (cuts lineage).

    Unlike a local checkpoint it survives the loss of the executor that
    computed it.
    """
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the shared root for one job run."""
    return f"{shared_root(spark)}/tillroll/{name}-{uuid.uuid4().hex[:12]}"


def ship_package(spark: SparkSession) -> None:
    """Make ``tillroll`` importable by the Python workers that run its pandas functions.

    Pandas functions refer to this package's helpers, so executors must be
    able to import it.  When the package is not installed on the executors
    (an ad-hoc session, or a driver that found it on its own path), a zip of
    its sources is added with ``addPyFile`` once per application.
    """
    import os
    import zipfile

    try:
        sc = spark.sparkContext
    except Exception:
        return  # a remote (Connect) session ships code through its own artifacts
    if sc.applicationId in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    base = os.path.dirname(pkg_dir)
    target = os.path.join(tempfile.mkdtemp(prefix="tillroll-py-"), "tillroll.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as z:
        for root, _, names in os.walk(pkg_dir):
            for name in names:
                if name.endswith(".py"):
                    full = os.path.join(root, name)
                    z.write(full, os.path.relpath(full, base))
    sc.addPyFile(target)
    _SHIPPED.add(sc.applicationId)
