"""Session settings and the shared working folder.

Jobs that cut lineage or keep streaming progress write under the folder that the
cluster names in ``spark.checkpoint.dir``; nothing here falls back to a machine-local
temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job in this library assumes: UTC timestamps, adaptive execution with
# runtime broadcast (bounded by measured sizes) and skew splitting for the hot track and
# account keys, shuffled partitions of at most about 32 MB (a task needs some 20 times as much
# memory to sort one, and a hot key just below the threshold is never split), Arrow for the few pandas steps, and RocksDB for streaming state (the
# dedup state holds one flag per change ever seen, far more than fits in executor heaps).
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    # partitions are only ever merged, so their size is bounded only if there are many at first
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "400",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32m",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, **extra) -> SparkSession:
    """Create (or reuse) a session with the library's settings, for scripts and tests."""
    builder = SparkSession.builder.master(master).appName("encore")
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf["spark.ui.enabled"] = "false"
    conf.update({k: str(v) for k, v in extra.items()})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_settings(spark)
    return spark


def apply_settings(spark: SparkSession) -> None:
    """Apply the runtime-settable part of RECOMMENDED_CONF to an existing session."""
    for key, value in RECOMMENDED_CONF.items():
        try:
            spark.conf.set(key, value)
        except Exception:  # static settings cannot change on a running session
            pass


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Raises when the session names none: the caller (or a test) must set it, because a
    folder local to one machine would not survive the loss of an executor.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        try:
            path = spark.sparkContext.getCheckpointDir()
        except Exception:
            path = None
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by the cluster"
        )
    return path.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` write under the shared folder."""
    try:
        sc = spark.sparkContext
    except Exception:
        return
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(f"{shared_dir(spark)}/rdd")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/encore/{label}-{uuid.uuid4().hex[:12]}"


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (for the few pandas steps).

    On a cluster the package is deployed with ``--py-files`` (or installed on the nodes),
    and nothing happens here. When the shared folder is a plain local path (a single
    machine or a shared mount), the package is zipped there once per session and added
    with ``addPyFile``, the same way ``--py-files`` would distribute it.
    """
    import os
    import zipfile

    try:
        sc = spark.sparkContext
    except Exception:
        return
    app = sc.applicationId
    if app in _SHIPPED:
        return
    base = shared_dir(spark)
    if "://" in base and not base.startswith("file:"):
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    target = f"{base}/encore/code-{uuid.uuid4().hex[:12]}"
    local = target[len("file:"):] if target.startswith("file:") else target
    os.makedirs(local, exist_ok=True)
    archive = os.path.join(local, "encore.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for base, _, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(base, name)
                    zf.write(full, os.path.join("encore", os.path.relpath(full, pkg_dir)))
    sc.addPyFile(archive)
    _SHIPPED.add(app)
