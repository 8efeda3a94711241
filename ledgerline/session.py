"""Session settings and the shared work folder used to cut lineage."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job in the package assumes: UTC session time, adaptive
# execution with skew-join splitting, and ANSI casts (untrusted text goes
# through try_* functions).
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "ledgerline",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create or reuse a session with the package's recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.ui.enabled", "false")
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    It is read from the session (``spark.checkpoint.dir`` or the context's
    checkpoint directory).  Only a local-mode session without one gets a
    fresh folder of its own; a cluster session without one is an error,
    because a machine-local folder is not visible to other executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        sc.setCheckpointDir(conf)
        return sc.getCheckpointDir() or conf
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerline-ckpt-"))
        return sc.getCheckpointDir()
    raise RuntimeError("set spark.checkpoint.dir to a shared folder before running ledgerline jobs")


def scratch_folder(spark: SparkSession, label: str) -> str:
    """A new, unused folder below the checkpoint root for one run's tables."""
    return f"{checkpoint_root(spark).rstrip('/')}/ledgerline/{label}-{uuid.uuid4().hex[:12]}"


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the Python workers, once per context.

    Jobs that run Python in tasks (``mapInPandas``) need the package on the
    executors.  It is zipped into the shared checkpoint folder and added
    with ``addPyFile``, which distributes it to every executor.
    """
    import os
    import zipfile

    sc = spark.sparkContext
    if getattr(sc, "_ledgerline_shipped", False):
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    target_dir = scratch_folder(spark, "pyfiles")
    if "://" in target_dir and not target_dir.startswith("file:"):
        local_dir = tempfile.mkdtemp(prefix="ledgerline-zip-")
    else:
        local_dir = target_dir.replace("file:", "", 1)
        os.makedirs(local_dir, exist_ok=True)
    archive = os.path.join(local_dir, "ledgerline.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _dirs, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.join("ledgerline", os.path.relpath(full, package_dir)))
    sc.addPyFile(archive)
    sc._ledgerline_shipped = True
