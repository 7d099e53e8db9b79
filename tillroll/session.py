"""Session defaults and the shared scratch area.

Jobs that write (staging, loads, quarantine, streaming progress) put their
working folders under the session's checkpoint directory, which on a cluster
is a shared, fault-tolerant file system named by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import logging
import tempfile
import uuid

from pyspark.sql import SparkSession

log = logging.getLogger(__name__)

# Settings every job relies on; each is also Spark's default in recent releases.
SESSION_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def build_session(app_name: str = "tillroll", master: str | None = None, **conf: str) -> SparkSession:
    """A session with the defaults above; ``conf`` entries override them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_DEFAULTS, "spark.ui.enabled": "false", **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint directory.

    Read from the session; when none is configured (a single-machine run such
    as a test), one is created in the local temporary folder and set on the
    session, with a warning, since a cluster must name a shared folder.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        root = tempfile.mkdtemp(prefix="tillroll-checkpoints-")
        log.warning("spark.checkpoint.dir is unset; using local folder %s", root)
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder path under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/tillroll/{label}-{uuid.uuid4().hex[:12]}"


_SHIPPED: set[int] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (needed by Pandas-based operators).

    Zips the installed package and adds it with ``addPyFile``, as
    ``--py-files`` would; done once per Spark context.
    """
    import os
    import shutil

    sc = spark.sparkContext
    if id(sc) in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    # The archive is built on the driver and distributed by Spark itself.
    local = tempfile.mkdtemp(prefix="tillroll-package-")
    archive = shutil.make_archive(os.path.join(local, "tillroll"), "zip", os.path.dirname(package_dir), "tillroll")
    sc.addPyFile(archive)
    log.info("shipped %s to Python workers", archive)
    _SHIPPED.add(id(sc))
