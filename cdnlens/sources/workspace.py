"""Working folders for jobs that write intermediate or final tables.

Everything goes under the session's checkpoint folder, the shared location a
cluster names in ``spark.checkpoint.dir`` (or sets on the SparkContext). A
machine-local folder would not be visible to other executors.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def work_root(spark: SparkSession) -> str:
    """The shared folder jobs of this session write their working tables to.

    The checkpoint folder named in ``spark.checkpoint.dir`` (or set on the
    SparkContext) comes first. A session without one uses its warehouse
    folder, unless that lies on the local disk of a machine in a cluster.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or _context_checkpoint_dir(spark)
    if root:
        return root.rstrip("/")
    root = spark.conf.get("spark.sql.warehouse.dir", None)
    if root and usable_by_all(root, spark.conf.get("spark.master", "")):
        return root.rstrip("/")
    raise RuntimeError(
        "no shared working folder: set spark.checkpoint.dir or "
        "SparkContext.setCheckpointDir before running jobs that write"
    )


def usable_by_all(path: str, master: str) -> bool:
    """Whether every executor sees ``path``: always with a local master, else not on local disk."""
    on_disk = path.startswith(("file:", "/")) or "://" not in path
    return master.startswith("local") or not on_disk


def _context_checkpoint_dir(spark: SparkSession) -> str | None:
    """The SparkContext's checkpoint folder; None where there is no context."""
    try:
        return spark.sparkContext.getCheckpointDir()
    except Exception:  # a remote session has no SparkContext
        return None


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, unused folder path under the shared working folder."""
    return f"{work_root(spark)}/cdnlens/{label}-{uuid.uuid4().hex[:12]}"
