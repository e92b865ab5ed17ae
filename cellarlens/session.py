"""Session-level settings the jobs read: shared checkpoint folder and defaults."""

from __future__ import annotations

import tempfile
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and streaming progress.

    Taken from ``spark.checkpoint.dir`` when the cluster names one. Where it is
    unset (local runs), a folder under the session's warehouse is used, which is
    the same shared storage the stored tables live on.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Point ``DataFrame.checkpoint`` at :func:`checkpoint_root` if nothing is set yet."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    root = checkpoint_root(spark) + "/rdd"
    sc.setCheckpointDir(root)
    return root


def cut_lineage(df):
    """Materialise ``df`` in the shared checkpoint folder and return the reloaded frame.

    Used by the composite jobs so that score, rank and tier steps stacked on one
    summary do not re-scan the fact tables, and so that a lost executor recomputes
    from the checkpoint rather than from the raw exports.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def ship_package(spark: SparkSession) -> None:
    """Send this package to executors, once per session, for clusters where it isn't installed."""
    context = spark.sparkContext
    if getattr(context, "_shipped_package", None):
        return
    root = Path(__file__).resolve().parent
    if root.is_dir():
        archive = Path(tempfile.mkdtemp(prefix="package-")) / f"{root.name}.zip"
        with zipfile.ZipFile(archive, "w") as out:
            for source in sorted(root.rglob("*.py")):
                out.write(source, source.relative_to(root.parent))
        context.addPyFile(str(archive))
    context._shipped_package = True
