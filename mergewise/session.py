"""Session-level settings the jobs rely on.

Jobs never create their own session; they read what the cluster configured.
Two settings matter:

* ``spark.checkpoint.dir`` - shared, reliable storage where jobs cut lineage
  (``DataFrame.checkpoint``) and keep their written outputs.
* ``mergewise.output.dir`` - optional; where jobs write their tables. Defaults
  to ``<checkpoint dir>/mergewise-output``.
"""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

OUTPUT_CONF = "mergewise.output.dir"


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder configured on the session.

    On a cluster the setting must be present (shared storage every executor
    reaches). Only a local-mode session without it gets a fresh folder of its
    own, since there the driver's disk is the only storage.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at shared storage that all executors can reach"
            )
        path = tempfile.mkdtemp(prefix="run-") + "/checkpoints"
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def output_dir(spark: SparkSession) -> str:
    """Root folder for tables written by jobs."""
    path = spark.conf.get(OUTPUT_CONF, None)
    if path:
        return path.rstrip("/")
    return f"{checkpoint_dir(spark)}/mergewise-output"


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the output root."""
    return f"{output_dir(spark)}/{job}/run-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Cut lineage with a reliable checkpoint in the shared checkpoint folder.

    Used where a later step must see exactly the same rows and values as an
    earlier one (partition offsets of a global order, the epochs of a
    training loop), and where executor loss must not force a recomputation
    that could sample differently. The rows are persisted while the
    checkpoint is written, so the plan is computed once rather than once for
    the action and again for the checkpoint files.
    """
    checkpoint_dir(df.sparkSession)
    held = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return held.checkpoint(eager=True)
    finally:
        held.unpersist()


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (once per application).

    Python code that runs inside tasks (``mapInPandas`` kernels) imports
    ``mergewise``; the package is zipped and added with ``addPyFile`` so it
    reaches every executor, whatever the working directory.
    """
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    pkg = os.path.dirname(os.path.abspath(__file__))
    target = os.path.join(tempfile.mkdtemp(prefix="mergewise-"), "mergewise.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(pkg):
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg)))
    sc.addPyFile(target)
    _SHIPPED.add(app)
