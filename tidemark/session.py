"""Session helpers: shared working folders and table paths.

Jobs that write (exports, stream sinks, saved models, checkpoints) put their
output under the cluster's shared checkpoint folder, the one named by
``spark.checkpoint.dir``. Each run takes a fresh sub-folder, so reruns never
overwrite each other and nothing outside that folder is touched.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session.

    Raises if the session names none: writing jobs need a folder that every
    executor can reach, which only the cluster configuration can provide.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            spark.sparkContext.setCheckpointDir(root)
            root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder shared by all executors"
        )
    return root


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` under the checkpoint root."""
    root = checkpoint_root(spark)
    return f"{root.rstrip('/')}/tidemark-runs/{job}-{uuid.uuid4().hex[:12]}"


def table_path(tables_dir: str, name: str) -> str:
    """Path of table ``name`` in a folder of Parquet tables."""
    return os.path.join(tables_dir, f"{name}.parquet")
