"""Where jobs keep intermediate data: the session's shared checkpoint folder.

On a cluster ``spark.checkpoint.dir`` names a folder every executor can
reach (HDFS, object store). Jobs put checkpoints, stream progress and
stream state under it, never in a machine-local temporary folder. Only a
local-mode session without the setting gets a fresh temporary folder, so
tests and laptop runs work unchanged.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_CONF_KEY = "spark.checkpoint.dir"


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def scratch_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session; set up on the SparkContext too.

    It is the setting's folder, or else the one given to ``setCheckpointDir``.

    Raises on a cluster session without ``spark.checkpoint.dir``.
    """
    root = spark.conf.get(_CONF_KEY, None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not _is_local(spark):
            raise RuntimeError(
                f"{_CONF_KEY} is not set; jobs need a shared folder for checkpoints "
                "and stream state"
            )
        root = tempfile.mkdtemp(prefix="tillage-")
        spark.conf.set(_CONF_KEY, root)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder path under the shared checkpoint folder (not created yet)."""
    return f"{scratch_root(spark)}/{purpose}-{uuid.uuid4().hex}"
