"""Session-level helpers: where durable state goes.

Jobs that cut lineage or keep streaming progress write under the folder the cluster
names in ``spark.checkpoint.dir``.  A session without that setting gets a private
temporary folder only when it runs in local mode (tests and notebooks); on a cluster
the setting is required, because a machine-local folder would not survive the loss of
an executor.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
#: The private folder that a local application got, so that all its calls share one.
_own: dict[str, str] = {}


def _is_local(spark: SparkSession) -> bool:
    master = spark.sparkContext.master or ""
    return master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and published tables of this session."""
    root = spark.conf.get(CHECKPOINT_CONF, None) or _own.get(spark.sparkContext.applicationId) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not _is_local(spark):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} must name a shared folder when running on a cluster"
            )
        root = tempfile.mkdtemp(prefix="streamtables-")
        _own[spark.sparkContext.applicationId] = root
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(os.path.join(root, "rdd"))
    return root


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the checkpoint root for one run of one job."""
    return os.path.join(checkpoint_root(spark), f"{purpose}-{uuid.uuid4().hex[:12]}")
