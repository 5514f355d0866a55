"""Where jobs put intermediate tables, stream checkpoints and default outputs.

Everything goes under the shared folder named by the session's
``spark.checkpoint.dir``, which every executor can reach. Each run takes a fresh
sub-folder, so no job ever deletes anything to make room for itself.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, read from the session."""
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder that every "
            "executor can reach (HDFS, object store or a shared mount)"
        )
    return folder.rstrip("/")


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the shared checkpoint folder."""
    return f"{shared_dir(spark)}/cinelake/{purpose}/{uuid.uuid4().hex}"


def fresh_table(purpose: str) -> str:
    """A new, unused table name, so that runs sharing a database do not meet."""
    return f"{purpose}_{uuid.uuid4().hex[:12].upper()}"
