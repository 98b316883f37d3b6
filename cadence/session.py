"""Where jobs keep their durable intermediate and output files.

Jobs write checkpoints, intermediate tables, streaming state and result
tables under the shared folder that the cluster names in
`spark.checkpoint.dir`. The folder is read from the session. Only a local
session, where one machine is the whole cluster, may leave it unset; the
session's warehouse folder is used then.
"""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import SparkSession


class SharedFolderMissing(RuntimeError):
    """Raised when the session names no shared checkpoint folder."""


def shared_dir(spark: SparkSession) -> str:
    """The session's shared folder for checkpoints and job output.

    In order: `spark.checkpoint.dir`; the folder given to
    SparkContext.setCheckpointDir; in a local session, a folder inside the
    warehouse. The same settings give the same folder in every session.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    sc = spark.sparkContext
    runtime = sc.getCheckpointDir()
    if runtime:
        return os.path.dirname(runtime.rstrip("/"))  # Spark adds a folder of its own per session
    if sc.master.split("[")[0] == "local":
        return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/cadence-work"
    raise SharedFolderMissing(
        "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
    )


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Makes sure DataFrame.checkpoint() writes into the shared folder."""
    folder = shared_dir(spark)
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def job_dir(spark: SparkSession, job: str, *inputs: str) -> str:
    """A stable per-job folder under the shared folder, keyed by its inputs.

    Reruns of the same job over the same inputs land in the same folder, so
    overwrites replace earlier output and streams resume from their state.
    """
    digest = hashlib.sha1("\x00".join(inputs).encode()).hexdigest()[:12]
    return os.path.join(shared_dir(spark), "cadence", job, digest)


def materialize(df, label: str = "table"):
    """Writes `df` as a Parquet table under the shared folder and returns it read back.

    This cuts the lineage like `checkpoint()`, but stores columnar files
    instead of serialised rows, so writing and re-reading are cheaper and
    later scans prune columns. Each call gets its own folder under
    `<shared>/cadence/scratch`; like checkpoint files, these are left for
    the shared folder's retention policy to expire.
    """
    spark = df.sparkSession
    path = os.path.join(shared_dir(spark), "cadence", "scratch", f"{label}-{uuid.uuid4().hex}")
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
