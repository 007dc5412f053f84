"""Working space that outlives any executor: the shared folder named by `spark.checkpoint.dir`."""

import atexit
import re
import shutil
import tempfile
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. If unset, create a temporary one in local mode, otherwise raise."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors can reach."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="barhouse-")
        atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession) -> str:
    """Return a new unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/barhouse-{uuid4().hex}"


def materialise(df: DataFrame) -> DataFrame:
    """Checkpoint `df` so that steps that read it several times don't recompute it."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()
