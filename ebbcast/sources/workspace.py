"""Working storage that outlives any executor: the folder named by ``spark.checkpoint.dir``."""

from __future__ import annotations

import atexit
import logging
import re
import shutil
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

logger = logging.getLogger(__name__)

_CHECKPOINT_DIR_CONF_KEY = "spark.checkpoint.dir"
_LOCAL_MASTER_PATTERN = re.compile(r"local(\[.*\])?")


def ensure_shared_dir(spark: SparkSession) -> str:
    """Return the folder shared by all executors, and set it as the checkpoint directory if unset.

    The setting is optional only in local mode, which falls back to a temporary folder that is
    deleted on exit.
    """
    context = spark.sparkContext
    checkpoint_dir = context.getCheckpointDir()
    shared_dir = spark.conf.get(_CHECKPOINT_DIR_CONF_KEY, None) or checkpoint_dir
    if not shared_dir:
        if not _LOCAL_MASTER_PATTERN.fullmatch(context.master):
            raise RuntimeError(
                f"Set {_CHECKPOINT_DIR_CONF_KEY} to a folder that every executor can reach."
            )
        shared_dir = tempfile.mkdtemp(prefix="ebbcast-")
        atexit.register(shutil.rmtree, shared_dir, ignore_errors=True)
    if not checkpoint_dir:
        context.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def resolve_output_dir(
    spark: SparkSession, requested_dir: str | None, purpose: str
) -> str:
    """Return ``requested_dir`` if given, otherwise a unique path under the shared folder."""
    output_dir = (
        requested_dir or f"{ensure_shared_dir(spark)}/{purpose}-{uuid.uuid4().hex}"
    )
    logger.info("Folder for %s: %s", purpose, output_dir)
    return output_dir


def materialise(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to the shared folder, so that repeated reads don't recompute it."""
    ensure_shared_dir(df.sparkSession)
    return df.checkpoint()
