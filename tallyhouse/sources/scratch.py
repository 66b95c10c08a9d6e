"""Store intermediate results in the shared checkpoint directory, so they survive executor loss."""

import os
import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import urlparse

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tallyhouse.functions.columns import alias_columns


def get_checkpoint_root(spark: SparkSession) -> str:
    """This application's folder under `spark.checkpoint.dir`.

    Without that setting a local session gets a temporary folder. A cluster gets an error, since
    its machines would each see a different one.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    current_dir = sc.getCheckpointDir()
    if configured_dir:
        if os.path.normpath(urlparse(configured_dir).path) not in (current_dir or ""):
            sc.setCheckpointDir(configured_dir)
    elif current_dir is None:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallyhouse-"))
    return sc.getCheckpointDir()


def resolve_output_dir(spark: SparkSession, out_dir: str | None, job_name: str) -> str:
    """Return `out_dir` if given, otherwise a unique path on shared storage for this job run."""
    return out_dir or f"{get_checkpoint_root(spark)}/{job_name}-{uuid.uuid4().hex}"


def checkpointed(df: DataFrame) -> DataFrame:
    """Materialize `df` and truncate its lineage with a reliable checkpoint."""
    get_checkpoint_root(df.sparkSession)
    return df.checkpoint()


def checkpointed_with_totals(
    df: DataFrame, *aggregates: Column
) -> tuple[DataFrame, list]:
    """Checkpoint `df` and compute global aggregates in the same pass."""
    observation = Observation()
    metrics = {
        f"total_{index}": aggregate for index, aggregate in enumerate(aggregates)
    }
    checkpointed_df = checkpointed(df.observe(observation, *alias_columns(metrics)))
    totals = observation.get
    return checkpointed_df, [totals[name] for name in metrics]


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache `df` for reuse across actions and unpersist it on exit. Lost blocks are recomputed."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()
