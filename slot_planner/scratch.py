"""Materialization of intermediate results to shared storage, so that they survive executor loss."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from weakref import WeakSet

from pyspark.sql import DataFrame, SparkSession

from slot_planner.files import escape_glob, resolve_hadoop_path

CHECKPOINT_SETTING = "spark.checkpoint.dir"

Materializer = Callable[[DataFrame], DataFrame]

# DataFrames returned by ``checkpoint_table`` and ``stage_to_parquet``. Workspace tables are excluded
# because their files are deleted when the workspace exits.
_materialized_tables: WeakSet[DataFrame] = WeakSet()


def shared_folder(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``, or else the context's checkpoint folder.

    With neither, a session on a single machine gets a temporary folder. A cluster must name one.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    shared_dir = spark.conf.get(CHECKPOINT_SETTING, None) or checkpoint_dir
    if shared_dir is None:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="slot_planner-")
    if checkpoint_dir is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique, unused path in the shared directory."""
    return f"{shared_folder(spark)}/slot_planner/{label}-{uuid.uuid4().hex}"


def checkpoint_table(df: DataFrame) -> DataFrame:
    """Eagerly write a DataFrame to a reliable checkpoint, unless it is already checkpointed or staged."""
    if df in _materialized_tables:
        return df
    shared_folder(df.sparkSession)
    return _mark_materialized(df.checkpoint())


def stage_to_parquet(df: DataFrame, label: str) -> DataFrame:
    """Materialize a DataFrame as Parquet. Slower than ``checkpoint_table``, but suited to iterative state.

    A checkpoint retains the optimizer's size estimate, which grows without bound as each iteration's
    joins multiply it. Reading back from files resets the estimate to the actual size.
    """
    return _mark_materialized(
        _write_and_read_back(df, new_scratch_path(df.sparkSession, label))
    )


@contextmanager
def workspace(spark: SparkSession, label: str) -> Iterator[Materializer]:
    """Yield a function like ``stage_to_parquet`` for DataFrames that are only read inside the ``with`` block.

    They are written to a dedicated scratch directory that is deleted on exit.
    """
    scratch_dir = new_scratch_path(spark, label)
    try:
        yield lambda df: _write_and_read_back(df, f"{scratch_dir}/{uuid.uuid4().hex}")
    finally:
        file_system, hadoop_path = resolve_hadoop_path(spark, scratch_dir)
        file_system.delete(hadoop_path, True)


def _mark_materialized(df: DataFrame) -> DataFrame:
    _materialized_tables.add(df)
    return df


def _write_and_read_back(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(escape_glob(path))
