"""Intermediate tables that several steps of one job read."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spreadlog.session import fresh_folder, remove_folder

#: Cells that a table may hold and still be sent whole to every executor (16 bytes each at most).
BROADCAST_CELLS = 1_000_000
#: Bytes of texts that a task works on at a time.
PART_BYTES = 1 << 21
#: Rows that Spark hands to a Python worker at once while a table is written; its own default is ten times as many.
BATCH_ROWS, _BATCH_SETTING = "1000", "spark.sql.execution.arrow.maxRecordsPerBatch"

_written: list[list[str]] = []
_kept: dict[tuple, Any] = {}


def cut(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` to the session's shared folder and returns it read back.

    Later steps then read the table instead of computing it again, also after
    executors were lost.
    """
    spark, path = df.sparkSession, fresh_folder(df.sparkSession, f"llm/{name}")
    usual = spark.conf.get(_BATCH_SETTING)
    spark.conf.set(_BATCH_SETTING, BATCH_ROWS)
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        spark.conf.set(_BATCH_SETTING, usual)
    for paths in _written[-1:]:
        paths.append(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[list[str]]:
    """Deletes the tables that ``cut`` writes inside, but for those taken off the list that this gives."""
    _written.append(paths := [])
    try:
        yield paths
    finally:
        _written.remove(paths)
        for path in paths:
            remove_folder(spark, path)


def kept(build: Callable[..., Any], *args: Any) -> Any:
    """``build(*args)``, which a Python worker keeps for its next tasks until something else is to be kept."""
    if (build, args) not in _kept:
        _kept.clear()  # before the next one takes memory
        _kept[build, args] = build(*args)
    return _kept[build, args]


def light(table: DataFrame, cells: Column | int = 1) -> DataFrame:
    """Marks a written table for broadcasting if it is measured to be small.

    ``cells`` says how many values of up to 16 bytes a row holds.  A larger
    table is returned as it is, so the join shuffles both sides.
    """
    cells = F.lit(cells) if isinstance(cells, int) else cells
    total = table.agg(F.coalesce(F.sum(cells), F.lit(0))).first()[0]
    return F.broadcast(table) if total <= BROADCAST_CELLS else table


def in_parts(batches: Iterator[pa.RecordBatch], rows: int = 500, size: int = PART_BYTES) -> Iterator[pa.RecordBatch]:
    """Spark's batches in smaller ones, so that a task works on few texts at a time.

    A part has up to ``rows`` rows, and texts of up to ``size`` bytes unless a single one is longer.
    """
    for batch in batches:
        ends = np.zeros(batch.num_rows, np.int64)
        for column in batch.columns:
            if pa.types.is_string(column.type) or pa.types.is_binary(column.type):
                ends += pc.binary_length(column).fill_null(0).to_numpy(zero_copy_only=False)
        ends, at = ends.cumsum(), 0
        while at < batch.num_rows:
            before = ends[at - 1] if at else 0
            end = min(at + rows, max(at + 1, int(np.searchsorted(ends, before + size, "right"))))
            yield batch.slice(at, end - at)
            at = end
    pa.default_memory_pool().release_unused()  # Spark keeps the worker for other work
