"""Per-symbol trade sequences that do not put a whole symbol into one task.

A plain ``Window.partitionBy("symbol")`` over trades sends every trade of a
symbol to one task; one symbol can hold a large share of all trades, so that
task would hold a large share of the data.  Instead:

1. **Position.**  Trades are cut into small *chunks* that are contiguous in
   trade order: (symbol, date, first seven characters of the time of day,
   that is ten seconds of one symbol's trading day).
   Text order of those prefixes agrees with text order of the full time, so
   chunks follow each other in trade order.  Chunk sizes are counted (a
   partial aggregate), a running sum over the small chunk table gives each
   chunk's first position, and ``row_number`` inside each chunk finishes the
   zero-based ``trade_index``.
2. **Blocks with a halo.**  ``trade_index div block_rows`` cuts every
   series into equal blocks.  The last ``halo`` trades of a block are copied
   into the next block, so a window looking back at most ``halo`` trades
   sees everything it needs inside one (symbol, block) partition.  Copies
   are flagged ``_own = false`` and removed after the windows ran.  (Blocks
   smaller than the halo also work: a trade is then copied into every block
   that looks back at it.)

Both shuffles are balanced whatever the symbol skew: chunks hold ten
seconds of one symbol's trading day, and blocks hold ``block_rows`` trades.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

DEFAULT_BLOCK_ROWS = 1 << 16
CHUNK_CHARS = 7


def with_trade_index(
    records: DataFrame, chunk_chars: int = CHUNK_CHARS, tiebreak: Sequence[str] = ("id",)
) -> DataFrame:
    """Adds ``trade_index``: zero-based position in the symbol's trade order.

    Trade order is date, time of day as text, then the ``tiebreak`` columns
    (the record id by default), ascending with NULL date or time last; the
    symbol is compared as stored text and NULL is a series.
    """
    chunk = F.struct(
        F.col("symbol").alias("s"),
        F.col("date").alias("d"),
        F.substring("timestamp", 1, chunk_chars).alias("m"),
    )
    rows = records.withColumn("_chunk", chunk)
    sizes = rows.groupBy("_chunk").agg(F.count(F.lit(1)).alias("_size"))
    earlier = (
        Window.partitionBy(F.col("_chunk.s"))
        .orderBy(F.col("_chunk.d").asc_nulls_last(), F.col("_chunk.m").asc_nulls_last())
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    starts = sizes.select("_chunk", F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_start"))
    within = F.row_number().over(
        Window.partitionBy("_chunk").orderBy(
            F.col("timestamp").asc_nulls_last(), *[F.col(c).asc_nulls_last() for c in tiebreak]
        )
    )
    return (
        rows.withColumn("_within", within)
        .join(starts, "_chunk")
        .select(*records.columns, (F.col("_start") + F.col("_within") - 1).alias("trade_index"))
    )


def with_halo(indexed: DataFrame, halo: int, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Adds ``_blk`` (block the row is placed in) and ``_own`` (its home block).

    A row is also copied into every later block whose trades look back at
    it: the blocks up to the one holding position ``trade_index + halo``.
    With ``halo < block_rows`` that is at most one copy.
    """
    if halo < 0 or block_rows < 1:
        raise ValueError("halo must be >= 0 and block_rows >= 1")
    idx = F.col("trade_index")
    home = F.floor(idx / F.lit(block_rows)).cast("long")
    last = F.floor((idx + F.lit(halo)) / F.lit(block_rows)).cast("long")
    return (
        indexed.withColumn("_home", home)
        .withColumn("_blk", F.explode(F.sequence(home, last)))
        .withColumn("_own", F.col("_blk") == F.col("_home"))
        .drop("_home")
    )


def block_window() -> WindowSpec:
    """Trade-ordered window inside one (symbol, block) partition."""
    return Window.partitionBy("symbol", "_blk").orderBy("trade_index")


def own_rows(framed: DataFrame) -> DataFrame:
    """Drops halo copies and the block columns."""
    return framed.where(F.col("_own")).drop("_own", "_blk")


def running_max_by_series(
    indexed: DataFrame, value: str, out: str, block_rows: int = DEFAULT_BLOCK_ROWS
) -> DataFrame:
    """Adds ``out``: max of ``value`` over the series up to this trade (NULLs ignored).

    Block-local running maxima are completed by the maxima of all earlier
    blocks, taken from the small per-block table.
    """
    blk = F.floor(F.col("trade_index") / F.lit(block_rows)).cast("long")
    rows = indexed.withColumn("_b", blk)
    local = F.max(value).over(
        Window.partitionBy("symbol", "_b")
        .orderBy("trade_index")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    per_block = rows.groupBy("symbol", "_b").agg(F.max(value).alias("_bmax"))
    carry = per_block.select(
        F.struct("symbol", "_b").alias("_bk"),
        F.max("_bmax")
        .over(Window.partitionBy("symbol").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1))
        .alias("_carry"),
    )
    return (
        rows.withColumn("_local", local)
        .withColumn("_bk", F.struct("symbol", "_b"))
        .join(carry, "_bk")
        .withColumn(out, F.greatest("_local", "_carry"))
        .drop("_b", "_bk", "_local", "_carry")
    )
