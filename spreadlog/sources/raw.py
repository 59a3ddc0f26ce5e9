"""Raw trade-log lines, aligned by column name.

Two kinds of input carry raw lines:

* Parquet tables whose columns are the renamed logger headers, all text
  (``read_raw_tables``).  Line order is the Parquet row index.
* Folders of CSV files as the logger writes them (``scan_csv_folder``).
  Files are grouped by header line and each group is scanned once with its
  own column names, so files whose columns come in a different order never
  shift values into the wrong column.

Both return the aligned all-text layout (``ALIGNED_COLUMNS``) plus three
hidden columns that fix load order: ``_source`` (input ordinal), ``_path``
(physical file), ``_split`` and ``_line`` (position of the line inside its
file split).  The driver reads no data but the first line of CSV files.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spreadlog.operators.cleaning import rename_headers
from spreadlog.schema import ALIGNED_COLUMNS
from spreadlog.session import list_files

ORDER_COLUMNS = ["_source", "_path", "_split", "_line"]
RAW_TABLES = ("trade_log", "trade_log_legacy")


def align(frames: Sequence[DataFrame], keep: Sequence[str] = ()) -> DataFrame:
    """UNION ALL by column name; columns a frame lacks are NULL, extras dropped."""
    if not frames:
        raise ValueError("no raw input to align")
    merged = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
    present = set(merged.columns)
    cols = [
        (F.col(c) if c in present else F.lit(None)).cast("string").alias(c)
        for c in ALIGNED_COLUMNS
    ]
    return merged.select(*cols, *[F.col(c) for c in keep if c in present])


def read_raw_table(spark: SparkSession, path: str, source: int = 0) -> DataFrame:
    """One Parquet table of raw lines with its load-order columns."""
    df = spark.read.parquet(path)
    return df.select(
        *df.columns,
        F.lit(source).alias("_source"),
        F.col("_metadata.file_path").alias("_path"),
        F.lit(0).cast("long").alias("_split"),
        F.col("_metadata.row_index").alias("_line"),
    )


def read_raw_tables(
    spark: SparkSession, data_dir: str, tables: Sequence[str] = RAW_TABLES
) -> DataFrame:
    """Raw lines of both logger formats in ``data_dir``, aligned by name."""
    frames = [
        read_raw_table(spark, f"{data_dir.rstrip('/')}/{t}.parquet", i)
        for i, t in enumerate(tables)
    ]
    return align(frames, keep=ORDER_COLUMNS)


def raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aligned raw lines without the load-order columns."""
    return read_raw_tables(spark, data_dir).select(*ALIGNED_COLUMNS)


def source_file_name(path: Column) -> Column:
    """Base name of a file URI, with URL escapes undone ('+' kept as '+')."""
    name = F.element_at(F.split(path, "/"), -1)
    return F.url_decode(F.replace(name, F.lit("+"), F.lit("%2B")))


def _header(spark: SparkSession, path: str) -> str:
    """The first line of a file; nothing after it is read."""
    jvm = spark.sparkContext._jvm
    file = jvm.org.apache.hadoop.fs.Path(path)
    stream = file.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).open(file)
    try:
        return jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8")).readLine() or ""
    finally:
        stream.close()


def scan_csv_folder(
    spark: SparkSession,
    folder: str,
    glob: str = "*.csv",
    source: int = 0,
    skip_names: Collection[str] = (),
) -> DataFrame:
    """Every CSV file directly in ``folder``: text columns aligned by header name.

    Headers are renamed to record columns (``HEADER_TO_COLUMN``); unknown
    headers pass through under their own name and are then dropped by the
    alignment.  ``file_name`` is the base name of each line's file.  Files
    whose base name is in ``skip_names`` are left out of the listing, so
    they are never read.  A folder without files to read is an error.
    """
    skip = set(skip_names)
    paths = [p for p in list_files(spark, folder, glob) if unquote(p.rsplit("/", 1)[-1]) not in skip]
    if not paths:
        raise FileNotFoundError(f"no files matching {glob!r} to read in {folder}")
    return scan_csv_files(spark, paths, source)


def scan_csv_files(
    spark: SparkSession, paths: Sequence[str], source: int = 0, multi_line: bool = False
) -> DataFrame:
    """The given CSV files: text columns aligned by header name, one scan per column layout.

    A ``file_name`` column in a file is kept; other files give their base name.
    Cells with line breaks need ``multi_line``, which reads each file in one task.
    """
    with ThreadPoolExecutor(max_workers=16) as pool:
        headers = list(pool.map(lambda path: _header(spark, path), paths))
    groups: dict[str, list[str]] = {}
    for path, header in zip(paths, headers):
        groups.setdefault(header, []).append(path)
    frames = []
    for same in groups.values():
        df = rename_headers(
            spark.read.option("header", True).option("escape", '"').option("multiLine", multi_line).csv(sorted(same))
        )
        file = F.col("_metadata.file_path")
        name = F.col("file_name") if "file_name" in df.columns else source_file_name(file)
        frames.append(df.select(
            *[F.col(f"`{c}`") for c in df.columns if c != "file_name"],
            name.alias("file_name"),
            F.lit(source).alias("_source"),
            file.alias("_path"),
            F.col("_metadata.file_block_start").alias("_split"),
            F.monotonically_increasing_id().alias("_line"),
        ))
    return align(frames, keep=ORDER_COLUMNS)
