"""Trade records to and from a relational database over JDBC.

Writes append in parallel, one connection per partition, in batches;
nothing is de-duplicated, as in every other load.  Reads split a numeric
column (the record id by default) into ranges, one per partition, so the
database answers several range queries at once; filters on the returned
frame are pushed into those queries.  Credentials and the driver class
come from the caller, never from this package.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spreadlog.schema import RECORD_COLUMNS, STORE_COLUMNS

# Column types for a table the writer creates, matching the typed store.
CREATE_COLUMN_TYPES = (
    "date DATE, timestamp VARCHAR(20), symbol VARCHAR(20), expiry DATE, "
    "strike_low DECIMAL(18,6), strike_high DECIMAL(18,6), buy_low_ce DECIMAL(18,6), "
    "sell_high_ce DECIMAL(18,6), buy_high_pe DECIMAL(18,6), sell_low_pe DECIMAL(18,6), "
    "net_exec_cost DECIMAL(18,6), theoretical_value VARCHAR(10), irr_tier VARCHAR(20), "
    "target_mismatch VARCHAR(10), profit_per_share DECIMAL(18,6), "
    "total_paper_profit DECIMAL(18,6), file_name VARCHAR(100)"
)


def write_records(
    records: DataFrame,
    url: str,
    table: str,
    properties: dict[str, str],
    batch_size: int = 10000,
    connections: int | None = None,
) -> None:
    """Appends cleaned records (store columns when present) to ``table``."""
    cols = STORE_COLUMNS if set(STORE_COLUMNS) <= set(records.columns) else RECORD_COLUMNS
    out = records.select(*cols)
    if connections is not None:
        out = out.coalesce(connections)
    (
        out.write.mode("append")
        .option("batchsize", batch_size)
        .option("createTableColumnTypes", CREATE_COLUMN_TYPES)
        .jdbc(url, table, properties=properties)
    )


def read_records(
    spark: SparkSession,
    url: str,
    table_or_query: str,
    properties: dict[str, str],
    split_column: str = "id",
    lower: int | None = None,
    upper: int | None = None,
    partitions: int = 8,
) -> DataFrame:
    """Reads a table, or ``(SELECT ...) alias``, in ``partitions`` parallel range scans.

    Without bounds the reader takes one range; give ``lower`` and ``upper``
    (for example the id range) to split the scan.
    """
    if lower is None or upper is None:
        return spark.read.jdbc(url, table_or_query, properties=properties)
    return spark.read.jdbc(
        url,
        table_or_query,
        column=split_column,
        lowerBound=lower,
        upperBound=upper,
        numPartitions=partitions,
        properties=properties,
    )
