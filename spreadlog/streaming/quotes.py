"""Taking in a feed of option quotes as it arrives."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spreadlog.operators.quotes import current_quotes

QUOTE_SCHEMA = (
    "quote_id long, quote_time timestamp_ntz, symbol string, expiry date, strike decimal(18,6), "
    "spot_price decimal(18,6), risk_free_rate decimal(18,6), lot_size long, call_bid decimal(18,6), "
    "call_ask decimal(18,6), put_bid decimal(18,6), put_ask decimal(18,6)"
)


def quote_stream(spark: SparkSession, landing: str, glob: str = "*.parquet") -> DataFrame:
    """Quotes of the feed's files as they land in ``landing``, or in folders there whose names match ``glob``."""
    return spark.readStream.schema(QUOTE_SCHEMA).parquet(f"{landing.rstrip('/')}/{glob}")


def store_quotes(quotes: DataFrame, path: str, checkpoint: str) -> StreamingQuery:
    """Appends the quotes present to ``path``, one folder a day; started again, it goes on where it stopped."""
    return (
        quotes.withColumn("date", F.to_date("quote_time"))
        .writeStream.partitionBy("date").option("checkpointLocation", checkpoint)
        .trigger(availableNow=True).format("parquet").start(path)
    )


def stored_quotes(spark: SparkSession, path: str) -> DataFrame:
    """The valid quotes of a quote store: of those sent several times, the last."""
    return current_quotes(spark.read.schema(f"{QUOTE_SCHEMA}, date date").parquet(path))
