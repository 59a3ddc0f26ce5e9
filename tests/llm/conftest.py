"""Python workers import the library from the folder above."""

import os
from pathlib import Path

import pytest

from spreadlog.llm import tables

root = str(Path(__file__).resolve().parents[2])
os.environ["PYTHONPATH"] = os.pathsep.join(filter(None, [root, os.environ.get("PYTHONPATH")]))


@pytest.fixture()
def resplit(spark, tmp_path):
    """Writes rows to eight files, and gives a ``cut`` after which files are split in another way."""
    size = "spark.sql.files.maxPartitionBytes"

    def write(rows, schema):
        for i in range(8):
            spark.createDataFrame(rows[i::8], schema).coalesce(1).write.mode("append").parquet(str(tmp_path / "docs"))
        return spark.read.parquet(str(tmp_path / "docs"))

    def cut(df, name):
        out = tables.cut(df, name)
        spark.conf.set(size, "4m")
        return out

    spark.conf.set(size, "128m")
    yield write, cut
    spark.conf.unset(size)
