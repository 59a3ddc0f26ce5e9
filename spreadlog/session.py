"""Where jobs keep intermediate and output folders.

Jobs that must write (stores, exports, streaming checkpoints) put their
folders under the session's ``spark.checkpoint.dir``, the shared folder a
cluster names for this purpose.  Each run takes a fresh sub-folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Taken from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    When neither is set, a session in local mode - one machine, so any local
    folder is shared - gets a new temporary folder; any other session fails.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.startswith("local"):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="spreadlog-checkpoints-"))
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return root.rstrip("/")


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/spreadlog/{name}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system (local, HDFS, object store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def remove_folder(spark: SparkSession, path: str) -> None:
    """Deletes a folder that the caller made with ``fresh_folder`` and needs no longer."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)


def list_subfolders(spark: SparkSession, path: str) -> list[str]:
    """Names of the direct sub-folders of ``path`` (empty when it is absent)."""
    if not path_exists(spark, path):
        return []
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory())


def materialize(df: DataFrame) -> DataFrame:
    """Writes ``df`` once to the session's checkpoint folder and returns it read back.

    Used where a plan reads the same expensive intermediate twice: both reads
    then come from the checkpoint instead of recomputing it, and lost
    executors cannot force the recomputation either.
    """
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_root(df.sparkSession))
    return df.checkpoint(eager=True)


def modified_at(spark: SparkSession, path: str) -> int | None:
    """Modification time of ``path`` in milliseconds, or None when it does not exist."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return None
    return int(fs.getFileStatus(hpath).getModificationTime())


def list_files(spark: SparkSession, folder: str, glob: str = "*") -> list[str]:
    """Paths of the files directly in ``folder`` whose names match ``glob``, sorted."""
    jvm = spark.sparkContext._jvm
    pattern = jvm.org.apache.hadoop.fs.Path(folder.rstrip("/") + "/" + glob)
    fs = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = fs.globStatus(pattern) or []
    return sorted(s.getPath().toString() for s in found if s.isFile())
