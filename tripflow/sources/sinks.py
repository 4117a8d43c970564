"""Output folders: existence checks, fresh scratch folders and text slices."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def _fs_path(spark: SparkSession, path: str):
    jvm = spark._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs, jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS, object store)."""
    fs, jpath = _fs_path(spark, path)
    return bool(fs.exists(jpath))


def make_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file, e.g. to record that a partition is complete."""
    fs, jpath = _fs_path(spark, path)
    fs.create(jpath, True).close()


def delete_own(spark: SparkSession, path: str) -> None:
    """Remove a folder this run created itself (a partly written partition)."""
    fs, jpath = _fs_path(spark, path)
    if fs.exists(jpath):
        fs.delete(jpath, True)


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, from ``spark.checkpoint.dir``."""
    base = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not base:
        base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; it must name a folder shared by the cluster"
        )
    return base.rstrip("/")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, not yet existing folder under the shared checkpoint folder."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point ``SparkContext`` checkpointing at the shared folder if it is not yet."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_dir(spark))


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    Used where a result feeds several writes: they then read the stored copy
    instead of recomputing the plan, and a lost executor costs no recompute of
    the upstream stages.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to a new folder under the shared one and read back.

    Like :func:`cut_lineage`, for large tables: columns take a fraction of the
    space, and a reader loads only those it needs.
    """
    out = fresh_dir(df.sparkSession, label)
    df.write.parquet(out)
    return df.sparkSession.read.schema(df.schema).parquet(out)


def rename(spark: SparkSession, src: str, dst: str) -> None:
    """Move a finished folder into place; the move is what commits it."""
    fs, jsrc = _fs_path(spark, src)
    _, jdst = _fs_path(spark, dst)
    fs.mkdirs(jdst.getParent())
    if not fs.rename(jsrc, jdst):
        raise IOError(f"could not move {src} to {dst}")


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty if it does not exist)."""
    fs, jpath = _fs_path(spark, path)
    if not fs.exists(jpath):
        return []
    return [st.getPath().getName() for st in fs.listStatus(jpath)]
