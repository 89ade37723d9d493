"""Publishing tables so that readers only ever see complete data.

``publish_parquet`` writes a DataFrame into a staging folder beside its destination, renames the folder into
place when Spark's job commit has finished, and writes a marker file last. Only a folder with the marker
counts as complete, also where renaming copies file by file, as on object stores. A restarted job skips complete
tables and writes the others again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def jvm_path(spark: SparkSession, path: str):
    """A path and the file system it is in."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def work_root(spark: SparkSession) -> str:
    """The shared folder for intermediate data: the cluster's ``spark.checkpoint.dir``.

    When it is unset on a local session (tests, a laptop), a fresh folder is created and
    registered as the checkpoint folder; on a cluster the setting is required, because a
    machine-local folder is not visible to other executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(root)
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    import tempfile

    root = tempfile.mkdtemp(prefix="tablekit-")
    spark.sparkContext.setCheckpointDir(root)
    spark.conf.set("spark.checkpoint.dir", root)
    return root


def new_run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared work root for one run of a job."""
    return f"{work_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def exists(spark: SparkSession, path: str) -> bool:
    p, fs = jvm_path(spark, path)
    return bool(fs.exists(p))


def stored_bytes(spark: SparkSession, path: str) -> int:
    """Total size of the files under ``path``."""
    p, fs = jvm_path(spark, path)
    return int(fs.getContentSummary(p).getLength())


_MARKER = "_PUBLISHED"


def is_published(spark: SparkSession, path: str) -> bool:
    """Whether a table was published completely under ``path``."""
    return exists(spark, f"{path.rstrip('/')}/{_MARKER}")


def published_under(spark: SparkSession, folder: str) -> list[str]:
    """The completely published tables directly under ``folder``, whatever stopped runs left beside them."""
    p, fs = jvm_path(spark, folder)
    paths = [f"{folder.rstrip('/')}/{f.getPath().getName()}" for f in fs.listStatus(p)] if fs.exists(p) else []
    return sorted(path for path in paths if is_published(spark, path))


def publish_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` to a staging folder, rename it to ``path``, and mark it as complete.

    Publishing never replaces a complete table and removes nothing. What a stopped run left under
    ``path`` is renamed to a hidden folder beside it.
    """
    spark = df.sparkSession
    path = path.rstrip("/")
    if is_published(spark, path):
        raise FileExistsError(f"table already published at {path}")
    parent = path.rsplit("/", 1)[0]
    tag = uuid.uuid4().hex[:12]
    # Readers skip names that start with '_', unless they hold a '=' as partition folders do.
    staging = f"{parent}/_staging-{tag}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(staging)
    src, fs = jvm_path(spark, staging)
    dst, _ = jvm_path(spark, path)
    fs.mkdirs(dst.getParent())
    if fs.exists(dst) and not fs.rename(dst, jvm_path(spark, f"{parent}/_incomplete-{tag}")[0]):
        raise OSError(f"could not move the incomplete table at {path} aside")
    if not fs.rename(src, dst):
        raise OSError(f"could not publish {staging} as {path}")
    fs.create(jvm_path(spark, f"{path}/{_MARKER}")[0]).close()
    return path
