"""Session settings and shared work locations.

All jobs read timestamps as UTC. Jobs that write intermediate tables place
them under the cluster's checkpoint folder (``spark.checkpoint.dir``), which
on a cluster is shared storage; a local session that has none gets one under
its warehouse folder.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone so that dates and hours are UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and staged tables.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder). When neither
    is set, a local session gets one below the warehouse folder; on a cluster that
    could be a disk that only the driver sees, so it is an error.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError(f"set {CHECKPOINT_CONF} to a folder that the driver and all executors share")
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = warehouse.rstrip("/") + "/_checkpoints"
        try:
            spark.conf.set(CHECKPOINT_CONF, root)
        except Exception:
            # Core settings may be fixed once the session runs; the context's folder below still applies.
            pass
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists in its file system; any other trouble with it is an error."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(target)


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """The paths that a Hadoop glob pattern matches."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    return [s.getPath().toString() for s in found or []]


def write_once(spark: SparkSession, path: str, text: str) -> None:
    """Create the small file ``path`` with ``text``, whole or not at all.

    Of several writers that try at once, one succeeds; the others get a FileExistsError.
    """
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    target = jvm.org.apache.hadoop.fs.Path(path)
    fs = target.getFileSystem(conf)
    draft = jvm.org.apache.hadoop.fs.Path(target.getParent(), f"_{uuid.uuid4().hex}")
    fs.mkdirs(target.getParent())
    if fs.getUri().getScheme() == "file":  # Hadoop looks for the file before it renames; a link is one step
        local = draft.toUri().getPath()
        with open(local, "w", encoding="utf-8") as f:
            f.write(text)
        try:
            os.link(local, target.toUri().getPath())
        finally:
            os.unlink(local)
        return
    out = fs.create(draft)
    out.write(bytearray(text, "utf-8"))
    out.close()
    rename = getattr(jvm.org.apache.hadoop.fs, "Options$Rename")
    options = spark.sparkContext._gateway.new_array(rename, 1)
    options[0] = rename.NONE
    try:
        jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), conf).rename(draft, target, options)
    except Exception as e:
        fs.delete(draft, False)
        if fs.exists(target):
            raise FileExistsError(path) from e
        raise


def run_location(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the checkpoint root."""
    return f"{checkpoint_root(spark)}/{job}/run-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and cut its lineage."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
