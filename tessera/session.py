"""Session settings and shared output folders.

The library never creates a session inside a job: callers own the session. The
``build_session`` helper exists for command-line use and tests; it turns on the
settings the jobs are designed for (adaptive execution with skew-join splitting,
a UTC session clock and no web UI).
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.sql.sources.partitionOverwriteMode": "static",
}


def build_session(master: str = "local[*]", app_name: str = "tessera",
                  shuffle_partitions: int | None = None,
                  checkpoint_dir: str | None = None,
                  extra_conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    if checkpoint_dir and not checkpoint_root(spark):
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
        spark.conf.set("spark.checkpoint.dir", checkpoint_dir)
    return spark


def checkpoint_root(spark: SparkSession) -> str | None:
    """The shared folder the cluster names for checkpoints, or None when unset."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
    if jdir.isDefined():
        return jdir.get()
    return None


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder under the shared checkpoint folder.

    Jobs that must write (layouts, CSV exports, stream state) and were given no
    output location write here. The folder is new for every call, so a run never
    touches another run's files.
    """
    root = checkpoint_root(spark)
    if not root:
        raise ValueError(
            "no output location given and spark.checkpoint.dir is unset; "
            "pass an output path or set spark.checkpoint.dir to a shared folder")
    return f"{root.rstrip('/')}/tessera-{label}-{uuid.uuid4().hex[:12]}"


def join_path(base: str, *parts: str) -> str:
    """Join path segments with '/', for local paths and URIs alike."""
    out = base.rstrip("/")
    for part in parts:
        out = f"{out}/{part.strip('/')}"
    return out


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on any file system Spark can read."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jpath)


def written_once(df, label: str):
    """Write ``df`` to a new folder under the checkpoint folder and read it back.

    Later steps read only the columns they need, and all see the same rows. Without a
    checkpoint folder the rows are kept with ``persist``.
    """
    spark = df.sparkSession
    if not checkpoint_root(spark):
        return df.persist()
    path = new_run_dir(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def reusable(df):
    """Materialise a result that later steps read several times.

    With a checkpoint folder the rows are written there and the lineage is cut
    (``checkpoint``), which survives the loss of an executor; without one they are
    kept with ``persist`` and recomputed from the plan if a block is lost.
    """
    if checkpoint_root(df.sparkSession):
        if not df.sparkSession.sparkContext._jsc.sc().getCheckpointDir().isDefined():
            df.sparkSession.sparkContext.setCheckpointDir(checkpoint_root(df.sparkSession))
        return df.checkpoint(eager=True)
    return df.persist()
