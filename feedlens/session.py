"""Session settings and shared working storage.

Jobs that must write intermediate tables (stream checkpoints, live tables, staged
files, lineage cuts) put them under the shared folder the cluster names in
`spark.checkpoint.dir`. On a local session without that setting a fresh folder is
made for the run; on a cluster the setting is required, since a machine-local folder
would not be visible to other executors.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are written for: adaptive execution (runtime coalescing, skew-join
# splitting, broadcast of sides measured small), UTC session time, no web UI.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def local_session(cores: int | str = "*", shuffle_partitions: int = 8,
                  app: str = "feedlens", extra: dict | None = None) -> SparkSession:
    """A local session with the recommended settings, for development and tests."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf["spark.driver.memory"] = "8g"
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder, set on the session or made for a local run."""
    root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="feedlens-checkpoints-")
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df):
    """Write `df` once to the shared checkpoint folder and continue from that copy.

    A reliable checkpoint survives lost executors (unlike a local one) and keeps the
    data's partitioning, so plans that read it several times neither recompute its
    lineage nor shuffle it again.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stage_table(df, purpose: str):
    """Write `df` as a Parquet table in a new folder under the checkpoint root and read
    it back.

    Unlike a checkpoint (serialized rows), the written table is columnar: each later
    scan reads only the columns it needs.
    """
    spark = df.sparkSession
    path = work_dir(spark, purpose)
    df.write.parquet(path)
    return spark.read.parquet(path)


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the calling job made itself, on whatever storage it is."""
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    folder.getFileSystem(conf).delete(folder, True)


class Scratch:
    """Intermediate tables of one job: written under the checkpoint root, and removed
    when the `with` block ends, so that only the job's result stays.

    A result that still reads them must be written before the block ends; `result`
    does that in a folder of its own.
    """

    def __init__(self, spark: SparkSession, purpose: str):
        self.spark, self.purpose = spark, purpose
        self.folder = work_dir(spark, purpose)
        self.tables = 0

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *_) -> None:
        remove_folder(self.spark, self.folder)

    def table(self, df):
        """Write `df` once and continue from the written copy."""
        self.tables += 1
        path = f"{self.folder}/{self.tables}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def result(self, df):
        """Write the job's result beside the intermediate tables, to stay after them."""
        return stage_table(df, f"{self.purpose}-result")
