"""Session settings and the shared folder that jobs write their tables into."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC wall clock for load times, ANSI arithmetic so a
# decimal overflow raises instead of turning into NULL, and adaptive execution so
# shuffle partitions are coalesced and skewed join partitions split at run time.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "loomstar") -> SparkSession:
    """A session with the settings above, for local runs and tests."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in SESSION_SETTINGS.items():
        builder = builder.config(key, value)
    builder = (
        builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def apply_settings(spark: SparkSession) -> None:
    """Set the session settings the jobs depend on (runtime-modifiable ones only)."""
    for key, value in SESSION_SETTINGS.items():
        spark.conf.set(key, value)


def shared_folder(spark: SparkSession) -> str:
    """The shared folder for written tables and checkpoints.

    It is the cluster's ``spark.checkpoint.dir``. Only a local-mode session without
    that setting gets a fresh private folder, so tests and single-machine runs work;
    on a cluster an unset value is an error, since a machine-local folder would be
    invisible to other executors.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    sc = spark.sparkContext
    ctx_dir = sc.getCheckpointDir()
    if conf_dir:
        if not ctx_dir:
            sc.setCheckpointDir(conf_dir)
        return conf_dir.rstrip("/")
    if ctx_dir:
        # The context appends its own sub-folder; write tables next to it.
        return os.path.dirname(ctx_dir.rstrip("/"))
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    root = tempfile.mkdtemp(prefix="loomstar-")
    sc.setCheckpointDir(root)
    return root


def file_system(spark: SparkSession, path: str):
    """Hadoop's view of ``path`` and the file system that holds it."""
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    return found, found.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())


def path_exists(spark: SparkSession, path: str) -> bool:
    found, system = file_system(spark, path)
    return system.exists(found)


def new_folder(spark: SparkSession, name: str) -> str:
    """A fresh, never used path under the shared folder for one run's output."""
    return f"{shared_folder(spark)}/{name}/{uuid.uuid4().hex}"


_made: dict[str, dict[str, bool]] = {}  # per application: paths it wrote, and whether they are intermediate


def made_paths(spark: SparkSession) -> dict[str, bool]:
    """What this run wrote and may remove again; True for intermediate tables."""
    return _made.setdefault(spark.sparkContext.applicationId, {})


def removable(spark: SparkSession, path: str, intermediate: bool = False) -> str:
    """Remember ``path``, which this run is about to write, as one that ``plans.cleanup`` may remove."""
    made_paths(spark)[path] = intermediate
    return path


def scratch_folder(spark: SparkSession, name: str) -> str:
    """A new folder for intermediate tables."""
    return removable(spark, new_folder(spark, name), intermediate=True)


COMPRESSION = {"compression": "zstd"}  # for large tables; smaller files than with Spark's default


def stored(df: DataFrame, name: str) -> DataFrame:
    """Compute ``df`` once: write it to a new folder under the shared one and read it back.

    A lost executor does not lose it, and its measured size decides how it is joined.
    """
    path = scratch_folder(df.sparkSession, name)
    df.write.options(**COMPRESSION).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
