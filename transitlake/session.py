"""Session settings and the shared working folder of side-effecting jobs."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the operators rely on: UTC session clock (clock and file-age
# arithmetic is defined in UTC), adaptive execution for runtime re-planning
# and skew splitting, no web UI.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# Tasks per core that list the folders of a zone.
LISTING_TASKS_PER_CORE = 4


def build_session(master: str | None = None, shuffle_partitions: int | None = None,
                  app_name: str = "transitlake", **extra: str) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect.

    The master and the number of shuffle partitions belong to the deployment
    (``spark-submit`` and its defaults); they are set here only when passed.
    """
    builder = SparkSession.builder.appName(app_name)
    settings = dict(SESSION_SETTINGS)
    if master is not None:
        builder = builder.master(master)
    if shuffle_partitions is not None:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(extra)
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def list_folders_together(spark: SparkSession) -> None:
    """Let each task list many folders from now on, a few tasks per core.

    A zone has a folder per delivered file, and Spark would start a task for
    each one whenever it lists the zone. A lower setting stays as it is.
    """
    setting = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    tasks = LISTING_TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    spark.conf.set(setting, str(min(tasks, int(spark.conf.get(setting)))))


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting names storage every executor can reach, and all
    checkpoints and job outputs of this package go below it. A local run or a
    test may leave it unset and gets a fresh local folder; on a cluster an
    unset folder is an error, since executors could not see a local one.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if not current:
        current = spark.conf.get("spark.checkpoint.dir", None)
        if not current:
            if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
                raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
            current = tempfile.mkdtemp(prefix="transitlake-ckpt-")
        sc.setCheckpointDir(current)
    return current.rstrip("/")


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder below the shared checkpoint folder for one run."""
    root = checkpoint_root(spark)
    return f"{root}/transitlake-work/{name}-{uuid.uuid4().hex[:12]}"
