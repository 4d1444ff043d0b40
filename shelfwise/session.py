"""Session helpers: building a session and locating the shared work folder."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

# Settings every job in this library relies on.  ANSI mode stays on (the
# expressions use try_cast / try_divide where junk must become null); the
# session time zone is pinned so timestamps read "as written".
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


# Target bytes per task for scans and shuffles.  Large enough to keep task
# counts manageable on a 1000-executor cluster, small enough that a task's
# aggregation buffers and sort runs fit in executor memory without spilling.
PARTITION_BYTES = 256 * 1024 * 1024


def scale_conf(input_bytes: int, partition_bytes: int = PARTITION_BYTES) -> dict[str, str]:
    """Sizing for a run over ``input_bytes`` of Parquet.

    The initial shuffle partition count follows the input size (about one
    partition per ``partition_bytes``, never fewer than 200); adaptive
    execution then coalesces small partitions towards the same advisory size
    and splits skewed ones, so the setting holds from gigabytes to 100 TB.
    """
    partitions = max(200, -(-input_bytes // partition_bytes))
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(4 * partition_bytes),
    }


def build_session(app_name: str = "shelfwise", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the library's defaults applied.

    ``master`` and ``shuffle_partitions`` are only set when given, so a
    cluster submission keeps its own values.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_dir(spark: SparkSession, *parts: str) -> str:
    """Folder for this application's intermediate tables and lineage cuts.

    It lives in the shared folder the cluster names in
    ``spark.checkpoint.dir``.  When that is unset and the session runs in
    local mode, a fresh run folder is created and registered as the
    checkpoint folder; on a cluster an unset folder is an error, because a
    machine-local folder would not be visible to the executors.
    """
    sc = spark.sparkContext
    base = sc.getCheckpointDir()
    if base is None:
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if configured:
            sc.setCheckpointDir(configured)
        elif sc.master.startswith("local"):
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="shelfwise-run-"))
        else:
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder shared "
                "by all executors before running shelfwise jobs")
        base = sc.getCheckpointDir()
    return "/".join([base.rstrip("/"), "shelfwise", *parts])


OUTPUT_SETTING = "spark.shelfwise.output.dir"


def outputs_dir(spark: SparkSession, *parts: str) -> str:
    """Folder for published tables, the same for every application.

    It is the one that the session setting ``spark.shelfwise.output.dir`` names,
    or else ``shelfwise-outputs`` in the shared checkpoint folder.  Spark gives each
    application a folder of its own in there; published tables lie beside those.
    """
    base = spark.conf.get(OUTPUT_SETTING, None)
    if not base:
        application = work_dir(spark).rsplit("/", 1)[0]
        base = application.rsplit("/", 1)[0] + "/shelfwise-outputs"
    return "/".join([base.rstrip("/"), *parts])
