"""SparkSession builder and config tuned for these jobs. The jobs also run on any other session."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Let AQE choose between broadcast, shuffle and skew joins using runtime statistics.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Card lines and pages compress by 20x or more, so even small files are worth splitting.
    "spark.sql.files.openCostInBytes": str(256 * 1024),
    # Staged and iterative jobs run many short queries, whose cost is dominated by query
    # planning, plan descriptions and code generation.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "5000",
}
SMALL_BUFFER_CONF = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(2**20),
    "parquet.page.size.row.check.min": "1",
}
# Card lines expand to about 50x their on-disk size in a sort or aggregation.
SMALL_SCAN_BYTES = 2**22
SMALL_SHUFFLE_BYTES = 2**24
FILES_PER_TASK = 256


def build_session(
    master: str | None = None, settings: dict | None = None
) -> SparkSession:
    """Get or create a session. If omitted, ``master`` comes from spark-submit or the defaults."""
    builder = SparkSession.builder.appName("deckspark").config(
        map=DEFAULT_SPARK_CONF | (settings or {})
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


def set_defaults(spark: SparkSession, settings: dict[str, str]) -> list[str]:
    """Apply the ``settings`` that are not already set on the session and return their keys."""
    applied_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in applied_keys:
        spark.conf.set(key, settings[key])
    return applied_keys


@contextmanager
def unless_set(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily apply the ``settings`` that are not already set on the session."""
    applied_keys = set_defaults(spark, settings)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


def batched_listing(spark: SparkSession):
    """Return a context manager that lists files with a few tasks per core, not one per folder."""
    num_tasks = str(4 * spark.sparkContext.defaultParallelism)
    return unless_set(
        spark, {"spark.sql.sources.parallelPartitionDiscovery.parallelism": num_tasks}
    )


def low_resource_usage(spark: SparkSession):
    """Return a context manager that reduces disk and off-heap usage for queries over long texts.

    Shuffle files are deleted when their query ends rather than at a later garbage collection.
    Arrow batches and Parquet pages stay small even for large rows, because executors retain the
    native buffers allocated for them. Partitions are coalesced less aggressively, since hashes
    take far more space in an aggregation than in a shuffle.
    """
    settings = {
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(2**24),
    }
    return unless_set(spark, SMALL_BUFFER_CONF | settings)


@contextmanager
def small_tasks(spark: SparkSession, input_bytes: int = 0) -> Iterator[None]:
    """Temporarily cap partition sizes so that more input produces more tasks, not larger ones.

    Scan and coalesced shuffle partitions are limited to sizes that suit card lines, and tiny files
    are packed into one task. Shuffles start with one partition per scan task, estimated from
    ``input_bytes``, and their files are deleted when the query ends. The session config is
    restored on exit, so only work executed inside the block is affected.
    """
    size_limits = {
        "spark.sql.files.maxPartitionBytes": SMALL_SCAN_BYTES,
        "spark.sql.files.openCostInBytes": SMALL_SCAN_BYTES // FILES_PER_TASK,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": SMALL_SHUFFLE_BYTES,
    }
    defaults = {key: str(limit) for key, limit in size_limits.items()}
    defaults["spark.sql.classic.shuffleDependency.fileCleanup.enabled"] = "true"
    num_partitions = input_bytes // SMALL_SCAN_BYTES
    if num_partitions > int(spark.conf.get("spark.sql.shuffle.partitions")):
        defaults["spark.sql.adaptive.coalescePartitions.initialPartitionNum"] = str(
            num_partitions
        )

    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    current_conf = {key: spark.conf.get(key, None) for key in size_limits}
    oversized_conf = {
        key: size
        for key, size in current_conf.items()
        if size and parse_bytes(size) > size_limits[key]
    }
    try:
        for key in oversized_conf:
            spark.conf.set(key, defaults[key])
        with unless_set(spark, defaults):
            yield
    finally:
        for key, size in oversized_conf.items():
            spark.conf.set(key, size)
