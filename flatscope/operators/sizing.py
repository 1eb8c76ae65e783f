"""DataFrame size estimates based on file sizes, without triggering a Spark job."""

from pyspark.sql import DataFrame, SparkSession

# Inputs below this size have too few splits to use half of the cores.
_SMALL_INPUT_BYTES_PER_CORE = 2 << 20

# Below this size, task overhead outweighs the gain from parallelism.
_MIN_BYTES_PER_TASK = 64 << 10


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which Spark uses to decide whether to broadcast."""
    return _plan_size_bytes(df._jdf.queryExecution().optimizedPlan())


def input_bytes(df: DataFrame) -> int:
    """Return the total size of the source tables of ``df``."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(_plan_size_bytes(leaves.apply(i)) for i in range(leaves.size()))


def broadcast_limit(spark: SparkSession) -> int:
    """``spark.sql.autoBroadcastJoinThreshold`` in bytes; negative when broadcasts are off."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before adaptive query execution coalesces them."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def repartition_small_input(df: DataFrame, *unique_key: str) -> DataFrame:
    """Repartition a small input before expensive per-row work. Large inputs already have enough splits.

    Hash partitioning on ``unique_key`` avoids the sort Spark needs to make round-robin partitioning deterministic.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    size = input_bytes(df)
    n_partitions = min(cores, size // _MIN_BYTES_PER_TASK)
    return (
        df.repartition(n_partitions, *unique_key)
        if n_partitions > 1 and size < cores * _SMALL_INPUT_BYTES_PER_CORE
        else df
    )


def _plan_size_bytes(plan) -> int:
    return int(str(plan.stats().sizeInBytes()))
