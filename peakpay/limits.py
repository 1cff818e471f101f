"""Size thresholds that control how work is distributed. They are session configs and never affect results."""

import math
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Limit:
    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


#: Maximum measured size of a lookup table to broadcast. Larger tables are shuffled.
BROADCAST_BYTES = Limit("spark.peakpay.broadcastBytes", 64 * 1024 * 1024)

#: Minimum row count at which a skewed key is worth splitting across tasks.
MIN_SLICE_ROWS = Limit("spark.peakpay.minSliceRows", 50_000)

#: Maximum number of graph edges that one task may hold in memory.
TASK_LINKS = Limit("spark.peakpay.taskLinks", 500_000)

#: Initial rows per bucket directory for stored tables that serve small-batch lookups.
BUCKET_ROWS = Limit("spark.peakpay.bucketRows", 25_000)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial number of shuffle partitions."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_partition_count(spark: SparkSession, size_bytes: int) -> int:
    """Return the partition count for ``size_bytes`` at the advisory partition size, with at least one per core."""
    advisory_size = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    advisory_bytes = (
        spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(
            advisory_size
        )
    )
    return max(
        math.ceil(size_bytes / advisory_bytes), spark.sparkContext.defaultParallelism
    )
