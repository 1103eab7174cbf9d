"""Session settings for running the jobs on a cluster.

The jobs rely on adaptive query execution to size shuffles, convert joins to
broadcasts only when a side proves small at run time, and split skewed join
partitions.  ``cluster_conf`` returns the settings to start a session with;
nothing here is applied implicitly.
"""

from __future__ import annotations

import math


def cluster_conf(
    input_terabytes: float,
    executor_cores: int,
    executors: int,
    checkpoint_dir: str,
    target_partition_mb: int = 256,
) -> dict[str, str]:
    """Spark settings for a run over ``input_terabytes`` of tables.

    * the initial shuffle partition count gives ~``target_partition_mb`` per
      partition of the largest fact table and at least two waves of tasks;
      adaptive execution then coalesces small partitions;
    * file splits of 256 MB keep scan tasks in memory;
    * skewed join partitions are split once they exceed five times the
      median and 256 MB;
    * the broadcast threshold stays at 64 MB, checked against run-time sizes;
    * streaming state lives in RocksDB, so per-item and per-invoice state can
      exceed executor memory;
    * ``checkpoint_dir`` must be shared storage; the rankings and the
      multi-output jobs write their lineage cuts there, and Spark removes a
      ranking's checkpoint files once the ranked frame is no longer used.
    """
    slots = executor_cores * executors
    by_size = math.ceil(input_terabytes * 1024 * 1024 / target_partition_mb)
    partitions = max(2 * slots, by_size)
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": f"{target_partition_mb}m",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "256m",
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": "256m",
        "spark.sql.autoBroadcastJoinThreshold": "64m",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "64m",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
        "spark.checkpoint.dir": checkpoint_dir,
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
