"""Size shuffle partitions by row count.

Spark sizes tasks by compressed bytes. Rows of repetitive text are about thirty times larger in memory than in Parquet,
so a task that sorts or groups such a partition runs out of memory and spills.
"""

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

MIN_ROWS_PER_TASK = 10_000
ROWS_PER_TASK = 100_000
MAX_ROWS_PER_TASK = 500_000
# Above this partition count, Spark buffers shuffle output in memory, so grow the partitions before adding more.
_STREAMING_PARTITIONS = 200


def deal_out(
    rows: DataFrame, n_rows: float, *keys: str, in_order: bool = False
) -> DataFrame:
    """Repartition by `keys`, using the estimated row count `n_rows` to keep partitions small.

    If one task per core is enough, Spark chooses the partition count.

    With `in_order`, `keys` must be a single column holding each row's approximate position. It is split into equal
    ranges, one per partition, and overwritten with the partition ID. `repartitionByRange` would recompute the input
    up to two more times to find the range boundaries.
    """
    spark = rows.sparkSession
    cores = spark.sparkContext.defaultParallelism
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    required_tasks = max(
        min(ceil(n_rows / ROWS_PER_TASK), _STREAMING_PARTITIONS),
        ceil(n_rows / MAX_ROWS_PER_TASK),
    )
    is_small = required_tasks <= min(cores, shuffle_partitions)
    if not in_order:
        return (
            rows.repartition(*keys)
            if is_small
            else rows.repartition(required_tasks, *keys)
        )
    # Spark does not coalesce partitions assigned by ID, so limit small inputs to two tasks per core.
    n_tasks = (
        max(min(ceil(n_rows / MIN_ROWS_PER_TASK), 2 * cores, shuffle_partitions), 1)
        if is_small
        else required_tasks
    )
    (position_column,) = keys
    partition_id = (col(position_column) * n_tasks / max(n_rows, 1)).cast("int")
    return rows.withColumn(position_column, partition_id).repartitionById(
        n_tasks, position_column
    )
