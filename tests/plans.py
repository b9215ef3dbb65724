"""Helpers for inspecting physical plans and execution metrics."""

import contextlib
import io
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession


def plan_of(result: DataFrame) -> str:
    """Return the physical plan as text. After an action, this is the final executed plan."""
    with contextlib.redirect_stdout(io.StringIO()) as buffer:
        result.explain()
    return buffer.getvalue()


@contextlib.contextmanager
def executed_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Yield a list populated on exit with the plan of every action in the block, including writes and micro-batches."""
    status_store = spark._jsparkSession.sharedState().statusStore()

    def get_latest_execution_id() -> int:
        spark._jsc.sc().listenerBus().waitUntilEmpty(120_000)
        # Spark evicts old entries in the background, so the list may be slightly shorter than the reported count.
        recent_executions = status_store.executionsList(
            max(status_store.executionsCount() - 50, 0), 50
        )
        return (
            recent_executions.last().executionId()
            if recent_executions.nonEmpty()
            else -1
        )

    plans = []
    prev_execution_id = get_latest_execution_id()
    yield plans
    executions = map(
        status_store.execution,
        range(prev_execution_id + 1, get_latest_execution_id() + 1),
    )
    plans += [
        execution.get().physicalPlanDescription()
        for execution in executions
        if execution.isDefined()
    ]


def get_shuffle_write_bytes(spark: SparkSession) -> int:
    """Return the total shuffle bytes written by the session's tasks so far."""
    jvm_sc = spark._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty(120_000)
    return jvm_sc.statusStore().executorList(True).head().totalShuffleWrite()


@contextlib.contextmanager
def rows_read(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list populated on exit with the number of rows each stage in the block read from files."""
    jvm_sc = spark._jsc.sc()
    row_counts = []
    first_stage_id = jvm_sc.dagScheduler().nextStageId()
    yield row_counts
    jvm_sc.listenerBus().waitUntilEmpty(120_000)
    empty_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
    stages_desc = (
        jvm_sc.statusStore()
        .stageList(None, False, False, empty_quantiles, None)
        .iterator()
    )
    while (
        stages_desc.hasNext()
        and (stage := stages_desc.next()).stageId() >= first_stage_id
    ):
        row_counts.append(stage.inputRecords())


def assert_plans_scale(plans: list[str]) -> None:
    """Assert that no plan contains a Cartesian product, nested loop join or row-at-a-time Python UDF."""
    assert plans
    for operator in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert not any(operator in plan for plan in plans)
