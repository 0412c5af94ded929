"""Shuffle metrics for a query, including its intermediate checkpoints."""

from collections.abc import Callable
from unittest import mock

from pyspark.sql import DataFrame
from pyspark.sql.classic.dataframe import DataFrame as ClassicFrame

from tests.support.plans import collect_shuffles


def collect_all_shuffles(build: Callable[[], DataFrame]) -> list[tuple[set[str], int]]:
    """Run :func:`collect_shuffles` on the result of ``build`` and on every DataFrame it checkpoints."""

    def record_checkpoint(df: DataFrame) -> DataFrame:
        checkpointed_dfs.append(df)
        return original_checkpoint(df)

    checkpointed_dfs = []
    original_checkpoint = ClassicFrame.checkpoint
    with mock.patch.object(ClassicFrame, "checkpoint", record_checkpoint):
        result = build()
    plans = [
        (df, df._jdf.queryExecution().executedPlan())
        for df in [*checkpointed_dfs, result]
    ]
    adaptive_dfs = [df for df, plan in plans if plan.nodeName() == "AdaptiveSparkPlan"]
    return [shuffle for df in adaptive_dfs for shuffle in collect_shuffles(df)]
