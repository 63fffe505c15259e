"""Helpers for reading SQL metrics from an executed Spark plan."""

from collections.abc import Iterator

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame


def sum_plan_metric(df: DataFrame, operator_prefix: str, metric: str) -> int:
    """Run the query and sum `metric` over operators whose name starts with `operator_prefix`."""
    df.collect()
    nodes = _walk_plan(df._jdf.queryExecution().executedPlan())
    matching_nodes = (
        node for node in nodes if node.nodeName().startswith(operator_prefix)
    )
    return sum(node.metrics().apply(metric).value() for node in matching_nodes)


def _walk_plan(node: JavaObject) -> Iterator[JavaObject]:
    yield node
    if node.nodeName() == "AdaptiveSparkPlan":
        yield from _walk_plan(node.executedPlan())
    elif node.nodeName().endswith("QueryStage"):
        yield from _walk_plan(node.plan())
    for index in range(node.children().size()):
        yield from _walk_plan(node.children().apply(index))
