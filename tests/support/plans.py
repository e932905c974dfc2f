"""Helpers for reading runtime metrics from a query's executed plan."""

from pyspark.sql import DataFrame


def get_executed_nodes(df: DataFrame) -> list:
    """Run the query and return the nodes of its final plan. A reused shuffle appears once."""
    df.collect()
    nodes = []
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        nodes.append(node := stack.pop())
        if node.nodeName() == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            stack.append(node.plan())
        else:
            stack += map(node.children().apply, range(node.children().size()))
    return nodes


def metric(nodes: list, node_prefix: str, metric_name: str) -> list[int]:
    return [
        node.longMetric(metric_name).value()
        for node in nodes
        if node.nodeName().startswith(node_prefix)
    ]


def count_scanned_rows(df: DataFrame) -> int:
    return sum(metric(get_executed_nodes(df), "Scan parquet", "numOutputRows"))


def count_shuffled_rows(df: DataFrame) -> list[int]:
    return metric(get_executed_nodes(df), "Exchange", "shuffleRecordsWritten")
