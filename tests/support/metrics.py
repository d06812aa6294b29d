"""Read Spark SQL metrics from an executed plan."""

import re


def get_plan_metrics(df, node_pattern: str, metric_name: str) -> list[int]:
    """Return a metric for each plan node whose description matches the pattern. Collect ``df`` first."""
    nodes = [df._jdf.queryExecution().executedPlan()]
    values = []
    for node in nodes:
        if node.nodeName() == "AdaptiveSparkPlan":
            nodes.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            nodes.append(node.plan())
        elif re.match(node_pattern, node.simpleString(100)):
            values.append(node.metrics().apply(metric_name).value())
        nodes += map(node.children().apply, range(node.children().size()))
    return values
