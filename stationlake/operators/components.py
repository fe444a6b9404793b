"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlake.sources.scratch import materialize


def with_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add a `component` label to each bigint `node`, given undirected `edges` between `a` and `b`.

    In each iteration, every node selects as its leader the node with the lowest hash among itself
    and its neighbours, and the edges are remapped to those leaders. The graph shrinks by a constant
    factor, so even a long chain takes a logarithmic number of iterations, and no component is ever
    collected in a single task.
    """
    leader_mappings: list[DataFrame] = []
    edges = _deduplicate_edges(edges)
    while not edges.isEmpty():
        leaders = materialize(_select_leaders(edges, seed=len(leader_mappings)))
        leader_mappings.append(leaders)
        edges = _deduplicate_edges(
            edges.join(leaders.toDF("a", "leader_a"), "a")
            .join(leaders.toDF("b", "leader_b"), "b")
            .selectExpr("leader_a AS a", "leader_b AS b")
        )

    # Compose the mappings in reverse, smallest first, to keep all but one join small.
    labels = None
    for leaders in reversed(
        [nodes.withColumn("leader", F.col("node")), *leader_mappings]
    ):
        if labels is None:
            labels = leaders.withColumnRenamed("leader", "component")
        else:
            labels = (
                leaders.join(labels.toDF("leader", "component"), "leader", "left")
                .withColumn("component", F.coalesce("component", "leader"))
                .drop("leader")
            )
    return labels


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    canonical_edges = edges.filter("a <> b").selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b"
    )
    return materialize(canonical_edges.distinct())


def _select_leaders(edges: DataFrame, seed: int) -> DataFrame:
    leader = f"if(xxhash64({seed}, a) < xxhash64({seed}, b), a, b) AS leader"
    return (
        edges.selectExpr("explode(array(a, b)) AS node", leader)
        .groupBy("node")
        .agg(F.expr(f"min_by(leader, xxhash64({seed}, leader)) AS leader"))
    )
