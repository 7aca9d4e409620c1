"""Iterative graph algorithms. Steps are checkpointed to shared storage, so executor loss recomputes at most one."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    stack,
    try_divide,
    zeroifnull,
)

from pricetrail.operators.joins import lookup_join, with_group_totals
from pricetrail.sources.workspace import (
    materialize,
    materialize_with_metrics,
    create_workspace,
)


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    symmetric_edges = edges.select(
        stack(lit(2), "node", "root", "root", "node").alias("centre", "neighbour")
    )
    aggregations = {"least": F.min(least("centre", "neighbour"))}
    stars = with_group_totals(symmetric_edges, ["centre"], aggregations).filter(
        "neighbour > centre"
    )
    return stars.selectExpr(
        "neighbour AS node", "least AS root", "least < centre AS moved"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum of those neighbours."""
    stars = with_group_totals(edges, ["node"], {"least": F.min("root")})
    edges = stars.selectExpr(
        "IF(root = least, node, root) AS node",
        "least AS root",
        "moved OR least < root AS moved",
    )
    return edges.groupBy("node", "root").agg(bool_or("moved").alias("moved"))


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return (node, root) for each non-root node, where the root is the minimum node id in its component.

    ``input_edges`` has two columns of node ids. Large-star and small-star steps alternate until convergence
    (Kiveris et al., 2014). The edge count never grows, and the number of steps is polylogarithmic in component size.
    """
    workspace = create_workspace(input_edges.sparkSession)
    edges = input_edges.select(
        greatest(*input_edges.columns).alias("node"),
        least(*input_edges.columns).alias("root"),
    )
    edges, metrics = materialize_with_metrics(
        edges.filter("node > root"), workspace, moved=count("*")
    )
    while metrics.moved:
        edges, metrics = materialize_with_metrics(
            _small_star(_large_star(edges)), workspace, moved=count_if("moved")
        )
    return edges.select("node", "root")


def page_rank(
    nodes: DataFrame, edges: DataFrame, iterations: int, damping: float = 0.85
) -> DataFrame:
    """Compute the ``incoming`` weight and PageRank ``score`` of each ``node`` from (source, target, weight) edges.

    Weights must be positive integers.
    """
    workspace = create_workspace(nodes.sparkSession)
    # Zero-weight self-loops keep all nodes, including isolated ones, in every iteration.
    self_loops = nodes.select(
        col("node").alias("source"), col("node").alias("target"), lit(0).alias("weight")
    )
    graph, graph_metrics = materialize_with_metrics(
        edges.unionByName(self_loops), workspace, nodes=count_if(col("weight") == 0)
    )
    outgoing_weights = graph.groupBy("source").agg(F.sum("weight").alias("outgoing"))
    graph = materialize(lookup_join(graph, outgoing_weights, ["source"]), workspace)
    scores = outgoing_weights.selectExpr(
        "source AS node",
        "0L AS incoming",
        f"try_divide(1D, {graph_metrics.nodes}) AS score",
    )
    edge_contribution = zeroifnull(try_divide(col("score") * col("weight"), "outgoing"))
    for _ in range(iterations if graph_metrics.nodes else 0):
        contributions, metrics = materialize_with_metrics(
            lookup_join(
                graph, scores.select(col("node").alias("source"), "score"), ["source"]
            )
            .groupBy(col("target").alias("node"))
            .agg(
                F.sum("weight").alias("incoming"),
                F.sum(edge_contribution).alias("received"),
            ),
            workspace,
            total=F.sum("received"),
        )
        # Redistribute the rank lost to damping and dangling nodes uniformly across all nodes.
        score = (
            damping * col("received")
            + (1 - damping * metrics.total) / graph_metrics.nodes
        )
        scores = contributions.select("node", "incoming", score.alias("score"))
    return scores
