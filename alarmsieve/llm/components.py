"""Connected components using the large-star/small-star algorithm (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, greatest, inline, least

from alarmsieve.llm.salting import with_group_aggregates
from alarmsieve.llm.staging import materialize_to_staging


def _symmetrize_edges(edges_df: DataFrame) -> DataFrame:
    both_directions = expr(
        "array(struct(node, other), struct(other AS node, node AS other))"
    )
    return edges_df.select(inline(both_directions))


def _with_min_neighbour(edges_df: DataFrame) -> DataFrame:
    return with_group_aggregates(
        edges_df, ["node"], "other", F.min("other").alias("least")
    )


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    larger_neighbours_df = _with_min_neighbour(_symmetrize_edges(edges_df)).filter(
        "other > node"
    )
    return (
        larger_neighbours_df.select("other", least("node", "least"))
        .toDF("node", "other")
        .distinct()
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    source_node = expr("if(other = least, node, other)")
    return (
        _with_min_neighbour(edges_df)
        .select(source_node, "least")
        .toDF("node", "other")
        .distinct()
    )


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    aggregates = F.min("other").alias("least"), count("*").alias("n")
    node_stats_df = _symmetrize_edges(edges_df).groupBy("node").agg(*aggregates)
    return node_stats_df.filter("least < node AND n > 1").count() == 0


def component_roots(edges_df: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the minimum node in its component.

    ``edges_df`` has the columns ``node`` and ``other``; edges are undirected and may be duplicated.
    The iteration count is logarithmic in component size, and each iteration is written to staging.
    """
    oriented_df = edges_df.select(greatest("node", "other"), least("node", "other"))
    edges_df = materialize_to_staging(
        oriented_df.toDF("node", "other").filter("node != other").distinct(), "links"
    )
    while not _is_star_forest(edges_df):
        edges_df = materialize_to_staging(
            _small_star(materialize_to_staging(_large_star(edges_df), "links")), "links"
        )
    return edges_df.withColumnRenamed("other", "root")
