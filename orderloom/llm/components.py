"""Connected components using alternating large-star and small-star steps (Kiveris et al., 2014).

Each step is an aggregation and a join, so a node's neighbours are never collected into one row.
A chain of any length converges in a logarithmic number of iterations.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, greatest, least, when

from orderloom.llm.joins import allow_skew_join
from orderloom.sources.scratch import materialize


def _min_root_per_node(edges_df: DataFrame, join_key: str) -> DataFrame:
    return allow_skew_join(
        edges_df.groupBy(col("node").alias(join_key)).agg(F.min("root").alias("lowest"))
    )


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    joined_df = edges_df.join(_min_root_per_node(edges_df, "root"), "root", "left")
    return joined_df.select("node", coalesce("lowest", "root").alias("root"))


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    source_node = when(col("root") == col("lowest"), col("node")).otherwise(col("root"))
    joined_df = edges_df.join(_min_root_per_node(edges_df, "node"), "node")
    return joined_df.select(
        source_node.alias("node"), col("lowest").alias("root")
    ).distinct()


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node has exactly one root and no root has a root of its own."""
    roles_df = edges_df.select(
        expr("stack(2, node, 1, 0, root, 0, 1) AS (id, as_node, as_root)")
    )
    counts_df = roles_df.groupBy("id").agg(
        (F.sum("as_node") + F.max("as_root")).alias("n")
    )
    return counts_df.filter(col("n") > 1).count() == 0


def connected_components(edges_df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the minimum node in its component."""
    oriented_df = edges_df.select(
        greatest(src_col, dst_col).alias("node"), least(src_col, dst_col).alias("root")
    )
    components_df = materialize(
        oriented_df.filter(col("node") != col("root")).distinct()
    )
    while not _is_star_forest(components_df):
        components_df = materialize(_small_star(_large_star(components_df)))
    return components_df
