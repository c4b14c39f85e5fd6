"""Connected components of a graph held in DataFrames.

Alternates two steps until the edges stop changing: every node hands its larger neighbours to
its smallest one, then its smaller neighbours.  Each step is one pre-aggregated minimum and one
join, so a node with very many neighbours is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.plans.common import store_and_reload


def _to_smallest(edges: DataFrame) -> DataFrame:
    """Edges (u, v), v a neighbour of u: link every v, and u itself, to the least of them."""
    least = edges.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    linked = edges.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return linked.union(least.select("u", F.col("m").alias("v"))).where("u != v")


def components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """For edges of two long columns, one row (node, root) per node; root is the least node reached.

    Repeated edges, loops and an empty table are fine; a node that has only loops is left out.
    """
    a, b = edges.columns
    edges = edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u != v").distinct()
    state = None
    while True:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _to_smallest(both).where("u > v").distinct()
        edges = store_and_reload(spark, _to_smallest(large).distinct(), "component_edges")
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first()
        if now == state:
            break
        state = now
    return edges.select(F.col("u").alias("node"), F.col("v").alias("root")).union(
        edges.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct()
    )
