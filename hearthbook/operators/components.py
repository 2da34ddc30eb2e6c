"""Connected components of a graph given by its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthbook.session import shared_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node of each node's component: node, component, from edges (src, dst).

    Alternating star contraction (Kiveris et al., 2014): each round hangs nodes under the smallest
    node they know of, so that the number of rounds grows with the logarithm of the longest
    chain and has no limit. Every round is checkpointed in the shared folder. Edges with a null end
    and loops are ignored; nodes without any other edge don't appear.
    """
    shared_dir(edges.sparkSession)
    ordered = lambda a, b: [F.greatest(a, b).alias("src"), F.least(a, b).alias("dst")]
    forest = edges.where(F.col("src") != F.col("dst")).select(*ordered("src", "dst")).distinct().checkpoint()
    before = None
    while True:
        state = forest.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("src", "dst"))).first()
        if state == before:
            return (forest.select(F.col("src").alias("node"), F.col("dst").alias("component"))
                    .unionAll(forest.select("dst", "dst").distinct()))
        before = state
        # Larger neighbours go to the smallest node that each node knows of.
        both = forest.unionAll(forest.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        smallest = both.groupBy("src").agg(F.least(F.min("dst"), F.col("src")).alias("least"))
        large = (both.where(F.col("dst") > F.col("src")).join(smallest, "src")
                 .select(F.col("dst").alias("src"), F.col("least").alias("dst")).distinct())
        # Then each node and its smaller neighbours go to the smallest of these.
        smallest = large.groupBy("src").agg(F.min("dst").alias("least"))
        small = (large.join(smallest, "src").where(F.col("dst") != F.col("least"))
                 .select(F.col("dst").alias("src"), F.col("least").alias("dst"))
                 .unionAll(smallest.select("src", F.col("least").alias("dst"))))
        forest = small.distinct().checkpoint()
