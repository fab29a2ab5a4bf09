"""Graph algorithms as iterated DataFrame joins and aggregations.

Every iteration is a handful of joins and map-side-combined aggregations;
the state is written to the shared checkpoint folder after each round and
read back, so the plan does not grow and a lost executor recomputes one
round at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from marketlake.operators.keys import dense_ids
from marketlake.operators.scalars import attach_one_row
from marketlake.session import checkpoint_dir, materialize


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Label every node with the smallest node id of its connected component.

    Returns (node, component). Each round merges nodes into one of their
    neighbours and goes on with the links between merged nodes only, of which
    there are fewer each time. In the first round every node with a single
    neighbour joins it; in the others each node joins the first of itself and
    its neighbours in an order drawn anew, which shrinks chains and stars alike
    by a constant share on average. At the end the merges are followed back,
    and each group takes its smallest node id.
    """
    spark = edges.sparkSession
    checkpoint_dir(spark)
    a, b = F.col(src), F.col(dst)
    links = materialize(edges.where(a != b).select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b")).distinct(),
                        "components-links")
    merges: list[DataFrame] = []
    while not merges or not links.isEmpty():
        def place(node: str) -> Column:
            return F.struct(F.xxhash64(node, F.lit(len(merges))).alias("place"), F.col(node).alias("node"))

        nearest = (links.select("a", place("b").alias("to")).union(links.select("b", place("a")))
                        .groupBy("a").agg(F.min("to").alias("to"), F.count(F.lit(1)).alias("n")))
        single = (F.col("n") == 1) & F.lit(not merges)
        into = F.when(single, F.col("to")).otherwise(F.least(F.col("to"), place("a")))["node"]
        merges.append(materialize(nearest.select(F.col("a").alias("node"), into.alias("into")), "components-merges"))
        for end in ("a", "b"):
            links = (links.join(merges[-1].withColumnRenamed("node", end), end)
                          .drop(end).withColumnRenamed("into", end))
        links = materialize(links.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
                                 .distinct(), "components-links")
    groups = merges.pop()
    while merges:
        later = groups.select(F.col("node").alias("into"), F.col("into").alias("_last"))
        groups = materialize(merges.pop().join(later, "into", "left")
                             .select("node", F.coalesce("_last", "into").alias("into")), "components-groups")
    names = groups.groupBy("into").agg(F.min("node").alias("component"))
    return groups.join(names, "into").select("node", "component")


def projected_pagerank(pairs: DataFrame, left: str, right: str, damping: float = 0.85,
                       tolerance: float = 1e-7) -> DataFrame:
    """PageRank over the ``right`` nodes of a bipartite graph, projected on shared ``left`` nodes.

    Two ``right`` nodes are linked with weight w = number of ``left`` nodes
    adjacent to both. Rank passes along links in proportion to w; a node
    without links spreads its rank evenly over all nodes; ranks sum to 1.
    The projected links are never built: with x = rank / (total link weight)
    per node, the rank arriving at node s is the sum over its ``left``
    neighbours p of (sum of x over p's neighbours) minus x(s) once per p, so
    each round is two passes over the bipartite pairs. A ``left`` node with one
    neighbour links nothing, so its pair takes no part in the rounds, and the
    others are numbered to keep them small. Rounds repeat until
    every rank is within ``tolerance`` (relative) of the fixed point, using
    the contraction bound of the iteration.
    """
    spark = pairs.sparkSession
    checkpoint_dir(spark)
    d = damping
    b = pairs.select(F.col(left).alias("p"), F.col(right).alias("_name")).distinct()
    b = materialize(b.withColumn("_dp", F.count(F.lit(1)).over(Window.partitionBy("p"))), "pagerank-pairs")
    names = materialize(dense_ids(b, "_name", "s"), "pagerank-names")
    n = names.count()
    if n == 0:
        return names.select(F.col("_name").alias(right), F.lit(0.0).alias("rank"))
    linking = b.where("_dp > 1")
    b = materialize(linking.join(dense_ids(linking, "p", "_p"), "p").join(names, "_name")
                           .select(F.col("_p").alias("p"), "s", "_dp"), "pagerank-links")
    links = b.groupBy("s").agg(F.sum(F.col("_dp") - 1).alias("_w"), F.count(F.lit(1)).alias("_np"))
    nodes = materialize(names.select("s").join(links, "s", "left").na.fill(0), "pagerank-nodes")
    b = b.select("p", "s")
    ranks = nodes.select("s", "_w", "_np", F.lit(1.0 / n).alias("r"))
    # Each round shrinks errors by the factor d, so the rest of them is bounded by the last change.
    stop = tolerance * (1 - d) / d
    while True:
        x = ranks.select("s", F.when(F.col("_w") > 0, F.col("r") / F.col("_w"))
                              .otherwise(F.lit(0.0)).alias("_x"))
        t = b.join(x, "s").groupBy("p").agg(F.sum("_x").alias("_t"))
        arriving = b.join(t, "p").groupBy("s").agg(F.sum("_t").alias("_in"))
        dangling = ranks.agg(F.coalesce(F.sum(F.when(F.col("_w") == 0, F.col("r"))), F.lit(0.0))
                             .alias("_dm"))
        new = (attach_one_row(ranks.join(arriving, "s", "left").join(x, "s"), dangling)
                    .select("s", "_w", "_np", "r",
                            (F.lit((1 - d) / n)
                             + d * (F.coalesce("_in", F.lit(0.0)) - F.col("_np") * F.col("_x")
                                    + F.col("_dm") / n)).alias("_r")))
        new = materialize(new, "pagerank-ranks")
        delta = new.agg(F.max(F.abs(F.col("_r") - F.col("r")) / F.col("_r"))).first()[0]
        ranks = new.select("s", "_w", "_np", F.col("_r").alias("r"))
        if delta < stop:
            return ranks.join(names, "s").select(F.col("_name").alias(right), F.col("r").alias("rank"))
