"""Graph algorithms over the buyer-restaurant graph, as iterated joins and aggregates.

The graph is bipartite: users on one side, restaurants on the other, an edge
for each distinct (user, restaurant) pair with a delivered order.  Both
algorithms work on that edge list directly, never materialising
restaurant-to-restaurant pairs (which would grow with the square of each
user's restaurants).  Per-iteration state is one row per node and is
checkpointed, so lineage stays short however many iterations run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

import uuid

from comanda.session import dealt, fresh_path, stored, work_root


# Edges per bucket of a stored edge list, and the most buckets that Spark takes.
EDGES_PER_BUCKET = 4_000_000
MOST_BUCKETS = 100_000


def _bucketed(df: DataFrame, key: str) -> str:
    """Store ``df`` as a table bucketed (and sorted) by ``key`` in the shared work folder.

    Returns the table's name.  Reading it gives Spark the hash partitioning by ``key``, so every
    later aggregate by ``key`` and join on ``key`` with frames derived from it
    runs without shuffling the edge list again; iterative jobs reuse that
    layout in every step.  Rows are dealt by ``key`` first, so each bucket is
    one file.
    """
    spark = df.sparkSession
    df = stored(df, "graph/edges")
    least = spark.sparkContext.defaultParallelism
    buckets = min(max(-(-df.count() // EDGES_PER_BUCKET), least), MOST_BUCKETS)
    name = f"comanda_edges_{uuid.uuid4().hex}"
    (
        df.repartition(buckets, key)
        .write.bucketBy(buckets, key)
        .sortBy(key)
        .format("parquet")
        .option("path", fresh_path(spark, "graph/buckets"))
        .saveAsTable(name)
    )
    return name


def components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """Connected components of a graph given as pairs of long ids.

    Returns ``node, component`` for every id in an edge, where ``component`` is
    the smallest id reachable.  Each round points every node and its larger
    neighbours at the smallest id near it (large-star, then small-star), which
    roughly squares the distance covered: rounds grow with the logarithm of the
    longest path, and the loop runs until nothing changes.  Pairs with a null
    end are ignored; a node whose only edge is to itself is its own component.
    """
    pairs = edges.select(F.col(left).cast("long").alias("a"), F.col(right).cast("long").alias("b")).dropna()
    pairs = stored(pairs.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("near")), "graph/pairs")

    def unique(found: DataFrame, rows: int) -> DataFrame:
        return stored(dealt(found, rows, "node", "near").distinct(), "graph/links")

    links = unique(pairs, pairs.count())
    state = None
    while True:
        both = links.unionByName(links.select(F.col("near").alias("node"), F.col("node").alias("near")))
        # Written first, so that Spark can split the join where one node has very many edges.
        least = stored(both.groupBy("node").agg(F.min("near").alias("low")), "graph/least")
        least = least.withColumn("low", F.least("node", "low"))
        large = unique(
            both.where("near > node").join(least, "node").select(F.col("near").alias("node"), F.col("low").alias("near"))
            .unionByName(links.where("node = near")),
            links.count(),
        )
        least = stored(large.groupBy("node").agg(F.min("near").alias("low")), "graph/least")
        links = unique(
            large.join(least, "node").select(F.col("near").alias("node"), F.col("low").alias("near"))
            .unionByName(least.select("node", F.col("low").alias("near"))),
            large.count() + least.count(),
        )
        now = links.where("node <> near").agg(F.count("*"), F.bit_xor(F.xxhash64("node", "near"))).first()
        if now == state:
            break
        state = now
    return links.groupBy("node").agg(F.min("near").alias("component"))


def connected_components(edges: DataFrame, left: str, right: str) -> tuple[DataFrame, DataFrame]:
    """Label each node of a bipartite graph with the smallest ``right`` id in its component.

    ``edges`` holds (``left``, ``right``) pairs.  Returns (right labels
    ``right, label``; left labels ``left, label``).
    """
    # Even numbers for one side and odd ones for the other keep their ids apart.
    ids = edges.select((F.col(left) * 2 + 1).alias("a"), (F.col(right) * 2).alias("b"))
    found = stored(components(ids, "a", "b"), "graph/components")
    is_right = F.pmod("node", F.lit(2)) == 0
    least = found.where(is_right).groupBy("component").agg(F.min(F.shiftright("node", 1)).alias("label"))
    labelled = stored(found.join(least, "component"), "graph/labels")
    return (
        labelled.where(is_right).select(F.shiftright("node", 1).alias(right), "label"),
        labelled.where(~is_right).select(F.shiftright("node", 1).alias(left), "label"),
    )


def bipartite_pagerank(
    edges: DataFrame,
    hub: str,
    node: str,
    damping: float = 0.85,
    tol: float = 1e-8,
    max_iter: int = 1000,
    check_every: int = 5,
) -> DataFrame:
    """PageRank of ``node`` on the graph linking nodes that share a ``hub``.

    The weight of (a, b) is the number of hubs adjacent to both.  One power
    step is

        score'(v) = (1 - d) / N + d * (sum_u score(u) w(u, v) / W(u) + dangling / N)

    and the weighted sum factors through the hubs: with ``t(u) = score(u) /
    W(u)`` and ``S(x) = sum of t over x's nodes``, node v receives
    ``sum over its hubs x of (S(x) - t(v))``.  Each step is two joins and two
    aggregates over the edge list.  Iterates until no score changes by more than
    ``tol`` of itself in a step (and raises if ``max_iter`` steps do not get
    there), then normalises the scores to sum to 1, which accounts for dangling
    nodes.  Returns ``node, score``.
    """
    spark = edges.sparkSession
    work_root(spark)
    # Bucketed by hub once: each step's per-hub sum and the join back on the
    # hub reuse this layout, and only per-node partial sums shuffle.  A hub's
    # pairs are bounded by the node count, so no hub can swamp a bucket.
    table = _bucketed(edges.select(hub, node).distinct(), hub)
    pairs = spark.table(table)
    hub_size = pairs.groupBy(hub).agg(F.count(F.lit(1)).alias("k"))
    node_stats = stored(
        pairs.join(hub_size, hub)
        .groupBy(node)
        .agg(F.sum(F.col("k") - 1).cast("double").alias("W"), F.count(F.lit(1)).cast("double").alias("m")),
        "graph/nodes",
    )
    n_nodes = node_stats.count()
    if n_nodes == 0:
        spark.sql(f"DROP TABLE {table}")
        return node_stats.select(node, F.lit(0.0).alias("score"))
    n = float(n_nodes)
    # Warm start: on an undirected graph the walk part of PageRank is close to
    # weighted degree, so start there (mixed with uniform, dangling nodes
    # included) instead of at uniform; the fixed point is the same, reached
    # in fewer steps.
    total_w = node_stats.agg(F.sum("W")).scalar()
    start = F.when(
        total_w > 0, F.lit(1 - damping) / F.lit(n) + F.lit(damping) * F.col("W") / total_w
    ).otherwise(F.lit(1.0 / n))
    scores = node_stats.select(node, "W", "m", start.alias("score"))
    norm = scores.agg(F.sum("score")).scalar()
    scores = stored(scores.select(node, "W", "m", (F.col("score") / norm).alias("score")), "graph/scores")
    for i in range(max_iter):
        t = F.when(F.col("W") > 0, F.col("score") / F.col("W")).otherwise(0.0)
        hub_sum = pairs.join(scores.select(node, t.alias("t")), node).groupBy(hub).agg(F.sum("t").alias("S"))
        received = pairs.join(hub_sum, hub).groupBy(node).agg(F.sum("S").alias("in_sum"))
        # Dangling mass is dropped here and restored by normalising at the end:
        # with uniform teleport the normalised fixed point of this iteration is
        # exactly PageRank with dangling mass spread uniformly, and it saves a
        # job per step.
        new = F.lit((1 - damping) / n) + F.lit(damping) * (
            F.coalesce(F.col("in_sum"), F.lit(0.0)) - F.col("m") * t
        )
        # Both sides have a row for each node: merged where they lie, none of them pass through the driver.
        # Every step is stored, as it refers to the scores before it more than once.
        step = stored(
            scores.join(received.hint("merge"), node, "left").select(
                node, "W", "m", new.alias("score"), (F.abs(new - F.col("score")) / new).alias("diff")
            ),
            "graph/scores",
        )
        scores = step.drop("diff")
        if (i + 1) % check_every == 0 or i == max_iter - 1:
            delta = step.agg(F.max("diff")).first()[0]
            if delta is None or delta < tol:
                break
    else:
        raise RuntimeError(f"PageRank did not settle in {max_iter} steps")
    spark.sql(f"DROP TABLE {table}")
    total = scores.agg(F.sum("score")).scalar()
    return scores.select(node, (F.col("score") / total).alias("score"))
