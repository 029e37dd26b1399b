"""Graph algorithms as iterative joins, checkpointed to shared storage so an executor failure costs one iteration.

Each iteration replaces the previous one's tables. Nodes may be of any orderable type, including structs. Skew from
high-degree nodes is handled in two ways: partial aggregation runs before each shuffle, and joins read materialized
tables on both sides, which lets Spark split a skewed key.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changewell.scratch import IterationTable, checkpointed

# Pointer jumps per iteration of find_roots. They reuse one shuffle of the table and quadruple the distance covered.
_JUMPS_PER_PASS = 3


def find_roots(links: DataFrame) -> DataFrame:
    """Return each node's ``root`` and its distance in ``steps``, given materialized ``(node, parent, steps)`` rows.

    A root is a parent with no row of its own. Each node must have at most one row, and the graph must be acyclic.
    Uses pointer jumping, so the number of iterations is logarithmic in the length of the longest path.
    """
    is_resolved = F.col("settled")
    pending = links.select(
        "node", F.col("parent").alias("root"), F.col("steps").cast("bigint")
    )
    pending = pending.withColumn("settled", F.lit(False))
    resolved = pending.limit(0)
    state_table = IterationTable()
    while not pending.isEmpty():
        pointer = F.struct("root", "steps", "settled").alias("ahead")
        pointers = resolved.unionByName(pending).select(
            F.col("node").alias("target"), pointer
        )
        for _ in range(_JUMPS_PER_PASS):
            # Resolved nodes join on their own ID. Joining on the root would skew a whole tree into one task.
            keyed = pending.withColumn(
                "target", F.when(is_resolved, F.col("node")).otherwise(F.col("root"))
            )
            reached_root = is_resolved | F.col("ahead").isNull()
            pending = keyed.join(pointers, "target", "left").select(
                "node",
                F.when(reached_root, F.col("root"))
                .otherwise(F.col("ahead.root"))
                .alias("root"),
                (
                    F.col("steps")
                    + F.when(reached_root, 0).otherwise(F.col("ahead.steps"))
                ).alias("steps"),
                (reached_root | F.col("ahead.settled")).alias("settled"),
            )
        state = state_table.replace(resolved.unionByName(pending))
        resolved = state.filter(is_resolved)
        pending = state.filter(~is_resolved)
    return resolved.drop("settled")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with the smallest node in its ``component``, given undirected edges ``(a, b)``.

    The smallest node of each component is omitted. Each iteration links every node to its smallest neighbour,
    contracts the resulting trees to their roots, and keeps only the edges between trees. The node count at
    least halves every two iterations.
    """
    edge_table = IterationTable()
    parent_table = IterationTable()
    remaining = edge_table.replace(_distinct_edges(edges))
    merges = _smallest_neighbours(remaining).limit(0)
    while not remaining.isEmpty():
        roots = find_roots(parent_table.replace(_smallest_neighbours(remaining)))
        merges = merges.unionByName(roots.withColumnRenamed("root", "parent"))
        for endpoint in ("a", "b"):
            joined = remaining.join(
                roots.select(F.col("node").alias(endpoint), "root"), endpoint, "left"
            )
            remaining = joined.withColumn(endpoint, F.coalesce("root", endpoint)).drop(
                "root"
            )
        remaining = edge_table.replace(_distinct_edges(remaining))
    return find_roots(merges).select("node", F.col("root").alias("component"))


def _distinct_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate edges and drop self-loops, ordering the endpoints so that ``a < b``."""
    ordered = edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return ordered.filter(F.col("a") != F.col("b")).distinct()


def _smallest_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy(F.col("b").alias("node")).agg(
        F.min("a").alias("parent"), F.lit(1).alias("steps")
    )


def page_rank(
    nodes: DataFrame,
    links: DataFrame,
    iterations: int,
    damping: float,
    links_per_shard: int = 100_000,
) -> DataFrame:
    """Compute the weighted PageRank ``score`` of each ``node`` over a fixed number of iterations.

    Args:
        nodes: One row per ``node``.
        links: Rows of ``(source, target, weight)``. A dangling node's score is distributed evenly across all nodes.
        links_per_shard: Out-degree above which a node's links are sharded across multiple tasks.
    """
    node_count = nodes.count()
    if not node_count:
        return nodes.select("node", F.lit(0.0).alias("score"))

    outgoing = links.groupBy(F.col("source").alias("node")).agg(
        F.sum("weight").alias("out_weight"),
        F.ceil(F.count("*") / links_per_shard).cast("int").alias("shards"),
    )
    node_stats = checkpointed(
        nodes.select("node").join(outgoing, "node", "left").fillna({"shards": 1})
    )
    sharded_links = (
        _build_sharded_links(node_stats, links)
        .repartition("node", "shard")
        .sortWithinPartitions("node", "shard")
        .persist()
    )
    try:
        scores, score_table = (
            node_stats.withColumn("score", F.lit(1 / node_count)),
            IterationTable(),
        )
        for _ in range(iterations):
            dangling_mass = (
                scores.filter(F.col("out_weight").isNull())
                .agg(F.zeroifnull(F.sum("score")))
                .scalar()
            )
            contributions = (
                scores.withColumn(
                    "shard", F.explode(F.sequence(F.lit(0), F.col("shards") - 1))
                )
                .join(sharded_links, ["node", "shard"])
                .groupBy("receiver.node", "receiver.out_weight", "receiver.shards")
                .agg(
                    F.zeroifnull(
                        F.sum(F.col("score") * F.col("weight") / F.col("out_weight"))
                    ).alias("score")
                )
            )
            score = (1 - damping) / node_count + damping * (
                F.col("score") + dangling_mass / node_count
            )
            scores = score_table.replace(contributions.withColumn("score", score))
    finally:
        sharded_links.unpersist()
    return scores.select("node", "score")


def _build_sharded_links(node_stats: DataFrame, links: DataFrame) -> DataFrame:
    """Key links by source ``node`` and ``shard``, attaching the ``receiver`` fields that the next iteration needs.

    Every node also gets a zero-weight self-loop. This keeps nodes with no incoming links in the
    result, so each iteration needs only one join.
    """
    self_loops = node_stats.select(
        F.col("node").alias("source"),
        F.col("node").alias("target"),
        F.lit(0).alias("weight"),
    )
    receivers = node_stats.select(
        F.col("node").alias("target"), F.struct(*node_stats.columns).alias("receiver")
    )
    return (
        links.unionByName(self_loops)
        .withColumnRenamed("source", "node")
        .join(node_stats.select("node", "shards"), "node")
        .join(receivers, "target")
        .select(
            "node",
            F.pmod(F.hash("target"), "shards").alias("shard"),
            "weight",
            "receiver",
        )
    )
