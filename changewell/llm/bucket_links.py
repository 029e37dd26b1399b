"""Cluster near-duplicates from MinHash buckets without enumerating all pairs in a bucket.

The input has one sketch per text: its ``row`` id, packed ``shingles``, ``buckets`` (one per band), total ``weight``,
and ``reach``, which is an upper bound on the weight of any of its near-duplicates.

The first pass compares every member of a bucket with one pivot. This takes linear time and links almost all
duplicates, however many there are. Any missing link has an endpoint outside its bucket's largest cluster, so the
second pass compares only those texts (the probes) with the rest, block by block. The resulting clusters are the same
as if every candidate pair had been verified.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changewell.llm.frames import materialise
from changewell.llm.weighted_minhash import WeightedSets, weighted_jaccard
from changewell.operators.graph import connected_components
from changewell.operators.skew import salted_join

# Approximate number of texts per block. Blocks hold fewer when text weights exceed _TYPICAL_WEIGHT.
BLOCK_TEXTS = 1024
_TYPICAL_WEIGHT = 4096


def cluster_sketches(sketches: DataFrame, threshold: float) -> DataFrame:
    """Return each materialised sketch's ``row`` and ``class``, the smallest row connected to it by verified links."""
    singletons = sketches.select(
        "row", "weight", "reach", "buckets", F.col("row").alias("class")
    )
    clusters = _merged(singletons, _find_pivot_links(sketches, threshold))
    return _merged(
        clusters.select("row", "class"),
        _find_cross_cluster_links(clusters, sketches, threshold),
    )


def _merged(clusters: DataFrame, links: DataFrame) -> DataFrame:
    """Merge the clusters connected by links ``(a, b)``, labelling each result with its smallest cluster id."""
    components = connected_components(materialise(links)).withColumnRenamed(
        "node", "class"
    )
    joined = salted_join(clusters, components, ["class"], "left")
    return materialise(
        joined.withColumn("class", F.coalesce("component", "class")).drop("component")
    )


def _find_pivot_links(sketches: DataFrame, threshold: float) -> DataFrame:
    members = sketches.select(
        "row", "weight", "reach", F.explode("buckets").alias("bucket")
    )
    # The text with the highest proportion of shared weight is probably the original that the others were copied from.
    pivot = F.max(
        F.struct(
            (F.col("reach") / F.col("weight")).alias("centrality"),
            "row",
            "weight",
            "reach",
        )
    )
    pivots = (
        members.groupBy("bucket")
        .agg(pivot.alias("pivot"), F.count("*").alias("size"))
        .filter(F.col("size") > 1)
    )
    within_weight_bounds = (F.col("weight") <= F.col("pivot.reach")) & (
        F.col("pivot.weight") <= F.col("reach")
    )
    pairs = materialise(
        salted_join(members, pivots, ["bucket"])
        .filter(within_weight_bounds & (F.col("row") != F.col("pivot.row")))
        .select(F.col("pivot.row").alias("a"), F.col("row").alias("b"))
        .distinct()
    )
    # Join the pivot side last so that its shingles are copied once per task rather than once per pair.
    shingles = sketches.select("row", "shingles")
    joined = salted_join(
        pairs.join(shingles.toDF("b", "of_b"), "b"), shingles.toDF("a", "of_a"), ["a"]
    )
    return joined.filter(
        F.arrow_udf(_compute_similarities, "double")("of_a", "of_b") >= threshold
    ).select("a", "b")


def _compute_similarities(left: pa.Array, right: pa.Array) -> pa.Array:
    return pa.array(
        map(weighted_jaccard, left.to_pylist(), right.to_pylist()), pa.float64()
    )


def _find_cross_cluster_links(
    clusters: DataFrame, sketches: DataFrame, threshold: float
) -> DataFrame:
    """Find links between clusters. Within a bucket, each (probe block, member block) pair is compared as one cell."""
    members = clusters.select(
        "row",
        "weight",
        "reach",
        "class",
        F.posexplode("buckets").alias("band", "bucket"),
    )

    def block_id(count_col: str) -> Column:
        return F.pmod(F.hash("row"), count_col)

    def all_block_ids(count_col: str) -> Column:
        return F.sequence(F.lit(0), F.col(count_col) - 1)

    def assign_cell(
        probe_block: Column, member_block: Column, is_probe: bool
    ) -> Column:
        return F.struct(
            "band",
            "bucket",
            probe_block.alias("asking"),
            member_block.alias("asked"),
            F.lit(is_probe).alias("asks"),
        )

    as_member = F.transform(
        all_block_ids("outsider_blocks"),
        lambda block: assign_cell(block, block_id("blocks"), False),
    )
    as_probe = F.transform(
        all_block_ids("blocks"),
        lambda block: assign_cell(block_id("outsider_blocks"), block, True),
    )
    assignments = F.when(F.col("class") == F.col("largest"), as_member).otherwise(
        F.concat(as_member, as_probe)
    )
    cell_members = materialise(
        salted_join(members, _find_unresolved_buckets(members), ["bucket"])
        .filter(
            (F.col("reach") >= F.col("lightest"))
            & (F.col("weight") <= F.col("farthest"))
        )
        .select("row", "class", F.inline(assignments))
    )
    cells = cell_members.join(sketches, "row").groupBy(
        "band", "bucket", "asking", "asked"
    )
    return cells.applyInArrow(
        lambda cell: _find_links_in_cell(cell, threshold), "a bigint, b bigint"
    )


def _find_unresolved_buckets(members: DataFrame) -> DataFrame:
    """Return the buckets with multiple clusters and a load above 2 (a pivot plus one text), with their block counts."""
    load = F.greatest(F.col("weight") / _TYPICAL_WEIGHT, F.lit(1))
    cluster_stats = members.groupBy("bucket", "class").agg(
        F.sum(F.ceil(load)).alias("load"),
        F.min("weight").alias("lightest"),
        F.max("reach").alias("farthest"),
    )
    return (
        cluster_stats.groupBy("bucket")
        .agg(
            F.max(F.struct("load", "class"))["class"].alias("largest"),
            F.sum("load").alias("total_load"),
            F.ceil(F.sum("load") / BLOCK_TEXTS).alias("blocks"),
            F.ceil((F.sum("load") - F.max("load")) / BLOCK_TEXTS).alias(
                "outsider_blocks"
            ),
            F.min("lightest").alias("lightest"),
            F.max("farthest").alias("farthest"),
        )
        .filter((F.col("outsider_blocks") > 0) & (F.col("total_load") > 2))
    )


def _find_links_in_cell(cell: pa.Table, threshold: float) -> pa.Table:
    """Return a minimal set of links that connects the clusters of the cell's near-duplicates."""
    is_probe, weight, max_weight = (
        cell[name].to_numpy() for name in ("asks", "weight", "reach")
    )
    labels = cell["class"].to_numpy().copy()
    # Two texts may share many buckets, so compare them only in the first one.
    earlier_buckets = (
        pc.list_flatten(cell["buckets"])
        .to_numpy()
        .reshape(len(cell), -1)[:, : cell["band"][0].as_py()]
    )
    shingle_sets, links = None, []
    for i in np.flatnonzero(is_probe):
        candidates = np.flatnonzero(
            ~is_probe
            & (labels != labels[i])
            & (weight <= max_weight[i])
            & (weight[i] <= max_weight)
        )
        candidates = candidates[
            (earlier_buckets[candidates] != earlier_buckets[i]).all(axis=1)
        ]
        if len(candidates):
            shingle_sets = shingle_sets or WeightedSets(cell["shingles"].to_pylist())
            matched_labels = np.unique(
                labels[
                    candidates[shingle_sets.similarities(i, candidates) >= threshold]
                ]
            )
            links.extend({"a": labels[i], "b": label} for label in matched_labels)
            labels[np.isin(labels, matched_labels)] = labels[i]
    return pa.Table.from_pylist(links, pa.schema({"a": pa.int64(), "b": pa.int64()}))
