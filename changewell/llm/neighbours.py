"""Approximate nearest neighbour search by Euclidean distance, using a hierarchical k-means tree.

The tree is fitted on a bounded sample, and every row is then assigned to a leaf. Leaves are concatenated and split
into equal-sized blocks, so a large leaf spans many blocks and small leaves share one. Each query probes leaves in
best-bin-first order, is shuffled to their blocks, and is compared with the rows in those leaves by exact distance.
The number of probes is calibrated against brute-force search.

A row is excluded, both as a query and as a candidate, if its id is null or its vector is null, is all zeros, has a
null or non-finite component, or does not match the most common dimension in the index. Rows are deduplicated.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changewell.llm.arrays import (
    positions_within_rows,
    lengths_to_offsets,
    is_run_start,
)
from changewell.llm.frames import materialise
from changewell.llm.kmeans_tree import KMeansTree
from changewell.operators.ranking import first_per_key, top_per_group
from changewell.operators.skew import salted_join
from changewell.workers import prepare_workers

# Approximate limit on the queries a task compares with one block. Hot blocks are replicated across several tasks.
_QUERIES_PER_TASK = 4096

_CANDIDATE_SCHEMA = "query_id bigint, vec_id bigint, leaf int, score double"


class Calibration(NamedTuple):
    """The number of leaves to probe per query, and the resulting recall on the sampled queries."""

    leaf_visits: int
    recall: float


@dataclass(frozen=True)
class VectorIndex:
    """Materialised ``rows`` (``vec_id``, ``vector``, ``leaf``), their k-means tree, and each leaf's row offset."""

    rows: DataFrame
    dimension: int
    tree: Broadcast
    leaf_offsets: np.ndarray

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        sample_rows: int = 32_768,
        branching: int = 16,
        leaf_size: int = 32,
    ) -> "VectorIndex":
        """Index every row with a valid ``vec_id`` and ``embedding``. Other columns are ignored.

        Args:
            sample_rows: Maximum number of rows, sampled by hash, used to fit the tree. The sample is collected to
                the driver and bounds the size of the broadcast tree.
            leaf_size: A node with more sampled rows than this is split into at most ``branching`` children.
        """
        spark = vectors.sparkSession
        prepare_workers(spark)
        length_counts = (
            _filter_valid_vectors(vectors)
            .groupBy(F.size("vector").alias("length"))
            .count()
        )
        most_common = length_counts.orderBy(F.desc("count"), "length").first()
        dimension, count = most_common or (1, 0)
        valid_vectors = _filter_valid_vectors(vectors).filter(
            F.size("vector") == dimension
        )
        sample = _to_matrix(
            _sample(valid_vectors, count, sample_rows)["vector"], dimension
        )
        tree = spark.sparkContext.broadcast(
            KMeansTree.fit(sample, branching, leaf_size)
        )

        @F.arrow_udf("int")
        def assign_leaf(batch: pa.Array) -> pa.Array:
            return pa.array(tree.value.leaves_of(_to_matrix(batch, dimension)))

        rows = materialise(
            valid_vectors.distinct().withColumn("leaf", assign_leaf("vector"))
        )
        sizes = dict(rows.groupBy("leaf").count().collect())
        return cls(
            rows,
            dimension,
            tree,
            lengths_to_offsets(
                [sizes.get(node, 0) for node in range(len(tree.value.children))]
            ),
        )

    def calibrate(
        self,
        queries: DataFrame,
        k: int,
        recall: float = 0.95,
        sample_queries: int = 256,
    ) -> Calibration:
        """Increase the number of probed leaves until recall@k reaches ``recall`` on a bounded sample of queries.

        The ground truth comes from one brute-force scan of all rows. If it is empty, one probe gives recall 1.
        """
        if not 0 < recall <= 1:
            raise ValueError("The recall must lie above 0 and be at most 1")
        queries = self._queries(queries)
        sample = _sample(queries, queries.count(), sample_queries)
        ids = sample["vec_id"].to_numpy()
        vectors = _to_matrix(sample["vector"], self.dimension)
        scan = partial(_scan, ids, vectors, k)
        true_leaves = (
            _select_top_k(self.rows.mapInArrow(scan, _CANDIDATE_SCHEMA), k)
            .groupBy("query_id")
            .agg(F.collect_list("leaf"))
        )
        vectors_by_id = dict(zip(ids.tolist(), vectors))
        probe_ranks = []
        for query_id, leaves in true_leaves.collect():
            leaf_ranks = {
                leaf: n
                for n, leaf in enumerate(
                    self.tree.value.best_bins_first(vectors_by_id[query_id]), 1
                )
            }
            probe_ranks.extend(leaf_ranks[leaf] for leaf in leaves)

        required_probes = np.array(probe_ranks or [1])
        n_probes = 1
        while np.mean(required_probes <= n_probes) < recall:
            n_probes = math.ceil(n_probes * 1.1)
        return Calibration(n_probes, float(np.mean(required_probes <= n_probes)))

    def search(
        self, queries: DataFrame, k: int, leaf_visits: int, block_rows: int = 2048
    ) -> DataFrame:
        """Return each query's ``k`` nearest neighbours in its first ``leaf_visits`` leaves, excluding its own id.

        The result has ``query_id``, a 1-based ``rank``, ``vec_id`` and the exact distance as ``score``. Ties go to
        the smaller id. Extra leaves are probed until there are enough candidates, so a query gets fewer than ``k``
        results only if the index is too small. Queries are deduplicated by id, keeping the vector that sorts first.
        """
        plan = partial(
            _plan_probes,
            self.tree,
            self.leaf_offsets,
            block_rows,
            leaf_visits,
            k + 1,
            self.dimension,
        )
        schema = "vec_id bigint, vector array<double>, block bigint, leaves array<int>"
        probes = materialise(self._queries(queries).mapInArrow(plan, schema))
        salt_counts = materialise(
            probes.groupBy("block").agg(
                F.ceil(F.count("*") / _QUERIES_PER_TASK).alias("lanes")
            )
        )
        salted_probes = salted_join(probes, salt_counts, ["block"]).withColumn(
            "lane", F.pmod(F.xxhash64("vec_id"), "lanes")
        )

        offsets = F.split(F.lit(",".join(map(str, self.leaf_offsets))), ",").cast(
            "array<bigint>"
        )
        leaf_start = offsets[F.col("leaf")]
        leaf_end = offsets[F.col("leaf") + 1]
        block = F.floor(
            (leaf_start + F.pmod(F.xxhash64("vec_id", "vector"), leaf_end - leaf_start))
            / block_rows
        )
        salt = F.explode(F.sequence(F.lit(0), F.col("lanes") - 1))
        candidates = (
            self.rows.withColumn("block", block)
            .join(salt_counts, "block")
            .withColumn("lane", salt)
        )

        group_keys = ["block", "lane"]
        groups = (
            salted_probes.drop("lanes")
            .groupBy(group_keys)
            .cogroup(candidates.drop("lanes").groupBy(group_keys))
        )
        dimension = self.dimension
        neighbours = groups.applyInArrow(
            lambda block_probes, rows: _search_block(block_probes, rows, k, dimension),
            _CANDIDATE_SCHEMA,
        )
        return _select_top_k(neighbours, k).select(
            "query_id", "rank", "vec_id", "score"
        )

    def _queries(self, queries: DataFrame) -> DataFrame:
        return first_per_key(
            _filter_valid_vectors(queries).filter(F.size("vector") == self.dimension),
            ["vec_id"],
            ["vector"],
        )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    vector = F.col("embedding").cast("array<double>")
    is_finite = F.forall(vector, lambda value: F.abs(value) < math.inf)
    is_valid = (
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists(vector, lambda value: value != 0)
    )
    return vectors.filter(is_valid).select(
        F.col("vec_id").cast("bigint"), vector.alias("vector")
    )


def _sample(vectors: DataFrame, row_count: int, max_rows: int) -> pa.Table:
    """Collect a deterministic sample of at most ``max_rows`` of the ``row_count`` rows, regardless of partitioning."""
    hash_bucket = F.pmod(F.xxhash64("vec_id"), F.lit(max(row_count, 1)))
    return (
        vectors.filter(hash_bucket < max_rows)
        .orderBy(hash_bucket, "vec_id", "vector")
        .limit(max_rows)
        .toArrow()
    )


def _select_top_k(candidates: DataFrame, k: int) -> DataFrame:
    return top_per_group(candidates, ["query_id"], ["score", "vec_id"], k, "rank")


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, dimension: int) -> np.ndarray:
    return pc.list_flatten(vectors).to_numpy().reshape(len(vectors), dimension)


def _plan_probes(
    tree: Broadcast,
    leaf_offsets: np.ndarray,
    block_rows: int,
    least_leaves: int,
    least_rows: int,
    dimension: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Emit one row per query and required ``block``, listing the ``leaves`` to probe in that block."""
    sizes = np.diff(leaf_offsets)
    for batch in batches:
        for query_idx, vector in enumerate(_to_matrix(batch["vector"], dimension)):
            probe_order = tree.value.best_bins_first(vector)
            leaves = list(islice(probe_order, least_leaves))
            while (
                sizes[leaves].sum() < least_rows
                and (next_leaf := next(probe_order, None)) is not None
            ):
                leaves.append(next_leaf)
            leaves = np.array(sorted(leaf for leaf in leaves if sizes[leaf]), np.int32)
            first_blocks = leaf_offsets[leaves] // block_rows
            block_counts = (
                (leaf_offsets[leaves + 1] - 1) // block_rows - first_blocks + 1
            )
            blocks = np.repeat(first_blocks, block_counts) + positions_within_rows(
                block_counts
            )
            starts = np.flatnonzero(is_run_start(blocks))
            offsets = pa.array(np.append(starts, len(blocks)), pa.int32())
            probes = batch.take(np.full(len(starts), query_idx)).append_column(
                "block", pa.array(blocks[starts])
            )
            yield probes.append_column(
                "leaves",
                pa.ListArray.from_arrays(offsets, np.repeat(leaves, block_counts)),
            )


def _search_block(probes: pa.Table, rows: pa.Table, k: int, dimension: int) -> pa.Table:
    leaves = rows["leaf"].to_numpy()
    masks = (
        np.isin(leaves, probed_leaves.values.to_numpy())
        for probed_leaves in probes["leaves"]
    )
    return _find_nearest(
        probes["vec_id"].to_numpy(),
        _to_matrix(probes["vector"], dimension),
        masks,
        rows,
        k,
    )


def _scan(
    ids: np.ndarray, queries: np.ndarray, k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from _find_nearest(
            ids, queries, (True for _ in ids), pa.table(batch), k
        ).to_batches()


def _find_nearest(
    query_ids: np.ndarray, queries: np.ndarray, masks: Iterator, rows: pa.Table, k: int
) -> pa.Table:
    """Return each query's ``k`` nearest neighbours among the ``rows`` selected by its entry in ``masks``."""
    ids = rows["vec_id"].to_numpy()
    vectors = _to_matrix(rows["vector"], queries.shape[1])
    top_indices = [np.zeros(0, np.int64)]
    scores = [np.zeros(0)]
    for query_id, query, mask in zip(query_ids, queries, masks):
        candidates = np.flatnonzero(mask & (ids != query_id))
        differences = vectors[candidates] - query
        distances = np.sqrt(np.einsum("ij,ij->i", differences, differences))
        top_k = np.lexsort((ids[candidates], distances))[:k]
        top_indices.append(candidates[top_k])
        scores.append(distances[top_k])
    repeated_ids = np.repeat(query_ids, [len(indices) for indices in top_indices[1:]])
    neighbours = rows.select(["vec_id", "leaf"]).take(np.concatenate(top_indices))
    return neighbours.add_column(0, "query_id", pa.array(repeated_ids)).append_column(
        "score", pa.array(np.concatenate(scores))
    )
