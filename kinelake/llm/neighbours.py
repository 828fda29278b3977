"""Approximate nearest neighbour search by cosine similarity, using an LSH forest.

Implements the LSH forest of Bawa, Condie and Ganesan (2005). Each tree hashes vectors to bit
strings with random hyperplanes and stores the hashes sorted, so a prefix lookup is a range scan. A
query descends each tree to its longest matching prefix. All trees then ascend together, one bit at
a time, until there are enough candidates, which are ranked by exact similarity.

Vectors are hash-partitioned by id into shards of bounded size, each with its own forest. This keeps
clusters of identical vectors from causing skew, and means every query searches every shard. Each
shard is stored as one row and searched without a shuffle: queries are broadcast in blocks of
bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    collect_set,
    desc,
    exists,
    explode,
    forall,
    row_number,
    xxhash64,
)

from kinelake.llm import arrays
from kinelake.llm.frames import (
    Columns,
    map_groups,
    hash_partition_id,
    required_partitions,
    staged,
    make_arrow_converter,
)
from kinelake.runtime import new_temp_path

HASH_BITS = 32

# Sentinel candidate count that requests a comparison with every vector.
_BRUTE_FORCE = -1
_MIN_CANDIDATES = 32
_VECTOR_BATCH_SIZE = 256
_INDEX_SCHEMA = "size int, vec_ids array<long>, vectors {vector}, hashes array<int>, members array<int>"
# One row per row group lets readers load one shard at a time; v2 delta-encodes the sorted hashes.
_INDEX_WRITE_OPTIONS = {
    "parquet.block.row.count.limit": "1",
    "parquet.writer.version": "v2",
}
_RESULTS_SCHEMA = "n_candidates int, query_id long, vec_id long, score double"


@dataclass(frozen=True)
class LSHForest:
    """A sharded vector index. Each row holds a shard's vectors and its sorted per-tree arrays."""

    shards: DataFrame
    shard_size: int

    @classmethod
    def build(
        cls, vectors: DataFrame, *, n_trees: int = 96, shard_size: int = 16_384
    ) -> LSHForest:
        """Build an index from the valid ``vec_id`` and ``embedding`` rows.

        Vectors that are null, empty or all zero, or have a null or non-finite component, are
        excluded from both indexing and querying. For duplicate ids, the lexicographically smallest
        vector is kept. Only vectors of the same dimension are compared.

        Rows with a null id and extra columns are ignored. An empty index returns no results.
        """
        valid_df = _valid_vectors(vectors)
        n_shards = required_partitions(vectors.count(), shard_size)
        sharded_df = valid_df.withColumn("shard", hash_partition_id(n_shards, "vec_id"))
        sharded_df = sharded_df.repartitionById(n_shards, col("shard"))
        schema = _INDEX_SCHEMA.format(
            vector=valid_df.schema["vector"].dataType.simpleString()
        )
        shards = map_groups(
            sharded_df, ["shard", "size"], partial(_build_shard_index, n_trees), schema
        )
        return cls(staged(shards, "forest", **_INDEX_WRITE_OPTIONS), shard_size)

    def search(
        self,
        queries: DataFrame,
        k: int,
        n_candidates: int,
        *,
        block_bytes: int = 32 << 20,
    ) -> DataFrame:
        """Return each query's approximate top ``k``: ``query_id``, ``rank``, ``vec_id``, ``score``.

        Each shard ranks at least ``n_candidates`` vectors, or all if it has fewer. The score is the
        exact cosine similarity, ties go to the smaller id, and the query's own id is excluded.
        Queries are broadcast one block of about ``block_bytes`` at a time, and the index is scanned
        once per block. Only the top ``k`` per query and task are shuffled.
        """
        valid_queries = staged(_valid_vectors(queries), "queries")
        n_blocks = required_partitions(
            valid_queries.agg(F.sum(8 * (col("size") + 2))).first()[0], block_bytes
        )
        output_path = new_temp_path(queries.sparkSession, "neighbours")
        for block_id in range(n_blocks):
            block_queries = valid_queries.filter(
                hash_partition_id(n_blocks, "vec_id") == block_id
            )
            with self._nearest(block_queries, k, [max(n_candidates, k)]) as neighbours:
                ranked_df = neighbours.select("query_id", "rank", "vec_id", "score")
                ranked_df.write.parquet(output_path, mode="append")
        return queries.sparkSession.read.schema(ranked_df.schema).parquet(output_path)

    def tune(
        self,
        queries: DataFrame,
        k: int,
        *,
        recall: float = 0.96,
        sample_size: int = 128,
    ) -> tuple[int, float]:
        """Return the smallest candidate count that reaches ``recall``, and its measured recall.

        Candidate counts are tried in doubling steps. Recall is measured on a sample of the queries
        against a brute-force search of the whole index, and must exceed the target by two standard
        errors. It is reported as 1 if there are no neighbours.
        """
        sample = _valid_vectors(queries).orderBy(xxhash64("vec_id")).limit(sample_size)
        n_steps = (2 * self.shard_size // _MIN_CANDIDATES).bit_length() or 1
        candidate_counts = [max(_MIN_CANDIDATES, k) << step for step in range(n_steps)]
        with self._nearest(sample, k, [_BRUTE_FORCE, *candidate_counts]) as neighbours:
            found_by = collect_set("n_candidates").alias("by")
            pairs = neighbours.groupBy("query_id", "vec_id").agg(found_by)
            true_positives = pairs.filter(array_contains("by", _BRUTE_FORCE)).select(
                explode("by")
            )
            hits = dict(true_positives.groupBy("col").count().collect())
        total = hits.get(_BRUTE_FORCE, 0)
        required_hits = min(
            total * recall + 2 * (total * recall * (1 - recall)) ** 0.5, total
        )
        best_count = next(
            (n for n in candidate_counts if hits.get(n, 0) >= required_hits),
            candidate_counts[-1],
        )
        return best_count, hits.get(best_count, 0) / total if total else 1.0

    @contextmanager
    def _nearest(
        self, queries: DataFrame, k: int, candidate_counts: Sequence[int]
    ) -> Iterator[DataFrame]:
        """Broadcast a bounded block of queries and yield their ranked neighbours.

        The broadcast is destroyed on exit, so the result must be consumed inside the context.
        """
        to_table = make_arrow_converter(queries.sparkSession, _RESULTS_SCHEMA)
        broadcast_queries = queries.sparkSession.sparkContext.broadcast(
            queries.toArrow()
        )

        def search_shards(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for shard in batch.to_struct_array():
                    for columns in _search_shard(
                        k, candidate_counts, shard, broadcast_queries.value
                    ):
                        yield from to_table(columns).to_batches()

        rank_window = Window.partitionBy("n_candidates", "query_id").orderBy(
            desc("score"), "vec_id"
        )
        results = self.shards.mapInArrow(search_shards, _RESULTS_SCHEMA)
        try:
            yield results.withColumn("rank", row_number().over(rank_window)).filter(
                col("rank") <= k
            )
        finally:
            broadcast_queries.destroy()


def _valid_vectors(vectors: DataFrame) -> DataFrame:
    vector = col("embedding")
    is_finite = forall(vector, lambda value: F.abs(value) < float("inf"))
    valid_df = vectors.filter(
        col("vec_id").isNotNull() & is_finite & exists(vector, lambda value: value != 0)
    )
    grouped = valid_df.groupBy(col("vec_id").cast("long").alias("vec_id"))
    return grouped.agg(F.min(vector).alias("vector")).withColumn(
        "size", F.size("vector")
    )


def _to_scaled_matrix(components: np.ndarray, size: int) -> np.ndarray:
    """Return a float64 matrix, scaling each vector by an exact power of two to avoid overflow."""
    values = components.astype(float).reshape(-1, size)
    return np.ldexp(values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1])


@lru_cache(maxsize=4)
def _hyperplanes(size: int, n_trees: int) -> np.ndarray:
    return np.random.default_rng(size).standard_normal(
        (size, n_trees * HASH_BITS), np.float32
    )


def _hash_vectors(vectors: np.ndarray, n_trees: int) -> np.ndarray:
    """Return a (tree, vector) array of hashes, with bits packed most significant first."""
    planes = _hyperplanes(vectors.shape[1], n_trees)
    packed = [
        np.packbits(
            vectors[start:][:_VECTOR_BATCH_SIZE].astype(np.float32) @ planes > 0, axis=1
        )
        for start in range(0, len(vectors), _VECTOR_BATCH_SIZE)
    ]
    return np.concatenate(packed).view(">u4").T.astype(np.uint32, order="C")


def _build_shard_index(n_trees: int, rows: pa.Table) -> Columns:
    rows = rows.sort_by("vec_id")
    size = rows["size"][0].as_py()
    components = arrays.flatten_list(rows["vector"])[0]
    hashes = _hash_vectors(_to_scaled_matrix(components, size), n_trees)
    sort_order = np.argsort(hashes, axis=1)
    flat_columns = {
        "vec_ids": rows["vec_id"].to_numpy(),
        "vectors": components,
        "hashes": np.take_along_axis(hashes, sort_order, axis=1).view(np.int32).ravel(),
        "members": sort_order.ravel(),
    }
    list_columns = {
        name: arrays.to_list_array(values, [0, len(values)])
        for name, values in flat_columns.items()
    }
    return {"size": [size], **list_columns}


class _ShardIndex:
    """The LSH trees of one shard, stored as sorted hashes and their vector indices."""

    def __init__(self, shard: pa.StructScalar):
        def reshape_by_tree(name: str) -> np.ndarray:
            return shard[name].values.to_numpy().reshape(-1, len(shard["vec_ids"]))

        self._hashes = reshape_by_tree("hashes").view(np.uint32)
        self._members = reshape_by_tree("members")

    def descend(self, queries: np.ndarray) -> np.ndarray:
        """Return the range matching each hash prefix, as (query, dropped bits, start/end, tree)."""
        n_trees, n_vectors = self._hashes.shape
        suffix_masks = ((1 << np.arange(HASH_BITS + 1)) - 1).astype(np.uint32)
        ranges = np.empty((len(queries), len(suffix_masks), 2, n_trees), np.int64)
        for tree, query_hashes in enumerate(
            _hash_vectors(queries, n_trees)[:, :, None]
        ):
            ranges[:, :, 0, tree] = self._hashes[tree].searchsorted(
                query_hashes & ~suffix_masks
            )
            ranges[:, :, 1, tree] = self._hashes[tree].searchsorted(
                query_hashes | suffix_masks, "right"
            )
        return ranges + n_vectors * np.arange(n_trees)

    def ascend(
        self, ranges: np.ndarray, is_eligible: np.ndarray, n_candidates: int
    ) -> np.ndarray:
        """Return eligible vector indices, shortening all prefixes until there are enough."""
        widths = ranges[:, 1] - ranges[:, 0]
        start_level = min(np.searchsorted(widths.sum(axis=1), n_candidates), HASH_BITS)
        is_candidate = np.zeros(len(is_eligible), bool)
        for level in range(start_level, HASH_BITS + 1):
            is_candidate[
                self._members.take(
                    arrays.concat_ranges(ranges[level, 0], widths[level])
                )
            ] = True
            candidates = np.flatnonzero(is_candidate & is_eligible)
            if len(candidates) >= n_candidates:
                break
        return candidates


def _search_shard(
    k: int, candidate_counts: Sequence[int], shard: pa.StructScalar, queries: pa.Table
) -> Iterator[Columns]:
    size = shard["size"].as_py()
    ids = shard["vec_ids"].values.to_numpy()
    index = _ShardIndex(shard)
    vectors = _to_scaled_matrix(shard["vectors"].values.to_numpy(), size)
    norms = np.linalg.norm(vectors, axis=1)
    queries = queries.filter(queries["size"].to_numpy() == size)
    for start in range(0, len(queries), _VECTOR_BATCH_SIZE):
        batch = queries.slice(start, _VECTOR_BATCH_SIZE)
        results = []
        query_vectors = _to_scaled_matrix(arrays.flatten_list(batch["vector"])[0], size)
        lookups = zip(
            batch["vec_id"].to_pylist(),
            query_vectors,
            index.descend(query_vectors),
            strict=True,
        )
        for query_id, query_vector, ranges in lookups:
            is_eligible = ids != query_id
            for n_candidates in candidate_counts:
                if n_candidates == _BRUTE_FORCE:
                    candidates = np.flatnonzero(is_eligible)
                else:
                    candidates = index.ascend(
                        ranges,
                        is_eligible,
                        min(n_candidates, np.count_nonzero(is_eligible)),
                    )
                # Unlike matmul, einsum rounds identical vectors the same way, so their scores tie.
                dot_products = np.einsum(
                    "ij,j->i", vectors.take(candidates, axis=0), query_vector
                )
                scores = dot_products / (
                    norms[candidates] * np.linalg.norm(query_vector)
                )
                results += [
                    (n_candidates, query_id, ids[candidates[i]], scores[i])
                    for i in _top_k_indices(scores, k)
                ]
        column_names = ("n_candidates", "query_id", "vec_id", "score")
        yield dict(zip(column_names, map(list, zip(*results))))


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the ``k`` highest scores, breaking ties by lowest index."""
    if len(scores) <= k:
        return np.arange(len(scores))
    top_indices = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
    return top_indices[np.argsort(-scores[top_indices], kind="stable")[:k]]
