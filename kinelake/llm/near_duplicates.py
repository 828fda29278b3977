"""Cluster near-duplicate documents by probability Jaccard similarity of weighted word shingles.

Identical texts are deduplicated first. Texts that match in a band of their ProbMinHash signatures
share an LSH *bucket*, and are joined by an edge if their exact similarity meets the threshold.
Clusters are the connected components of that graph, found without expanding buckets into all pairs:

1. Each text is compared with one *pivot*, the most central text in its buckets. This gives a group
   of near duplicates of any size a single label, using one comparison per text.
2. Only buckets that still contain multiple labels need further work. In those, texts with different
   labels are compared in tiles of bounded size.

A pair that shares a bucket is therefore skipped only if it is already connected.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    sha2,
    struct,
    substring,
    unhex,
    when,
)

from kinelake.llm import arrays
from kinelake.llm.components import connected_components
from kinelake.llm.frames import (
    Columns,
    select_id_and_text,
    map_chunks,
    map_groups,
    hash_partition_id,
    staged,
    clean_text,
)
from kinelake.llm.probminhash import (
    ShingleBags,
    band_keys,
    probability_jaccard,
    compute_signatures,
)
from kinelake.operators.ordering import explode_range
from kinelake.operators.skew import LookupTable
from kinelake.runtime import materialize

# Fixed overhead added to each text's shingle count, which caps the number of short texts per tile.
_TEXT_OVERHEAD = 100
# The minimum width of a grid column is the tile size divided by this value.
_NARROWEST_SHARE = 16
# Prevents rounding error from rejecting a similarity that is exactly at the threshold.
_FLOAT_TOLERANCE = 1e-9
_SKETCH_CHUNK_BYTES = 1 << 18
_LINKS_SCHEMA = "one binary, other binary"


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate detection settings. The default bands miss 6 in 100,000 pairs at 0.8."""

    threshold: float = 0.8
    shingle_words: int = 5
    n_bands: int = 32
    band_size: int = 6


def cluster_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    tile_shingles: int = 300_000,
) -> DataFrame:
    """Return each row's ``doc_id``, ``class_id`` (smallest id in its cluster) and text ``digest``.

    Text is lowercased and split on whitespace. A text shorter than a shingle counts as one shingle,
    so null, empty and blank texts form a single cluster. Duplicate rows are preserved.
    ``tile_shingles`` controls task size and doesn't affect the result.

    Long texts are not truncated. Rows with a null id and extra columns are ignored, and empty input
    produces an empty result.
    """
    hashed_docs = select_id_and_text(docs).withColumn("digest", _text_digest())
    schema = "doc_id long, digest binary, size long, buckets array<long>"
    sketches = map_chunks(
        hashed_docs, partial(_sketch_chunk, similarity), schema, _SKETCH_CHUNK_BYTES
    )
    staged_sketches = staged(sketches, "sketches")
    members = _shared_bucket_members(staged_sketches)
    candidates = LookupTable.of_keys(members, ["digest"]).join(
        hashed_docs, "left_semi", spread_by="doc_id"
    )
    texts = staged(candidates.select("digest", "text").distinct(), "texts")
    compare = partial(_compare_cells, texts, similarity, tile_shingles)

    pivot_lookup = LookupTable(
        compare(_pivot_cells(members)).toDF("label", "digest"), ["digest"]
    )
    # A pivot may itself match a more central pivot, which adds an edge between their labels.
    labels = pivot_lookup.rows.select(col("label").alias("digest")).distinct()
    pivot_edges = pivot_lookup.rows.join(labels, "digest", "left_semi")
    edges = compare(
        _mixed_label_cells(_with_labels(members, pivot_lookup, "bucket"))
    ).union(pivot_edges)
    components = LookupTable(
        connected_components(edges).toDF("label", "component"), ["label"]
    )

    labelled_docs = _with_labels(
        staged_sketches.select("doc_id", "digest"), pivot_lookup, "doc_id"
    )
    clustered_docs = components.join(labelled_docs, "left", spread_by="doc_id").select(
        "doc_id", "digest", coalesce("component", "label").alias("component")
    )
    clusters = clustered_docs.groupBy("component").agg(
        F.min("doc_id").alias("class_id"), count("*").alias("size")
    )
    cluster_lookup = LookupTable(
        clusters.filter(col("size") > 1).drop("size"), ["component"]
    )
    return cluster_lookup.join(clustered_docs, "left", spread_by="doc_id").select(
        "doc_id", coalesce("class_id", "doc_id").alias("class_id"), "digest"
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row with the smallest ``doc_id`` from each cluster, preserving all columns."""
    keys = ["doc_id", "digest"]
    row_counts = (
        cluster_near_duplicates(docs, similarity).groupBy(*keys, "class_id").count()
    )
    is_canonical = col("doc_id") == col("class_id")
    duplicates = LookupTable(
        row_counts.filter(~is_canonical | (col("count") > 1)), keys
    )
    packed_df = docs.filter(col("doc_id").isNotNull()).select(
        "doc_id", _text_digest().alias("digest"), struct("*").alias("row")
    )
    flagged_df = duplicates.join(packed_df, "left", spread_by="doc_id")
    deduplicated_df = flagged_df.filter(col("class_id").isNull())
    if not duplicates.rows.filter(is_canonical).isEmpty():
        deduplicated_df = deduplicated_df.union(
            flagged_df.filter(is_canonical).dropDuplicates(keys)
        )
    return deduplicated_df.select("row.*")


def _text_digest() -> Column:
    return unhex(substring(sha2(clean_text(), 256), 1, 32))


def _sketch_chunk(similarity: SimilarityConfig, chunk: pa.RecordBatch) -> Columns:
    bags = ShingleBags.of(chunk["text"], similarity.shingle_words)
    signatures = compute_signatures(bags, similarity.n_bands * similarity.band_size)
    keys = band_keys(signatures, similarity.n_bands)
    return {
        "doc_id": chunk["doc_id"],
        "digest": chunk["digest"],
        "size": arrays.row_sums(bags.weights, bags.bounds, np.int64) + _TEXT_OVERHEAD,
        "buckets": arrays.to_list_array(
            keys.ravel(), np.arange(len(keys) + 1) * similarity.n_bands
        ),
    }


def _shared_bucket_members(sketches: DataFrame) -> DataFrame:
    """Return ``digest``, ``size``, ``bucket`` and ``centrality`` for members of shared buckets.

    A text's centrality is the total member count of the buckets it shares with other texts.
    """
    unique_sketches = sketches.drop("doc_id").dropDuplicates(["digest"])
    entries = unique_sketches.select(
        "digest", "size", explode("buckets").alias("bucket")
    )
    shared_buckets = LookupTable(
        entries.groupBy("bucket").count().filter(col("count") > 1), ["bucket"]
    )
    centrality = F.sum("count").over(Window.partitionBy("digest")).alias("centrality")
    members = shared_buckets.join(entries, spread_by="digest")
    return staged(members.select("digest", "size", "bucket", centrality), "buckets")


def _with_labels(
    rows: DataFrame, pivot_lookup: LookupTable, spread_by: str
) -> DataFrame:
    joined_df = pivot_lookup.join(rows, "left", spread_by=spread_by)
    return joined_df.withColumn("label", coalesce("label", "digest"))


def _pivot_cells(members: DataFrame) -> DataFrame:
    """Build one comparison group (``cell``) per pivot, with the pivot as its only probe text.

    Probe texts are flagged by ``is_open``. All texts get the same placeholder bucket, so the pivot
    is a candidate match for every other text in its cell.
    """
    most_central = F.max(struct("centrality", "digest", "size")).alias("pivot")
    pivots = LookupTable(members.groupBy("bucket").agg(most_central), ["bucket"])
    candidate_pivots = pivots.join(members, spread_by="digest")
    assignments = candidate_pivots.groupBy("digest", "size").agg(
        F.max("pivot").alias("pivot")
    )
    text_and_pivot = array(
        struct("digest", "size"), struct("pivot.digest", "pivot.size")
    )
    pairs = assignments.filter(col("digest") != col("pivot.digest"))
    cells = pairs.select(
        col("pivot.digest").alias("cell"), inline(text_and_pivot)
    ).distinct()
    return cells.withColumns(
        {
            "label": col("digest"),
            "is_open": col("digest") == col("cell"),
            "buckets": array(lit(0)),
        }
    )


def _mixed_label_cells(members: DataFrame) -> DataFrame:
    """Group buckets with multiple labels into cells, keyed by the label of their most central text.

    Texts with any other label are flagged as probe texts (``is_open``).
    """
    buckets = members.groupBy("bucket").agg(
        F.max(struct("centrality", "label"))["label"].alias("cell"),
        (F.min("label") != F.max("label")).alias("is_mixed"),
    )
    mixed_buckets = LookupTable(
        buckets.filter("is_mixed").select("bucket", "cell"), ["bucket"]
    )
    grouped = mixed_buckets.join(members, spread_by="digest").groupBy(
        "cell", "digest", "size", "label"
    )
    cells = grouped.agg(collect_list("bucket").alias("buckets"))
    return cells.withColumn("is_open", col("label") != col("cell"))


def _compare_cells(
    texts: DataFrame, similarity: SimilarityConfig, tile_shingles: int, cells: DataFrame
) -> DataFrame:
    """Compare each cell's probe texts with all of its texts, and return edges between labels.

    Each cell is split into a grid of tiles, with probe texts (``is_open``) hash-partitioned across
    rows and all texts across columns. Probe texts are replicated to every column, so columns are
    kept narrow when there are few to replicate.
    """
    cells = materialize(cells)
    min_width = max(tile_shingles // _NARROWEST_SHARE, 1)
    capped_size = least("size", lit(tile_shingles))
    probe_size = F.sum(when(col("is_open"), capped_size))
    width = least(
        greatest(probe_size, F.max(capped_size), lit(min_width)), lit(tile_shingles)
    )
    grids = cells.groupBy("cell").agg(
        ceil(probe_size / tile_shingles).alias("n_rows"),
        ceil(F.sum(capped_size) / width).alias("n_columns"),
    )
    large_grids = LookupTable(grids.filter(col("n_columns") > 1), ["cell"])
    sized_cells = large_grids.join(cells, "left", spread_by="digest").fillna(
        1, ["n_rows", "n_columns"]
    )
    tiles = _replicate_to_tiles(sized_cells.join(texts, "digest"))
    return map_groups(
        tiles,
        ["cell", "row", "column"],
        partial(_verify_tile, similarity),
        _LINKS_SCHEMA,
    )


def _replicate_to_tiles(texts: DataFrame) -> DataFrame:
    """Replicate each text to the tiles in which it is compared.

    Every text is a candidate (``answers``) in all tiles of its grid column. A probe text also acts
    as a probe (``asks``) in all tiles of its grid row.
    """
    n_rows = col("n_rows")
    n_columns = col("n_columns")
    is_probe = col("is_open")
    n_copies = n_rows + when(is_probe, n_columns - 1).otherwise(0)
    column_offset = greatest(col("copy") - n_rows + 1, lit(0))
    assigned_row = hash_partition_id(n_rows, "digest")
    row = when(column_offset == 0, col("copy")).otherwise(assigned_row)
    return explode_range(texts, lit(0), n_copies - 1, "copy").withColumns(
        {
            "row": row,
            "column": (hash_partition_id(n_columns, "digest") + column_offset)
            % n_columns,
            "asks": is_probe & (row == assigned_row),
            "answers": column_offset == 0,
        }
    )


def _verify_tile(similarity: SimilarityConfig, rows: pa.Table) -> Columns:
    """Return a spanning forest of a tile's matches, as (probe label, candidate label) edges."""
    rows = rows.sort_by("digest")
    scorer = _TileSimilarity(ShingleBags.of(rows["text"], similarity.shingle_words))
    threshold = similarity.threshold - _FLOAT_TOLERANCE
    keys, key_bounds = arrays.flatten_list(rows["buckets"])
    buckets = np.unique(keys, return_inverse=True)[1]
    cluster_ids = (
        rows["label"].combine_chunks().dictionary_encode().indices.to_numpy().copy()
    )
    is_candidate = rows["answers"].to_numpy()
    is_probe = rows["is_open"].to_numpy()
    sources, targets = [], []
    for probe in np.flatnonzero(rows["asks"].to_numpy()):
        is_probe_bucket = np.zeros(len(buckets), bool)
        is_probe_bucket[buckets[key_bounds[probe] : key_bounds[probe + 1]]] = True
        should_compare = np.logical_or.reduceat(
            is_probe_bucket[buckets], key_bounds[:-1]
        )
        should_compare &= is_candidate & (cluster_ids != cluster_ids[probe])
        # A pair of probe texts occurs in both directions, so compare it in only one.
        should_compare[:probe] &= ~is_probe[:probe]
        candidates = np.flatnonzero(should_compare)
        for candidate in candidates[
            scorer.upper_bounds(probe, candidates) >= threshold
        ]:
            if (
                cluster_ids[candidate] != cluster_ids[probe]
                and scorer.exact(probe, candidate) >= threshold
            ):
                cluster_ids[cluster_ids == cluster_ids[candidate]] = cluster_ids[probe]
                sources.append(probe)
                targets.append(candidate)
    labels = rows["label"]
    return (
        {"one": labels.take(sources), "other": labels.take(targets)} if sources else {}
    )


class _TileSimilarity:
    """Computes probability Jaccard similarities between the shingle bags in a tile."""

    def __init__(self, bags: ShingleBags):
        self._codes = np.unique(bags.shingles, return_inverse=True)[1]
        self._weights = bags.weights.astype(float)
        self._bounds = bags.bounds
        self._totals = arrays.row_sums(bags.weights, bags.bounds)
        self._by_code = np.zeros(len(self._codes))

    def exact(self, probe: int, candidate: int) -> float:
        x, y = self._weights_at(
            probe, slice(self._bounds[candidate], self._bounds[candidate + 1])
        )
        return probability_jaccard(
            x[x > 0], y[x > 0], self._totals[probe], self._totals[candidate]
        )

    def upper_bounds(self, probe: int, candidates: np.ndarray) -> np.ndarray:
        """Bound similarity by each side's weight in shared shingles; exact for unweighted sets."""
        sizes = self._bounds[candidates + 1] - self._bounds[candidates]
        x, y = self._weights_at(
            probe, arrays.concat_ranges(self._bounds[candidates], sizes)
        )
        x_overlap = (
            arrays.row_sums(x, arrays.sizes_to_bounds(sizes)) / self._totals[probe]
        )
        y_overlap = (
            arrays.row_sums(y * (x > 0), arrays.sizes_to_bounds(sizes))
            / self._totals[candidates]
        )
        return (
            x_overlap
            * y_overlap
            / np.maximum(
                x_overlap + y_overlap - x_overlap * y_overlap, _FLOAT_TOLERANCE
            )
        )

    def _weights_at(
        self, probe: int, positions: slice | np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the weights of the shingles at ``positions`` in bag ``probe`` and in their own."""
        probe_slice = slice(self._bounds[probe], self._bounds[probe + 1])
        self._by_code[self._codes[probe_slice]] = self._weights[probe_slice]
        probe_weights = self._by_code[self._codes[positions]]
        self._by_code[self._codes[probe_slice]] = 0
        return probe_weights, self._weights[positions]
