"""Test near-duplicate clustering against a brute-force, all-pairs reference implementation."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from kinelake.llm import queries
from kinelake.llm.components import connected_components
from kinelake.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates
from kinelake.llm.probminhash import (
    ShingleBags,
    probability_jaccard,
    compute_signatures,
)
from tests.builders import to_sorted_tuples
from tests.llm.corpus import (
    documents,
    normalize_rows,
    generate_words,
    generate_prose,
    read_sample_rows,
    table,
    with_edge_case_rows,
)


def reference_similarity(x, y):
    weights = Counter((x[element], y[element]) for element in x.keys() | y.keys())
    return sum(
        n / sum(m * max(c / a, d / b) for (c, d), m in weights.items())
        for (a, b), n in weights.items()
        if a and b
    )


def shingles(text):
    words = text.lower().split()
    return Counter(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)))


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components |= dict.fromkeys(merged, merged)
    return {node: min(members) for node, members in components.items()}


def brute_force_clusters(rows):
    bags = {doc_id: shingles(text) for doc_id, text in normalize_rows(rows)}
    candidate_pairs = [
        (a, b) for a, b in combinations(bags, 2) if bags[a].keys() & bags[b].keys()
    ]
    edges = [
        (a, b)
        for a, b in candidate_pairs
        if reference_similarity(bags[a], bags[b]) >= 0.8 - 1e-9
    ]
    cluster_ids = reference_connected_components(bags, edges)
    return sorted((doc_id, cluster_ids[doc_id]) for doc_id, _ in normalize_rows(rows))


def generate_near_duplicates(count, seed):
    """Generate texts that each differ from an earlier text by up to four words.

    The resulting similarity graph contains chains, stars and isolated nodes.
    """
    rng = random.Random(seed)
    texts = [generate_words(110, seed)]
    for i in range(count):
        words = list(rng.choice(texts))
        for pos in rng.sample(range(len(words)), rng.randrange(5)):
            words[pos] = f"new{i}"
        texts.append(words)
    return [" ".join(words) for words in texts]


@given(*[st.lists(st.sampled_from("abcdef"), min_size=1).map(Counter)] * 2)
def test_probability_jaccard_matches_reference(x, y):
    x_weights, y_weights = (
        np.array([bag[key] for key in sorted(x & y)], float) for bag in (x, y)
    )
    assert probability_jaccard(
        x_weights, y_weights, x.total(), y.total()
    ) == pytest.approx(reference_similarity(x, y))


@pytest.mark.parametrize(
    "texts",
    [
        ("a a a a a a b c", "a b b b b d"),
        ("a b", "a a b b"),
        ("a", "b"),
        generate_near_duplicates(9, 0)[::9],
    ],
)
def test_signatures_estimate_weighted_similarity(texts):
    signature_a, signature_b = compute_signatures(
        ShingleBags.of(pa.array(texts), 1), 4096
    )
    expected = reference_similarity(*(Counter(text.split()) for text in texts))
    assert (signature_a == signature_b).mean() == pytest.approx(expected, abs=0.03)
    assert (
        compute_signatures(ShingleBags.of(pa.array(texts[:1]), 1), 4096) == signature_a
    ).all()


@pytest.mark.parametrize("tile_shingles", [300_000, 3_000])
def test_clusters_match_brute_force(spark, tile_shingles):
    texts = [
        *generate_near_duplicates(150, 1),
        *generate_near_duplicates(20, 2),
        generate_prose(50_000, 3),
        generate_prose(50_000, 3).upper()[50:],
    ]
    words = generate_words(14, "exactly the threshold")
    texts += [" ".join(words), " ".join(words[:12]), "so so so so so"]
    random.Random(0).shuffle(texts)
    rows = with_edge_case_rows(enumerate(texts))
    clusters_df = cluster_near_duplicates(
        documents(spark, rows), tile_shingles=tile_shingles
    )
    assert to_sorted_tuples(clusters_df, "doc_id", "class_id") == brute_force_clusters(
        rows
    )


def test_deduplication_keeps_one_row_per_cluster_with_all_columns(spark):
    text = generate_prose(200, 0)
    rows = [
        (3, text),
        (3, text),
        (4, text + " more"),
        (5, None),
        (6, ""),
        (None, "x"),
        (7, "x"),
    ]
    deduplicated_df = drop_near_duplicates(documents(spark, rows))
    assert to_sorted_tuples(deduplicated_df) == to_sorted_tuples(
        documents(spark, [(3, text), (5, None), (7, "x")])
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()


@pytest.mark.parametrize("links_per_task", [10_000, 40])
def test_connected_components_of_path_star_and_pairs(spark, links_per_task):
    edges = [(i, i + 1) for i in range(100)] + [(i, 300) for i in range(200, 260)]
    edges += [(400, 401), (401, 400), (402, 403)]
    edges_df = table(spark, edges, "one long, other long").select("one", "other")
    actual = dict(
        to_sorted_tuples(connected_components(edges_df, links_per_task=links_per_task))
    )
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert actual.keys() == expected.keys() and len(set(actual.values())) == 4
    assert all(
        expected[component] == expected[node] for node, component in actual.items()
    )


def test_query_matches_brute_force_on_sample_data(spark, small_dir):
    rows = read_sample_rows(small_dir, "documents", "doc_id", "text")
    assert to_sorted_tuples(
        queries.near_duplicates(spark, small_dir)
    ) == brute_force_clusters(rows)
