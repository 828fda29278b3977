"""Build an inverted index of byte trigrams, and compile regular expressions to Boolean queries.

Based on Cox, "Regular expression matching with a trigram index" (2012): a text can only match
if it contains the trigrams of the pattern's literal parts. ASCII case is folded in both texts and
patterns, so one index serves case-sensitive and case-insensitive patterns.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Iterable, Mapping
from dataclasses import dataclass
from functools import partial, reduce
from re import _constants as opcodes
from re import _parser

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_union,
    col,
    collect_list,
    explode,
    flatten,
    ifnull,
    lit,
    map_from_arrays,
    map_from_entries,
    struct,
)

from kinelake.llm import arrays
from kinelake.llm.frames import Columns, select_id_and_text, map_chunks

# Each posting list covers a range of 2 ** 12 ids, keeping lists short even for frequent trigrams.
_SEGMENT_BITS = 12
# Maximum number of exact strings to enumerate for a subpattern before falling back to a query.
_MAX_EXACT_STRINGS = 12
_REPEAT_OPCODES = (opcodes.MAX_REPEAT, opcodes.MIN_REPEAT, opcodes.POSSESSIVE_REPEAT)


@dataclass(frozen=True)
class TrigramQuery:
    """An AND or OR of terms, each a trigram or a nested query. An empty AND is always true."""

    needs_all: bool
    terms: tuple[TrigramQuery | int, ...]

    def trigrams(self) -> set[int]:
        term_trigrams = (
            term.trigrams() if isinstance(term, TrigramQuery) else {term}
            for term in self.terms
        )
        return set().union(*term_trigrams)

    def evaluate(self, postings: Column) -> Column:
        """Return the matching document ids, given a map from trigram to posting list."""
        empty = array().cast("array<long>")
        posting_lists = (
            (
                term.evaluate(postings)
                if isinstance(term, TrigramQuery)
                else ifnull(postings[term], empty)
            )
            for term in self.terms
        )
        return reduce(array_intersect if self.needs_all else array_union, posting_lists)


MATCH_ALL = TrigramQuery(True, ())


def regex_to_query(pattern: re.Pattern[str]) -> TrigramQuery:
    """Return a query that every matching text satisfies, or ``MATCH_ALL`` if no trigram is required."""
    parsed = _parser.parse(pattern.pattern, pattern.flags)
    return _as_query(_analyse_sequence(parsed, pattern.flags))


def build_index(docs: DataFrame, trigrams: Collection[int] | None = None) -> DataFrame:
    """Build an index of ``segment``, ``trigram`` and ``doc_ids``, optionally limited to ``trigrams``.

    A full index can be saved and reused for any later rule. A posting list can span several rows.
    """
    wanted = None if trigrams is None else np.array(sorted(trigrams), np.int32)
    schema = "segment long, trigram int, doc_ids array<long>"
    return map_chunks(
        select_id_and_text(docs), partial(_build_postings, wanted), schema
    )


def search_index(index: DataFrame, queries: Mapping[str, TrigramQuery]) -> DataFrame:
    """Return one row per ``doc_id`` that matches any query, with the matching query ``names``."""
    trigrams = set().union(*(query.trigrams() for query in queries.values()))
    merged_ids = array_distinct(flatten(collect_list("doc_ids"))).alias("doc_ids")
    posting_lists = (
        index.filter(col("trigram").isin(trigrams))
        .groupBy("segment", "trigram")
        .agg(merged_ids)
    )
    postings = map_from_entries(collect_list(struct("trigram", "doc_ids")))
    segments = posting_lists.groupBy("segment").agg(postings.alias("postings"))
    ids_by_query = map_from_arrays(
        array(*map(lit, queries)),
        array(*(query.evaluate(col("postings")) for query in queries.values())),
    ).cast("map<string, array<long>>")
    hits = segments.select(explode(ids_by_query)).select(
        "key", explode("value").alias("doc_id")
    )
    return hits.groupBy("doc_id").agg(collect_list("key").alias("names"))


def _build_postings(wanted: np.ndarray | None, chunk: pa.RecordBatch) -> Columns:
    chunk = chunk.sort_by("doc_id")
    data, bounds = arrays.flatten_binary(pc.ascii_lower(chunk["text"]))
    trigrams = (
        np.ndarray(len(data), "<i4", np.pad(data, (0, 4)), strides=(1,)) & 0xFFFFFF
    )
    if wanted is None:
        positions = np.arange(len(data))
    else:
        is_wanted = np.zeros(1 << 24, bool)
        is_wanted[wanted] = True
        positions = np.flatnonzero(is_wanted.take(trigrams))
    row_indices = arrays.element_row_indices(
        np.diff(np.searchsorted(positions, bounds))
    )
    in_bounds = positions + 3 <= bounds[row_indices + 1]
    entries = np.sort(
        trigrams[positions[in_bounds]].astype(np.int64) << 32 | row_indices[in_bounds]
    )
    entries = entries[arrays.run_bounds(entries)[:-1]]
    doc_ids = chunk["doc_id"].to_numpy()[entries & 0xFFFFFFFF]
    list_bounds = arrays.run_bounds(entries >> 32, doc_ids >> _SEGMENT_BITS)
    return {
        "segment": doc_ids[list_bounds[:-1]] >> _SEGMENT_BITS,
        "trigram": entries[list_bounds[:-1]] >> 32,
        "doc_ids": arrays.to_list_array(doc_ids, list_bounds),
    }


def _combine_terms(
    needs_all: bool, terms: Iterable[TrigramQuery | int]
) -> TrigramQuery:
    distinct_terms = tuple(dict.fromkeys(terms))
    if not needs_all and MATCH_ALL in distinct_terms:
        return MATCH_ALL
    return TrigramQuery(
        needs_all, tuple(term for term in distinct_terms if term != MATCH_ALL)
    )


def _as_query(known: set[bytes] | TrigramQuery) -> TrigramQuery:
    if isinstance(known, TrigramQuery):
        return known

    def require_all_trigrams(text: bytes) -> TrigramQuery:
        starts = range(len(text) - 2)
        return _combine_terms(
            True, (int.from_bytes(text[i : i + 3], "little") for i in starts)
        )

    return _combine_terms(False, map(require_all_trigrams, sorted(known)))


def _analyse_sequence(nodes: Iterable[tuple], flags: int) -> set[bytes] | TrigramQuery:
    """Return the exact strings a subpattern can match if there are few, or else a query for it."""
    exact_strings, required = {b""}, []
    for opcode, argument in nodes:
        node_result = _analyse_node(opcode, argument, flags)
        if isinstance(node_result, TrigramQuery):
            required += [_as_query(exact_strings), node_result]
            exact_strings = {b""}
        elif len(exact_strings) * len(node_result) > _MAX_EXACT_STRINGS:
            required.append(_as_query(exact_strings))
            exact_strings = node_result
        else:
            exact_strings = {
                prefix + suffix for prefix in exact_strings for suffix in node_result
            }
    return (
        _combine_terms(True, [*required, _as_query(exact_strings)])
        if required
        else exact_strings
    )


def _analyse_node(
    opcode: int, argument: object, flags: int
) -> set[bytes] | TrigramQuery:
    if opcode == opcodes.LITERAL:
        # The index only folds ASCII case, but Unicode folds more: the Kelvin sign matches "k".
        if flags & re.IGNORECASE and flags & re.UNICODE:
            if argument > 127 or chr(argument).lower() in "iks":
                return MATCH_ALL
        return {chr(argument).encode(errors="surrogatepass").lower()}
    if opcode in (opcodes.AT, opcodes.ASSERT, opcodes.ASSERT_NOT):
        return {b""}
    if opcode == opcodes.SUBPATTERN:
        _, added_flags, removed_flags, nodes = argument
        return _analyse_sequence(nodes, (flags | added_flags) & ~removed_flags)
    if opcode == opcodes.IN:
        return _merge_alternatives(
            [_analyse_node(*member, flags) for member in argument]
        )
    if opcode == opcodes.BRANCH:
        return _merge_alternatives(
            [_analyse_sequence(nodes, flags) for nodes in argument[1]]
        )
    if opcode in _REPEAT_OPCODES:
        min_repeats, max_repeats, nodes = argument
        body_result = _analyse_sequence(nodes, flags)
        if max_repeats == 1:
            return (
                body_result
                if min_repeats
                else _merge_alternatives([body_result, {b""}])
            )
        return _as_query(body_result) if min_repeats else MATCH_ALL
    return MATCH_ALL


def _merge_alternatives(
    options: list[set[bytes] | TrigramQuery],
) -> set[bytes] | TrigramQuery:
    if any(isinstance(option, TrigramQuery) for option in options):
        return _combine_terms(False, map(_as_query, options))
    return set().union(*options)
