"""Detect personal data (PII) with regexes and context-pattern bootstrapping, all in Spark SQL.

Validated emails, IP addresses, card numbers and phone numbers are the *seeds*. The words around
them are *patterns*, and all identifier-like tokens are *instances*. Patterns and instances form a
bipartite graph over which confidence is propagated: a pattern is scored from its instances, and an
instance from its trusted patterns. For example, "call me on <seed>" can reveal a phone number in a
format that no regex covers, and that number's other contexts can reveal more.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_max,
    array_position,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    exp,
    explode,
    forall,
    format_string,
    get,
    greatest,
    ifnull,
    inline,
    isnotnull,
    length,
    lit,
    log1p,
    log2,
    lower,
    regexp_extract_all,
    reverse,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    upper,
    when,
    xxhash64,
)

from kinelake.llm.frames import select_id_and_text, staged, clean_text
from kinelake.operators.skew import LookupTable

PII_KINDS = ("email", "ip", "card", "phone")
# Kind assigned to spans that are detected only from their context.
DISCOVERED_KIND = "identifier"

# Possessive quantifiers and lookbehinds don't change what matches; they keep Java's regex engine
# linear and prevent stack overflows on very long runs.
_SEED_REGEXES = {
    "email": (
        r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
    ),
    "ip": r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
# Alphanumeric runs joined by single separators. An instance must contain a digit, "@" or "_".
_TOKEN_REGEX = r"[\p{L}\p{N}]++(?:[._@/+-][\p{L}\p{N}]++)*+"
_INSTANCE_REGEX = (
    rf"(?<![\p{{L}}\p{{N}}._@/+-])(?=[\p{{L}}./+-]*+[0-9@_]){_TOKEN_REGEX}"
)
_MIN_INSTANCE_LENGTH = 6
_CONTEXT_LENGTH = 48
# Round confidences so that floating-point summation order doesn't affect the result.
_DIGITS = 9
_SPANS_TYPE = "array<struct<kind: string, start: long, end: long>>"


@dataclass(frozen=True)
class BootstrapConfig:
    """Thresholds for trusting a pattern and limits on confidence propagation.

    A pattern's confidence is the summed confidence of its known instances divided by its total
    instance count plus one. At least ``min_support`` of its instances must be known. A discovered
    instance is scored as the noisy-OR of its trusted patterns times ``decay``, which limits
    semantic drift from the seeds.
    """

    min_confidence: float = 0.7
    min_support: int = 5
    decay: float = 0.9
    max_iterations: int = 3


def find_personal_data(
    docs: DataFrame, bootstrap: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Return ``doc_id`` and PII ``spans`` (``kind``, ``start``, exclusive ``end``) for each row.

    Offsets are in code points. Seeds come first, sorted by ``PII_KINDS`` order and then by start,
    followed by discovered spans sorted by start. Seeds of different kinds can overlap; discovered
    spans never overlap another span. Null and empty texts have no spans. Duplicate rows are
    preserved, but add no support to a pattern because graph edges are deduplicated.

    Long texts are not truncated. Rows with a null id and extra columns are ignored. Empty input
    produces no rows.
    """
    keys = select_id_and_text(docs).select("doc_id", _text_hash())
    return _with_spans(keys, docs, bootstrap).select("doc_id", "spans")


def redact_personal_data(
    docs: DataFrame, bootstrap: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Return ``docs`` with each PII span replaced by a tag such as ``[EMAIL]``.

    Overlapping spans are merged into one tag. Texts without spans, including nulls, are unchanged.
    """
    docs_with_id = docs.filter(col("doc_id").isNotNull())
    keyed_df = docs_with_id.select("doc_id", _text_hash(), struct("*").alias("row"))
    redacted = when(size("spans") > 0, _redact(clean_text("row.text"), col("spans")))
    row = col("row").withField("text", redacted.otherwise(col("row.text")))
    return (
        _with_spans(keyed_df, docs, bootstrap).select(row.alias("row")).select("row.*")
    )


def _text_hash() -> Column:
    """Hash the text to distinguish rows that share a ``doc_id``."""
    return xxhash64(clean_text()).alias("version")


def _with_spans(
    keyed_df: DataFrame, docs: DataFrame, bootstrap: BootstrapConfig
) -> DataFrame:
    mentions = staged(_extract_mentions(docs), "mentions")
    seeds = mentions.filter(col("kind").isNotNull())
    candidates = mentions.filter(col("kind").isNull()).withColumn(
        "kind", lit(DISCOVERED_KIND)
    )
    discovered = _score_instances(mentions, bootstrap).join(
        candidates, spread_by="doc_id"
    )
    kind_order = lit([*PII_KINDS, DISCOVERED_KIND])
    ranked_span = struct(
        array_position(kind_order, col("kind")), "start", "end", "kind"
    )
    sorted_spans = sort_array(collect_set(ranked_span))
    spans = transform(
        sorted_spans, lambda span: struct(span.kind, span.start, span.end)
    )
    grouped = seeds.unionByName(discovered.select(*seeds.columns)).groupBy(
        "doc_id", "version"
    )
    joined = keyed_df.join(
        grouped.agg(spans.cast(_SPANS_TYPE).alias("spans")),
        ["doc_id", "version"],
        "left",
    )
    return joined.withColumn("spans", coalesce("spans", array().cast(_SPANS_TYPE)))


def _score_instances(mentions: DataFrame, bootstrap: BootstrapConfig) -> LookupTable:
    """Return ``instance`` and ``confidence`` for the seeds and all instances found from them."""
    edges = mentions.select("instance", explode("patterns").alias("pattern")).distinct()
    edges = staged(edges, "contexts")
    seeds = mentions.filter(col("kind").isNotNull())
    seeds = seeds.select("instance", lit(1.0).alias("confidence"))

    def build_confidence_lookup(scored: DataFrame) -> LookupTable:
        max_confidence = F.max("confidence").alias("confidence")
        return LookupTable(scored.groupBy("instance").agg(max_confidence), ["instance"])

    instances = build_confidence_lookup(seeds)
    for _ in range(bootstrap.max_iterations):
        patterns = _trusted_patterns(
            instances.join(edges, "left", spread_by="pattern"), bootstrap
        )
        prob_all_wrong = exp(F.sum(log1p(-col("confidence"))))
        matched = patterns.join(edges, spread_by="instance").groupBy("instance")
        matched = matched.agg(
            F.round(bootstrap.decay * (1 - prob_all_wrong), _DIGITS).alias("confidence")
        )
        prev_count = instances.count
        instances = build_confidence_lookup(seeds.unionByName(matched))
        if instances.count == prev_count:
            break
    return instances


def _trusted_patterns(edges: DataFrame, bootstrap: BootstrapConfig) -> LookupTable:
    patterns = edges.groupBy("pattern").agg(
        count("confidence").alias("support"),
        F.round(F.sum("confidence") / (count("*") + 1), _DIGITS).alias("confidence"),
    )
    has_min_support = col("support") >= bootstrap.min_support
    trusted = patterns.filter(
        has_min_support & (col("confidence") >= bootstrap.min_confidence)
    )
    return LookupTable(trusted.drop("support"), ["pattern"])


def _extract_mentions(docs: DataFrame) -> DataFrame:
    """Return one row per seed or candidate instance in the texts. Only seeds have a ``kind``."""
    text = col("text")
    validators = {
        "email": isnotnull,
        "ip": _is_ip_address,
        "card": _is_card_number,
        "phone": _is_phone_number,
    }
    matches = concat(
        *(
            _extract_matches(text, _SEED_REGEXES[kind], kind, validators[kind])
            for kind in PII_KINDS
        ),
        _extract_matches(
            text,
            _INSTANCE_REGEX,
            None,
            lambda value: length(value) >= _MIN_INSTANCE_LENGTH,
        ),
    )
    texts = select_id_and_text(docs).filter(text.rlike("[0-9@_]"))
    return texts.select("doc_id", _text_hash(), inline(_drop_seed_overlaps(matches)))


def _extract_matches(
    text: Column, pattern: str, kind: str | None, is_valid: Callable[[Column], Column]
) -> Column:
    """Return the valid matches of a regex with their offsets and context patterns.

    Spark only returns the matches and the gaps between them, so offsets are computed as prefix
    sums of their lengths.
    """

    def build_mentions(values: Column, gaps: Column) -> Column:
        lengths = transform(values, lambda value, i: length(gaps[i]) + length(value))
        mentions = transform(
            _prefix_scan(lengths, lambda a, b: a + b),
            lambda end, i: when(
                is_valid(values[i]),
                struct(
                    (end - length(values[i])).alias("start"),
                    end.alias("end"),
                    lit(kind).cast("string").alias("kind"),
                    xxhash64(values[i]).alias("instance"),
                    _context_patterns(gaps[i], gaps[i + 1]).alias("patterns"),
                ),
            ),
        )
        return F.filter(mentions, isnotnull)

    def locate_matches(values: Column) -> Column:
        gaps = when(size(values) > 0, split(text, pattern))
        return _let(gaps, lambda gaps: build_mentions(values, gaps))

    return _let(regexp_extract_all(text, lit(pattern), 0), locate_matches)


def _context_patterns(before: Column, after: Column) -> Column:
    """Hash a mention's contexts: one word before, two before, one on each side, and two after."""

    def extract_words(text: Column) -> Column:
        return regexp_extract_all(lower(text), lit(r"\p{L}+"), 0)

    def hash_contexts(left: Column, right: Column) -> Column:
        placeholder, space = lit(" _ "), lit(" ")
        contexts = array(
            concat(get(left, 0), placeholder),
            concat(get(left, 1), space, get(left, 0), placeholder),
            concat(get(left, 0), placeholder, get(right, 0)),
            concat(placeholder, get(right, 0), space, get(right, 1)),
        )
        return transform(
            F.filter(contexts, isnotnull), lambda context: xxhash64(context)
        )

    left = reverse(extract_words(F.right(before, lit(_CONTEXT_LENGTH))))
    right = extract_words(F.left(after, lit(_CONTEXT_LENGTH)))
    return _let(array(left, right), lambda sides: hash_contexts(sides[0], sides[1]))


def _drop_seed_overlaps(mentions: Column) -> Column:
    """Drop candidate instances that overlap a seed. Candidates never overlap each other."""

    def filter_mentions(sorted_spans: Column, max_ends: Column) -> Column:
        def should_keep(mention: Column, i: Column) -> Column:
            overlaps = (get(max_ends, i - 1) > mention.start) | (
                get(sorted_spans, i + 1).start < mention.end
            )
            return mention.kind.isNotNull() | ~ifnull(overlaps, lit(False))

        return F.filter(sorted_spans, should_keep)

    return _with_sorted_spans(mentions, filter_mentions)


def _redact(text: Column, spans: Column) -> Column:
    def replace_spans(
        characters: Column, sorted_spans: Column, max_ends: Column
    ) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return array_join(F.slice(characters, start + 1, end - start), "")

        def render_gap_and_tag(span: Column, i: Column) -> Column:
            prev_end = ifnull(get(max_ends, i - 1), lit(0))
            tag = format_string("[%s]", upper(span.kind))
            return when(
                span.start >= prev_end, concat(slice_text(prev_end, span.start), tag)
            )

        suffix = slice_text(array_max(max_ends), size(characters))
        return concat(
            array_join(transform(sorted_spans, render_gap_and_tag), ""), suffix
        )

    sortable = transform(spans, lambda span: struct(span.start, span.end, span.kind))
    sortable = sortable.cast("array<struct<start: int, end: int, kind: string>>")
    # Use a character array for random access; substring scans from the start of the text each time.
    return _let(
        regexp_extract_all(text, lit("(?s)."), 0),
        lambda characters: _with_sorted_spans(
            sortable,
            lambda sorted_spans, max_ends: replace_spans(
                characters, sorted_spans, max_ends
            ),
        ),
    )


def _with_sorted_spans(
    spans: Column, func: Callable[[Column, Column], Column]
) -> Column:
    """Call ``func`` with the sorted spans and the running maximum of their end offsets."""

    def apply_with_max_ends(sorted_spans: Column) -> Column:
        return _let(
            _prefix_scan(sorted_spans["end"], greatest),
            lambda max_ends: func(sorted_spans, max_ends),
        )

    return _let(sort_array(spans), apply_with_max_ends)


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array of non-negative numbers in O(log n) passes."""

    def scan_level(acc: Column, level: Column) -> Column:
        stride = F.pow(2, level).cast("int")
        return transform(
            acc, lambda x, i: combine(x, ifnull(get(acc, i - stride), lit(0)))
        )

    def scan(values: Column) -> Column:
        levels = sequence(lit(0), log2(size(values) + 1).cast("int"))
        return aggregate(levels, values, scan_level)

    return _let(values, scan)


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` only once, even if ``func`` references it repeatedly inside lambdas."""
    return transform(array(value), func)[0]


def _extract_digits(value: Column) -> Column:
    return regexp_extract_all(value, lit("[0-9]"), 0).cast("array<int>")


def _is_ip_address(value: Column) -> Column:
    return forall(split(value, r"\."), lambda octet: octet.cast("double") <= 255)


def _is_phone_number(value: Column) -> Column:
    return size(_extract_digits(value)).between(8, 15)


def _is_card_number(value: Column) -> Column:
    """Check that the value has 16 to 19 digits and a valid Luhn checksum."""
    weighted = transform(
        reverse(_extract_digits(value)), lambda digit, i: digit * (1 + i % 2)
    )
    checksum = aggregate(
        weighted, lit(0), lambda acc, n: acc + when(n > 9, n - 9).otherwise(n)
    )
    return size(_extract_digits(value)).between(16, 19) & (checksum % 10 == 0)
