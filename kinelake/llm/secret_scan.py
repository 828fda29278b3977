"""Find credentials in documents, using a trigram index to prefilter candidates for each rule."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial

import pyarrow as pa
from pyspark.sql import DataFrame

from kinelake.llm.frames import Columns, select_id_and_text, map_chunks
from kinelake.llm.trigrams import MATCH_ALL, build_index, regex_to_query, search_index
from kinelake.operators.skew import LookupTable

_FINDINGS_SCHEMA = (
    "doc_id long, spans array<struct<kind: string, start: long, end: long>>"
)


@dataclass(frozen=True)
class SecretRule:
    """Regex rule for one kind of secret.

    A match is dropped if its capture ``group`` is shorter than ``min_length`` characters.
    """

    kind: str
    pattern: str
    min_length: int = 1
    group: int = 0

    @cached_property
    def regex(self) -> re.Pattern[str]:
        return re.compile(self.pattern, re.ASCII)

    def spans(self, text: str) -> Iterator[tuple[str, int, int]]:
        for match in self.regex.finditer(text):
            if match.end(self.group) - match.start(self.group) >= self.min_length:
                yield self.kind, *match.span()


# Credential assignments, AWS access key ids and long hex strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        min_length=6,
        group=2,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)
# Standard formats: PEM private keys, JSON Web Tokens, bearer tokens and passwords in URLs.
FORMAT_RULES = (
    SecretRule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
    SecretRule("web_token", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{16,}"),
    SecretRule("bearer", r"\bBearer [\w.~+/-]{20,}=*"),
    SecretRule("url_password", r"://[^\s/:@]+:[^\s/:@]+@"),
)
RULES = BASE_RULES + FORMAT_RULES


def find_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = RULES, index: DataFrame | None = None
) -> DataFrame:
    """Return ``doc_id`` and secret ``spans`` (``kind``, ``start``, exclusive ``end``) for each row.

    Offsets are in code points. Each rule's matches are leftmost and non-overlapping; spans are
    sorted by start and then by rule order. Null and empty texts have no spans, and duplicate rows
    are preserved. Rules with no required trigrams scan every text. ``index`` can be a saved
    ``build_index`` result for the same documents; if omitted, an index is built for just the
    trigrams that the rules use.

    Long texts are not truncated. Rows with a null id and extra columns are ignored. Empty input
    produces no rows.
    """
    queries = {rule.kind: regex_to_query(rule.regex) for rule in rules}
    if len(queries) < len(rules):
        raise ValueError("Each rule needs a kind of its own.")
    indexed_queries = {
        kind: query for kind, query in queries.items() if query != MATCH_ALL
    }
    if index is None:
        index = build_index(
            docs, set().union(*(query.trigrams() for query in indexed_queries.values()))
        )
    candidates = LookupTable(search_index(index, indexed_queries), ["doc_id"])
    joined = candidates.join(select_id_and_text(docs), "left", spread_by="text")
    return map_chunks(
        joined,
        partial(_scan_chunk, rules, set(queries) - set(indexed_queries)),
        _FINDINGS_SCHEMA,
    )


def _scan_chunk(
    rules: Sequence[SecretRule], unindexed: set[str], chunk: pa.RecordBatch
) -> Columns:
    spans_per_doc = []
    for text, candidate_kinds in zip(
        chunk["text"].to_pylist(), chunk["names"].to_pylist(), strict=True
    ):
        kinds = unindexed.union(candidate_kinds or ())
        spans = (
            span for rule in rules if rule.kind in kinds for span in rule.spans(text)
        )
        spans_per_doc.append(sorted(spans, key=lambda span: span[1]))
    return {"doc_id": chunk["doc_id"], "spans": spans_per_doc}
