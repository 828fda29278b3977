"""Test corpus builders. All words, people, addresses and credentials are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from kinelake.runtime import create_local_df

# Column names the operators use internally. Added to every test table to catch name collisions.
COLLIDING_COLUMN_NAMES = (
    "_salt block bucket cell class_id content count digest kind label names row score shard size "
    "spans start statistics vector version"
).split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t ",
    "x",
    "naïve 😀 ΟΔΟΣ İ 東京。\x00 é",
    "so so so so so so so",
]

_SYLLABLES = "ka ke ki lo lu ma me mi no nu pa pe ri ro sa se ti tu vé zö".split()


def generate_words(count: int, seed: object) -> list[str]:
    rng = random.Random(str(seed))
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(count)]


def generate_prose(n_words: int, seed: object) -> str:
    """Generate sentences of 5 to 15 words, with occasional line breaks."""
    rng = random.Random(str(seed))
    words = generate_words(n_words, seed)
    parts = []
    while words:
        sentence_length = rng.randint(5, 15)
        parts += [
            " ".join(words[-sentence_length:]).capitalize(),
            rng.choice([". ", ". ", ".\n"]),
        ]
        del words[-sentence_length:]
    return "".join(parts).strip()


def with_edge_case_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Append a duplicate of the first row, the edge-case texts with new IDs, and a null-ID row."""
    rows = list(rows)
    return [
        *rows,
        *rows[:1],
        *enumerate(EDGE_CASE_TEXTS, start=900_000),
        (None, "No id here."),
    ]


def normalize_rows(rows: Iterable[tuple]) -> list[tuple[int, str]]:
    """Drop rows with a null ID and replace null text with an empty string, as the operators do."""
    return [(doc_id, text or "") for doc_id, text in rows if doc_id is not None]


def table(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    df = create_local_df(spark, rows, StructType.fromDDL(schema))
    return df.withColumns(
        {name: lit(name) for name in COLLIDING_COLUMN_NAMES if name not in df.columns}
    )


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return table(spark, rows, "doc_id long, text string")


def labels(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return table(spark, rows, "doc_id long, label int")


def read_sample_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    arrow_table = pq.read_table(Path(data_dir, f"{table_name}.parquet"))
    return list(zip(*(arrow_table[column].to_pylist() for column in columns)))
