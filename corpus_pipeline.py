"""Pipeline that turns raw documents into packed training sequences.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory containing the
``documents``, ``labels`` and ``benchmark`` tables. All but the last preserve their input columns.

Every stage drops rows with a null ``doc_id``, treats null text as empty, and returns no rows for
empty input. Empty texts are neither toxic nor contaminated, but they count as duplicates of each
other, as do repeated rows, so only one of each is kept. Extra columns are passed through
regardless of name. Texts are always evaluated in full, without truncation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, length

from kinelake.llm import packing, toxicity
from kinelake.llm.decontamination import drop_contaminated
from kinelake.llm.frames import staged, exclude_doc_ids
from kinelake.llm.near_duplicates import drop_near_duplicates
from kinelake.llm.personal_data import redact_personal_data
from kinelake.llm.queries import read_corpus_table, tokenizer_file, toxicity_labels


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled documents and drop the documents it flags.

    The threshold is inclusive, and rows that share an id are dropped together. Null and empty
    texts score 0. If either class has no training examples, all documents are kept.
    """
    scores = toxicity.fit_toxicity_model(docs, toxicity_labels(spark, sf_dir)).score(
        docs
    )
    return exclude_doc_ids(
        docs, scores.filter(col("score") >= toxicity.TOXICITY_THRESHOLD)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of exact and near duplicates.

    Null, empty and blank texts form a single cluster. Repeated rows are deduplicated.
    """
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that contain a benchmark item.

    Rows that share an id are dropped together. Null and empty texts never match. If the benchmark
    is empty, all documents are kept.
    """
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data with placeholder tags and update ``n_chars`` to the new text length.

    Duplicate rows are each redacted. Null and empty texts are left unchanged.
    """
    redacted = redact_personal_data(docs)
    if "n_chars" not in docs.columns:
        return redacted
    return redacted.withColumn("n_chars", coalesce(length("text"), "n_chars"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack, returning one row per chunk with its token ids and sequence position.

    A null or empty text yields only the end-of-text token, and a text longer than a sequence is
    split into chunks. Other document columns are dropped.
    """
    chunks = packing.tokenize(docs, tokenizer_file())
    return packing.pack(chunks.withColumn("ids_crc32", crc32("ids")))


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("personal_data", redact),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each result to Parquet and reading it back."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name)
    return docs
