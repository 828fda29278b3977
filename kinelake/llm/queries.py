"""Queries that run each corpus operator on a full table and return a compact result."""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat_ws,
    count,
    crc32,
    length,
    lit,
    sha2,
    size,
    sort_array,
    substring_index,
    transform,
)

from kinelake.llm import packing, personal_data, quality, secret_scan, toxicity, warc
from kinelake.llm.decontamination import find_contamination
from kinelake.llm.frames import select_id_and_text, staged
from kinelake.llm.near_duplicates import cluster_near_duplicates
from kinelake.llm.neighbours import LSHForest
from kinelake.llm.substrings import remove_duplicate_substrings
from kinelake.runtime import new_temp_path
from kinelake.sources.tables import get_table_path

TOKENIZER_NAME = "word_bpe_49k.json"
QUALITY_THRESHOLD = 0.3
N_NEIGHBOURS = 5
QUERY_SAMPLE_INTERVAL = 50


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of ``documents``, ``labels``, ``benchmark``, ``pages`` or ``embeddings``."""
    return spark.read.parquet(get_table_path(data_dir, name))


def tokenizer_file(directory: str | None = None) -> str:
    """Return the packing tokenizer's path in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], TOKENIZER_NAME)


def toxicity_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the toxicity training labels. One third of the documents is held out."""
    return _read_labels(spark, data_dir, "toxic").filter(~_is_toxicity_holdout())


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip all pages through WARC and return their payload size, digest and record type."""
    archive_dir = new_temp_path(spark, "archives")
    warc.write_archives(read_corpus_table(spark, data_dir, "pages"), archive_dir)
    return warc.index_records(warc.read_archives(spark, archive_dir)).select(
        "page_id",
        "payload_bytes",
        substring_index("payload_digest", ":", -1).alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster, identified by its smallest ``doc_id``."""
    clusters = cluster_near_duplicates(read_corpus_table(spark, data_dir, "documents"))
    return clusters.select("doc_id", "class_id")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the seed spans."""
    findings = personal_data.find_personal_data(
        read_corpus_table(spark, data_dir, "documents")
    )
    return _span_summary(findings, personal_data.PII_KINDS)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained with one fifth of the labels held out."""
    held_out = _fold_id(5) == 0
    docs = read_corpus_table(spark, data_dir, "documents")
    statistics = staged(quality.text_statistics(docs), "statistics")
    model = quality.fit_quality_model(
        statistics, _read_labels(spark, data_dir, "quality").filter(~held_out)
    )
    return model.score(statistics).select(
        _prediction_columns(held_out, QUALITY_THRESHOLD)
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the training sequences and a checksum of its ids."""
    pieces = packing.tokenize(
        read_corpus_table(spark, data_dir, "documents"), tokenizer_file()
    )
    checksum = crc32("ids").alias("ids_crc32")
    return packing.pack(
        pieces.select("doc_id", "start", "length", checksum, "doc_tokens")
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts and a digest of the base rule matches."""
    findings = secret_scan.find_secrets(read_corpus_table(spark, data_dir, "documents"))
    return _span_summary(findings, [rule.kind for rule in secret_scan.BASE_RULES])


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how much of each document duplicates earlier ones, and a digest of the remainder."""
    return remove_duplicate_substrings(
        read_corpus_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and the ``start:end`` spans of its toxic sentences."""
    docs = read_corpus_table(spark, data_dir, "documents")
    scores = toxicity.fit_toxicity_model(docs, toxicity_labels(spark, data_dir)).score(
        docs
    )
    sentence_spans = transform(
        "sentences", lambda span: concat_ws(":", span.start, span.end)
    )
    return scores.select(
        *_prediction_columns(_is_toxicity_holdout(), toxicity.TOXICITY_THRESHOLD),
        array_join(sentence_spans, ",").alias("sentences"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, matched items and minimum edit distance."""
    docs = read_corpus_table(spark, data_dir, "documents")
    matches = find_contamination(docs, read_corpus_table(spark, data_dir, "benchmark"))
    item_ids = sort_array(collect_list("item_id")).cast("array<string>")
    matches_per_doc = matches.groupBy("doc_id").agg(
        count("*").alias("n_items"),
        F.min("edits").alias("min_edits"),
        concat_ws(",", item_ids).alias("items"),
    )
    joined = (
        select_id_and_text(docs)
        .select("doc_id")
        .join(matches_per_doc, "doc_id", "left")
    )
    return joined.fillna({"n_items": 0, "items": ""}).select(
        "doc_id",
        (col("n_items") > 0).alias("contaminated"),
        "n_items",
        "min_edits",
        "items",
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nearest neighbours of every 50th vector, with recall against brute force."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    queries = vectors.filter(col("vec_id") % QUERY_SAMPLE_INTERVAL == 0)
    forest = LSHForest.build(vectors)
    n_candidates, recall = forest.tune(queries, N_NEIGHBOURS)
    neighbours = forest.search(queries, N_NEIGHBOURS, n_candidates)
    return neighbours.withColumn("measured_recall", lit(recall))


def _read_labels(spark: SparkSession, data_dir: str, column: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "labels").select(
        "doc_id", col(column).alias("label")
    )


def _fold_id(n_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % n_folds


def _is_toxicity_holdout() -> Column:
    return _fold_id(3) == 1


def _prediction_columns(held_out: Column, threshold: float) -> list[Column | str]:
    predicted = (col("score") >= threshold).cast("int")
    return ["doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")]


def _span_summary(findings: DataFrame, base_kinds: Sequence[str]) -> DataFrame:
    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(parts, ",")

    return findings.select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )
