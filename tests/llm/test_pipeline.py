"""Test that each pipeline stage feeds the next. The texts and the toxic term are synthetic."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from kinelake.llm.frames import staged
from kinelake.llm.packing import tokenize
from kinelake.llm.queries import read_corpus_table, tokenizer_file
from kinelake.sources.tables import get_table_path
from tests.builders import to_sorted_tuples
from tests.llm.corpus import documents, generate_prose, table


def write_corpus_dir(spark, data_dir, rows, toxic_ids, benchmark_items):
    label_rows = [(doc_id, int(doc_id in toxic_ids)) for doc_id, _ in rows[:200]]
    tables = {
        "documents": documents(spark, rows).withColumn(
            "n_chars", length("text").cast("long")
        ),
        "labels": table(spark, label_rows, "doc_id long, toxic int"),
        "benchmark": table(
            spark, enumerate(benchmark_items), "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(get_table_path(str(data_dir), name))
    return str(data_dir)


def test_each_stage_drops_or_modifies_only_expected_documents(spark, tmp_path):
    benchmark_item = generate_prose(25, "item")
    toxic_ids = set(range(0, 220, 5))
    texts = {
        i: generate_prose(80, i) + " You grobnak." * (i in toxic_ids)
        for i in range(220)
    }
    texts |= {
        301: texts[1],
        302: f"{texts[2]} Nu.",
        303: f"{generate_prose(50, 303)} {benchmark_item}",
    }
    texts |= {304: "Write to someone@example.com soon.", 305: None, 306: ""}
    rows = [*texts.items(), (3, texts[3]), (None, "No id.")]
    data_dir = write_corpus_dir(spark, tmp_path, rows, toxic_ids, [benchmark_item])

    docs_df = original_df = read_corpus_table(spark, data_dir, "documents")
    *cleaning_stages, (_, pack_stage) = corpus_pipeline.STAGES
    for (name, stage), dropped_ids in zip(
        cleaning_stages, [toxic_ids, {301, 302, 306}, {303}, ()], strict=True
    ):
        docs_df = staged(stage(spark, docs_df, data_dir), name)
        texts = {
            doc_id: text for doc_id, text in texts.items() if doc_id not in dropped_ids
        }
        assert docs_df.dtypes == original_df.dtypes
        assert {
            doc_id for (doc_id,) in to_sorted_tuples(docs_df, "doc_id")
        } == texts.keys()

    texts[304] = "Write to [EMAIL] soon."
    expected = [(doc_id, text, text and len(text)) for doc_id, text in texts.items()]
    assert to_sorted_tuples(docs_df, "doc_id", "text", "n_chars") == expected
    chunks_df = tokenize(documents(spark, texts.items()), tokenizer_file())
    assert to_sorted_tuples(
        pack_stage(spark, docs_df, data_dir), *chunks_df.columns
    ) == to_sorted_tuples(chunks_df)


@pytest.mark.parametrize(
    ("rows", "packed"), [([], []), ([(1, None)], [(1, 1, 0)])], ids=str
)
def test_pipeline_handles_empty_corpus_and_null_text(spark, tmp_path, rows, packed):
    result_df = corpus_pipeline.run(
        spark, write_corpus_dir(spark, tmp_path, rows, (), [])
    )
    assert to_sorted_tuples(result_df, "doc_id", "length", "offset") == packed
