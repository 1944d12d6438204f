"""Test that each pipeline stage removes exactly the content it targets. The corpus is synthetic."""

from __future__ import annotations

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from tests.installation import collect_sorted_rows
from tests.llm.samples import documents, generate_text

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "score": pa.string(),
        "n_chars": pa.int64(),
    }
)


def write_corpus(
    output_dir: Path,
    rows: list[tuple],
    toxicity_labels: dict[int, int],
    benchmark_items: list[str],
) -> str:
    docs = [
        dict(
            zip(
                DOCUMENT_SCHEMA.names,
                (doc_id, text, "kept", text and len(text) or None),
            )
        )
        for doc_id, text in rows
    ]
    labels = {
        "doc_id": pa.array(toxicity_labels, pa.int64()),
        "toxic": pa.array(toxicity_labels.values(), pa.int32()),
    }
    benchmark = {
        "item_id": pa.array(range(len(benchmark_items)), pa.int64()),
        "text": pa.array(benchmark_items, pa.string()),
    }
    pq.write_table(
        pa.Table.from_pylist(docs, DOCUMENT_SCHEMA), output_dir / "documents.parquet"
    )
    pq.write_table(pa.table(labels), output_dir / "labels.parquet")
    pq.write_table(pa.table(benchmark), output_dir / "benchmark.parquet")
    return str(output_dir)


def test_each_stage_removes_only_targeted_content(spark, tmp_path):
    clean_rows = [(doc_id, generate_text(doc_id, 80)) for doc_id in range(60)]
    toxic_rows = [
        (doc_id, f"{generate_text(doc_id, 80)} idiot loser") for doc_id in range(60, 80)
    ]
    injected_rows = [
        (80, f"{generate_text(80, 80)} 1d10t l o s e r"),
        (81, clean_rows[0][1]),
        (82, f"{clean_rows[1][1]}\n{generate_text(82, 80)}"),
        (83, f"{clean_rows[2][1]} more"),
        (84, f"{generate_text(84, 40)} {generate_text(99, 20)}"),
    ]
    edge_case_rows = [(85, None), (86, ""), (None, generate_text(87, 9)), clean_rows[3]]
    labels = {doc_id: int(doc_id >= 60) for doc_id in range(80)}
    corpus_path = write_corpus(
        tmp_path,
        clean_rows + toxic_rows + injected_rows + edge_case_rows,
        labels,
        [generate_text(99, 20)],
    )

    docs_df = spark.read.parquet(f"{corpus_path}/documents.parquet")
    for (name, stage), removed_ids in zip(
        corpus_pipeline.PIPELINE_STAGES,
        [range(60, 81), [81], [83], [84], []],
        strict=True,
    ):
        stage(spark, docs_df, corpus_path).write.parquet(f"{corpus_path}/{name}")
        input_df, docs_df = docs_df, spark.read.parquet(f"{corpus_path}/{name}")
        assert collect_sorted_rows(docs_df, "doc_id") == [
            row
            for row in collect_sorted_rows(input_df, "doc_id")
            if row[0] not in removed_ids
        ]
        assert name == "packing" or docs_df.dtypes == input_df.dtypes
    assert collect_sorted_rows(input_df.where("doc_id = 82")) == [
        (82, generate_text(82, 80), "kept", len(generate_text(82, 80)))
    ]


def test_removes_duplicate_passages_from_partially_overlapping_documents(
    spark, tmp_path
):
    def generate_sentences(*seeds: int) -> str:
        return " ".join(f"{generate_text(seed, 20)}." for seed in seeds)

    shared_line = generate_text(99, 400)
    cases = [
        (1, generate_sentences(0, 1, 2, 3, 4, 5, 6), None),
        # Sharing the first sentence, the last sentence and a middle passage does not make this a near-duplicate.
        (2, generate_sentences(0, 7, 2, 3, 4, 8, 6), generate_sentences(0, 7, 8, 6)),
        (3, f"{shared_line}\n{generate_sentences(10, 11, 12, 13, 14)}", None),
        # This is no longer a near-duplicate once its first line is removed.
        (
            4,
            f"{shared_line}\n{generate_sentences(15, 11, 12, 13, 14)}",
            generate_sentences(15),
        ),
    ]
    docs_df = documents(spark, [case[:2] for case in cases])
    result_df = corpus_pipeline.remove_repeated_lines(spark, docs_df, str(tmp_path))
    assert collect_sorted_rows(result_df) == [
        (doc_id, deduped_text or text) for doc_id, text, deduped_text in cases
    ]


def test_empty_corpus_returns_no_sequences(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(tmp_path, [], {}, [])).collect() == []
    )
