"""Test the corpus pipeline end to end. The toxic word and email address are fictitious."""

from collections import Counter
from itertools import cycle

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.support import DOCUMENTS_SCHEMA, make_edge_case_texts, generate_text


def write_corpus(frame, data_dir, texts, labels):
    rows = [
        (*row, None, source, None)
        for row, source in zip(texts, cycle([None, "a", "b"]))
    ]
    extra_columns = {
        name: F.lit("extra") for name in ("score", "spans", "rate", "copy", "id")
    }
    docs = frame(rows, DOCUMENTS_SCHEMA).withColumns(extra_columns)
    docs.write.parquet(str(data_dir / "documents.parquet"))
    frame(labels, "doc_id long, toxic int").write.parquet(
        str(data_dir / "labels.parquet")
    )
    return docs


def test_applies_all_stages_and_resumes_on_rerun(spark, frame, tmp_path, monkeypatch):
    toxic = [(i, f"{generate_text(i)} gronk") for i in range(100, 140)]
    clean = [(i, generate_text(i)) for i in range(200, 300)]
    pii_doc = (300, f"{generate_text(300)} write to jo@example.com")
    labels = (
        [(i, 1) for i, _ in toxic[:25]]
        + [(i, 0) for i, _ in clean[:60]]
        + [(None, None)]
    )
    docs = write_corpus(
        frame, tmp_path, [*make_edge_case_texts(), *toxic, *clean, pii_doc], labels
    )
    pieces = corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out")).collect()

    stage_dfs = [
        spark.read.parquet(f"{tmp_path}/out/{name}")
        for name, _ in corpus_pipeline.STAGES
    ]
    assert all(df.dtypes == docs.dtypes for df in stage_dfs[:-1])
    non_toxic, deduplicated, redacted, mixed = (df.collect() for df in stage_dfs[:-1])
    assert Counter(row[:2] for row in non_toxic) == Counter(
        [*make_edge_case_texts(), *clean, pii_doc]
    )
    expected_ids = [None, 1, 4, 5, 6, 8, 9, 10, *range(200, 301)]
    assert Counter(row.doc_id for row in deduplicated) == Counter(expected_ids)
    assert {row[:2] for row in redacted} ^ {row[:2] for row in deduplicated} == {
        pii_doc,
        (300, f"{generate_text(300)} write to [EMAIL]"),
    }
    assert all(row.n_chars == (row.text and len(row.text)) for row in redacted)
    assert set(mixed) < set(redacted) and len(mixed) > len(set(mixed))
    first_pieces = Counter(piece.doc_id for piece in pieces if piece.start == 0)
    assert first_pieces == Counter(row.doc_id for row in mixed)

    non_callable_stages = [(name, None) for name, _ in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", non_callable_stages)
    assert corpus_pipeline.run(
        spark, str(tmp_path), str(tmp_path / "out")
    ).count() == len(pieces)


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES])
def test_stage_handles_empty_corpus(spark, frame, tmp_path, stage):
    write_corpus(frame, tmp_path, [], [])
    docs = spark.read.parquet(str(tmp_path / "documents.parquet"))
    stage(spark, docs, str(tmp_path)).write.parquet(str(tmp_path / "out"))
    assert spark.read.parquet(str(tmp_path / "out")).isEmpty()
