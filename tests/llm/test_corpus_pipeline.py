"""Tests for the corpus pipeline. The credential in this file is fake."""

import numpy as np
import pytest

import corpus_pipeline
from tests.llm import brute_force
from tests.llm.support import (
    documents,
    make_edge_case_rows,
    make_random_text,
    write_documents,
)

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
STAGES = dict(corpus_pipeline.STAGES)


def test_each_stage_processes_previous_stage_output(spark, tmp_path, codec):
    clean_rows = [(n, make_random_text(n, 100, 20), "site") for n in range(8)]
    rows = [
        *((n, f"Home | Contact\n{text}", source) for n, text, source in clean_rows),
        (10, "too short", "other"),
        (11, clean_rows[0][1], "other"),
        (
            12,
            f"{make_random_text(12, 60)}\n{clean_rows[1][1].splitlines()[0]}!",
            "other",
        ),
        (13, make_random_text(2, 100, 7), "other"),
        (14, f"{make_random_text(14, 60)} password: hunter22hunter", None),
    ]
    data_dir = write_documents(tmp_path, rows)
    chunks = corpus_pipeline.run(spark, data_dir, f"{tmp_path}/out").collect()

    def read_retained_ids(stage):
        (stage_dir,) = (tmp_path / "out").glob(f"{stage}-*")
        df = spark.read.parquet(str(stage_dir))
        assert df.columns == COLUMNS
        return sorted(row.doc_id for row in df.collect() if row.doc_id >= 10)

    retained_ids = [read_retained_ids(stage) for stage in list(STAGES)[:4]]
    assert retained_ids == [[11, 12, 13, 14], [12, 13, 14], [12, 14], [12, 14]]
    tokens = {
        chunk.doc_id: np.frombuffer(chunk.token_ids, "<u4").tolist() for chunk in chunks
    }
    assert {
        doc_id: codec.decode(ids[:-1]).decode() for doc_id, ids in tokens.items()
    } == {
        **{n: text for n, text, _ in clean_rows},
        12: make_random_text(12, 60),
        14: f"{make_random_text(14, 60)} password: [REDACTED]",
    }


@pytest.mark.parametrize(
    ("stage", "n_kept"),
    [
        ("quality_rules", 11),
        ("line_dedup", 16),
        ("jaccard_join", 12),
        ("secret_scans", 18),
    ],
)
def test_stage_returns_valid_documents_for_edge_case_rows(spark, stage, n_kept):
    result = STAGES[stage](spark, documents(spark, make_edge_case_rows()), "unused")
    rows = result.collect()
    assert result.columns == COLUMNS and len(rows) == n_kept
    assert all(row.n_chars == len(row.text) for row in rows)
    assert max(len(brute_force.words(row.text)) for row in rows) == 60_000


def test_packing_stage_includes_every_edge_case_row(spark):
    chunks = STAGES["best_fit_packing"](
        spark, documents(spark, make_edge_case_rows()), "unused"
    )
    assert chunks.filter("piece = 0").count() == len(make_edge_case_rows())


def test_interrupted_run_resumes_after_last_completed_stage(
    spark, tmp_path, monkeypatch
):
    calls = []

    def make_drop_stage(doc_id):
        def stage(spark, docs, sf_dir):
            calls.append(doc_id)
            is_interrupted = calls == [0, 1]
            return docs.filter(
                f"doc_id != {doc_id} AND assert_true({not is_interrupted}) IS NULL"
            )

        return f"without_{doc_id}", stage

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [make_drop_stage(0), make_drop_stage(1), make_drop_stage(2)],
    )
    data_dir = write_documents(
        tmp_path, [(n, make_random_text(n, 5)) for n in range(4)]
    )
    with pytest.raises(Exception, match="is not true"):
        corpus_pipeline.run(spark, data_dir, f"{tmp_path}/out")
    resumed = corpus_pipeline.run(spark, data_dir, f"{tmp_path}/out")
    assert [row.doc_id for row in resumed.collect()] == [3] and calls == [0, 1, 1, 2]


def test_empty_input_produces_empty_output(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_documents(tmp_path, [])).isEmpty()
