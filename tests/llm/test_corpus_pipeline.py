"""Test that each pipeline stage drops only the expected rows, in isolation and end to end."""

import pytest

from corpus_pipeline import STAGES, run
from hourmill.llm import frames
from tests.llm.support import documents, reference_token_ids, random_text
from tests.support import make_df, collect_rows, collect_values

LABELLED_DDL = "text string, lang string"
BENCHMARK_ITEM = random_text("item", 30)
ROWS = [
    (1, random_text(1, 80), "aa"),
    (2, random_text(1, 80), "aa"),
    (3, random_text(3, 80), None),
    (4, random_text(3, 80) + " more", "aa"),
    (5, f"{random_text(5, 80)} {BENCHMARK_ITEM}", "aa"),
    (6, None, "bb"),
    (7, "", "bb"),
    (8, "12 34", "bb"),
    (9, random_text(9, 50_000, "rstuvw"), "bb"),
    *[(10, random_text(10, 40, "rstuvw"), "bb")] * 2,
    (None, random_text(11, 40), "aa"),
]
KEPT_BY_STAGE = {
    "language_id": [None, 1, 2, 3, 4, 5, 9, 10, 10],
    "exact_dedup": [2, 3, 4, 5, 7, 8, 9, 10],
    "near_dedup": [1, 3, 5, 6, 7, 8, 9, 10],
    "decontamination": [1, 2, 3, 4, 6, 7, 8, 9, 10, 10],
}


@pytest.fixture(scope="module")
def snapshot(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("corpus")
    documents(spark, ROWS, LABELLED_DDL).write.parquet(f"{folder}/documents.parquet")
    benchmark = make_df(spark, [(0, BENCHMARK_ITEM)], "item_id long, text string")
    benchmark.write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


@pytest.mark.parametrize("name", KEPT_BY_STAGE)
def test_stage_returns_expected_rows_unchanged(spark, snapshot, name):
    docs = spark.read.parquet(f"{snapshot}/documents.parquet")
    result = dict(STAGES)[name](spark, docs, snapshot)
    assert result.dtypes == docs.dtypes
    assert collect_values(result, "doc_id") == KEPT_BY_STAGE[name]
    assert set(collect_rows(result)) <= set(collect_rows(docs))


@pytest.mark.parametrize("name", dict(STAGES))
def test_stage_handles_empty_input(spark, snapshot, name):
    assert (
        collect_rows(
            dict(STAGES)[name](spark, documents(spark, [], LABELLED_DDL), snapshot)
        )
        == []
    )


@pytest.mark.parametrize("broadcast_keys", [0, 100])
def test_duplicate_id_keeps_one_row_per_distinct_text(
    spark, monkeypatch, broadcast_keys
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_KEYS", broadcast_keys)
    expected = [(1, "a", "aa"), (1, "b", "bb"), (2, None, "aa"), (3, "c", None)]
    dropped = [
        (1, "a", "bb"),
        (2, None, "aa"),
        (4, "d", "aa"),
        (4, "e", "aa"),
        (None, "f", "aa"),
    ]
    docs = documents(spark, dropped + expected, LABELLED_DDL)
    deduped = frames.apply_dedup_decisions(
        docs, docs.selectExpr("doc_id", "(doc_id < 4) IS TRUE AS kept")
    )
    assert deduped.dtypes == docs.dtypes
    assert collect_rows(deduped, "doc_id", "text", "lang") == expected


def test_dropping_few_documents_does_not_shuffle_text(spark, capsys):
    docs = spark.range(100).selectExpr("id AS doc_id", "string(id) AS text")
    deduped = frames.apply_dedup_decisions(
        docs, docs.selectExpr("doc_id", "doc_id >= 10 AS kept")
    )
    deduped.explain()
    assert "hashpartitioning" not in capsys.readouterr().out
    assert collect_values(deduped, "doc_id") == list(range(10, 100))


def test_pipeline_tokenizes_documents_that_pass_all_stages(spark, snapshot):
    expected = {
        doc_id: reference_token_ids(text)
        for doc_id, text, _ in ROWS
        if doc_id in (2, 3, 9, 10)
    }
    assert collect_rows(run(spark, snapshot)) == [
        (doc_id, ids, len(ids)) for doc_id, ids in expected.items()
    ]
