"""Test streaming deduplication across restarts, failures and hash collisions."""

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from hourmill.llm import exact_dedup
from hourmill.llm.equivalent_sql import EXACT_COPIES
from hourmill.llm.exact_dedup import (
    build_duplicate_groups,
    deduplicate_stream,
    find_duplicates,
)
from hourmill.llm.queries import exact_copies
from hourmill.operators.skew import ROWS_PER_SLICE_SETTING
from tests.llm.support import documents, random_text
from tests.support import assert_matches_sql, data_dir, collect_rows

GROUP = ("doc_id", "keep_id", "group_size", "kept")


def append_batch(spark, folder, rows):
    documents(spark, rows).coalesce(1).write.parquet(str(folder), "append")


def length_as_digest(text):
    return F.length(text).cast("string")


def test_only_identical_texts_are_duplicates(spark):
    long_text = random_text(1, 200_000)
    rows = [
        (1, None),
        (2, ""),
        (3, "a"),
        (4, "A"),
        (5, "a "),
        (None, "a"),
        (6, "b"),
        (6, "b"),
    ]
    rows += [(7, long_text), (8, long_text), (9, long_text + ".")]
    assert collect_rows(find_duplicates(documents(spark, rows)), *GROUP) == [
        (None, 3, 2, False),
        (1, 2, 2, False),
        (2, 2, 2, True),
        (3, 3, 2, True),
        (4, 4, 1, True),
        (5, 5, 1, True),
        *[(6, 6, 2, True)] * 2,
        (7, 8, 2, False),
        (8, 8, 2, True),
        (9, 9, 1, True),
    ]
    assert collect_rows(find_duplicates(documents(spark, []))) == []


def test_stream_recovers_state_and_resolves_hash_collisions(spark, tmp_path, stop_once):
    source_dir = tmp_path / "in box 100%"
    dedup_dir = str(tmp_path / "dedup")

    def run_dedup():
        return deduplicate_stream(spark, str(source_dir), dedup_dir, length_as_digest)

    append_batch(spark, source_dir, [(5, "aa"), (6, "bb"), (7, "ccc")])
    run_dedup()
    append_batch(
        spark, source_dir, [(1, "bb"), (2, "aa"), (8, "ccc"), (9, "dd"), (3, "e")]
    )
    stop_once(exact_dedup, "_record_batch", after=True)
    with pytest.raises(StreamingQueryException):
        run_dedup()
    decisions = run_dedup()

    assert collect_rows(
        decisions, "batch_id", "doc_id", "first_id", "colliding_text"
    ) == [
        (0, 5, 5, None),
        (0, 6, None, "bb"),
        (0, 7, 7, None),
        (1, 1, None, "bb"),
        (1, 2, 5, None),
        (1, 3, 3, None),
        (1, 8, 7, None),
        (1, 9, None, "dd"),
    ]
    expected_keep_ids = {1: 6, 2: 5, 3: 3, 5: 5, 6: 6, 7: 8, 8: 8, 9: 9}
    assert (
        dict(collect_rows(build_duplicate_groups(decisions), "doc_id", "keep_id"))
        == expected_keep_ids
    )
    assert "RocksDB" in (tmp_path / "dedup/state/offsets/0").read_text()


def test_skewed_duplicate_group_is_split(spark, setting):
    setting(ROWS_PER_SLICE_SETTING, 100)
    docs = spark.range(3_000).selectExpr(
        "id AS doc_id", "if(id % 3 = 0, 'x', string(id)) AS text"
    )
    expected = [
        (i, i, 1, True) if i % 3 else (i, 2_997, 1_000, i == 2_997)
        for i in range(3_000)
    ]
    assert collect_rows(find_duplicates(docs), *GROUP) == expected


def test_sample_document_dedup_matches_sql(spark):
    assert_matches_sql(
        exact_copies(spark, data_dir("sf0.01")), EXACT_COPIES, data_dir("sf0.01")
    )
