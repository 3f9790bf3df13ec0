"""Test the executor memory usage of the corpus operators during and after a task."""

import mmap
import tracemalloc
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from hourmill.llm import arrays, language_id
from hourmill.llm.exact_dedup import find_duplicates
from hourmill.llm.tokenizer import BatchTokenizer
from tests.llm.support import (
    documents,
    reference_token_ids,
    random_text,
    tokenizer_file,
)
from tests.support import collect_rows


def resident_bytes():
    return int(Path("/proc/self/statm").read_text().split()[1]) * mmap.PAGESIZE


def test_task_releases_fragmented_heap_memory():
    @arrays.releases_memory
    def task(sizes):
        blocks = [np.ones(size, np.uint8) for size in sizes]
        yield blocks[::-50], resident_bytes()

    [(retained_blocks, rss_during_task)] = task([50_000] * 4_000)
    assert len(retained_blocks) == 80
    assert resident_bytes() < rss_during_task - 150_000_000


def test_task_uses_system_allocator_and_restores_default_on_exit():
    @arrays.releases_memory
    def task(divisors):
        for divisor in divisors:
            yield 6 // divisor, pa.default_memory_pool().backend_name

    default_backend = pa.default_memory_pool().backend_name
    assert list(task([2, 3])) == [(3, "system"), (2, "system")]
    assert pa.default_memory_pool().backend_name == default_backend
    with pytest.raises(ZeroDivisionError):
        list(task([0]))
    assert pa.default_memory_pool().backend_name == default_backend


def test_encoding_new_words_does_not_copy_tokenizer_cache():
    tokenizer = BatchTokenizer(tokenizer_file().read_text("utf-8"))
    warmup_texts = [random_text(seed, 10_000) for seed in range(20)]
    for text in warmup_texts:
        tokenizer.encode(*arrays.unpack_binary(pa.array([text])))
    cache_bytes = tokenizer._known_words.nbytes + tokenizer._known_ids.nbytes

    mixed_text = " newcomer ".join(text[:50] for text in reversed(warmup_texts))
    allocated_before = pa.default_memory_pool().total_bytes_allocated()
    ids, _ = tokenizer.encode(*arrays.unpack_binary(pa.array([mixed_text])))
    assert ids.tolist() == reference_token_ids(mixed_text)
    assert (
        pa.default_memory_pool().total_bytes_allocated() - allocated_before
        < cache_bytes / 2
    )


def test_language_prediction_peak_memory_per_input_byte_is_bounded(spark):
    labelled_df = documents(
        spark, [(1, random_text(1, 80, "abc"), "aa")], "text string, lang string"
    )
    model = language_id.train_language_model(labelled_df)
    trees = {"aa": language_id._build_context_tree(model.counts["aa"])}
    texts = pa.array([random_text(2, 100_000, "abc")])
    tracemalloc.start()
    try:
        predictions = language_id._predict_batch(texts, trees, model.order)
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert predictions.field("lang_pred").to_pylist() == ["aa"]
    assert peak < 20 * texts.nbytes


def test_find_duplicates_leaves_no_state_store_open(spark):
    spark_conf = spark.sparkContext._jsc.sc().conf()
    local_dir = Path(spark._jvm.org.apache.spark.util.Utils.getLocalDir(spark_conf))
    stores_before = set(local_dir.glob("StateStoreId*"))
    groups_df = find_duplicates(documents(spark, ["a", "b", "a"]))
    assert set(local_dir.glob("StateStoreId*")) <= stores_before
    assert collect_rows(groups_df, "doc_id", "kept") == [
        (0, False),
        (1, True),
        (2, True),
    ]
    assert spark.conf.get("spark.sql.streaming.stateStore.unloadOnCommit", None) is None
