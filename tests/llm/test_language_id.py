"""Test language identification against a byte-level reference PPM coder and held-out labels."""

import math
from collections import Counter, defaultdict

import pytest

from hourmill.llm.language_id import (
    drop_unidentified,
    identify_languages,
    train_language_model,
)
from hourmill.llm.queries import document_languages
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    random_text,
    sample_rows,
)
from tests.support import data_dir, collect_rows

LABELLED_DDL = "text string, lang string"
TRAINING_TEXTS = {
    "aa": [random_text(1, 80, "abcé"), "abab"],
    "bb": [random_text(2, 80, "cdefñ")],
}


def iter_contexts(data: bytes, order: int):
    padded = [None] * order + list(data)
    for i, byte in enumerate(data):
        yield [tuple(padded[i + k : i + order]) for k in range(order + 1)], byte


def reference_code_length(training_texts: list[str], data: bytes, order: int) -> float:
    counts = defaultdict(Counter)
    for text in training_texts:
        for contexts, byte in iter_contexts(text.encode(), order):
            for context in contexts:
                counts[context][byte] += 1
    bits = 0.0
    for contexts, byte in iter_contexts(data, order):
        excluded = set()
        for byte_counts in filter(None, map(counts.get, contexts)):
            total = sum(n for b, n in byte_counts.items() if b not in excluded) + len(
                byte_counts
            )
            bits += math.log2(total / byte_counts.get(byte, len(byte_counts)))
            if byte in byte_counts:
                break
            excluded |= byte_counts.keys()
        else:
            bits += math.log2(256 - len(excluded))
    return bits


def train_models(spark, **kwargs):
    rows = [(1, text, lang) for lang, texts in TRAINING_TEXTS.items() for text in texts]
    rows += [(2, "zzz", None), (3, None, "cc"), (None, "", "dd")]
    return train_language_model(documents(spark, rows, LABELLED_DDL), **kwargs)


def test_reference_coder_probabilities_sum_to_one():
    prefix_bits = reference_code_length(TRAINING_TEXTS["aa"], b"ab", 3)
    extended_bits = (
        reference_code_length(TRAINING_TEXTS["aa"], b"ab" + bytes([b]), 3)
        for b in range(256)
    )
    assert sum(2 ** (prefix_bits - bits) for bits in extended_bits) == pytest.approx(1)


@pytest.mark.parametrize("order", [0, 4, 6])
def test_code_lengths_match_reference(spark, order):
    texts = [random_text(3, 30, "abcé"), random_text(4, 30, "cdefñ"), *EDGE_CASE_TEXTS]
    predictions = collect_by_doc_id(
        identify_languages(documents(spark, texts), train_models(spark, order=order))
    )
    for text, pred in ((text, predictions[i]) for i, text in enumerate(texts)):
        if not any(map(str.isalpha, text or "")):
            assert (pred["lang_pred"], pred["score"], pred["code_bits"]) == (
                "und",
                0,
                None,
            )
            continue
        bits = {
            lang: reference_code_length(TRAINING_TEXTS[lang], text.encode(), order)
            for lang in TRAINING_TEXTS
        }
        best_lang = min(bits, key=bits.get)
        assert (pred["lang_pred"], pred["code_bits"]) == (
            best_lang,
            pytest.approx(bits[best_lang]),
        )
        normalizer = sum(
            2 ** (bits[best_lang] - lang_bits) for lang_bits in bits.values()
        )
        assert pred["score"] == pytest.approx(1 / normalizer)
        is_known = [
            byte in "".join(TRAINING_TEXTS[best_lang]).encode()
            for byte in text.encode()
        ]
        assert pred["known_share"] == pytest.approx(sum(is_known) / len(is_known))


def test_unseen_script_is_dropped_despite_high_score(spark):
    latin = random_text(7, 40, "abcé")
    cyrillic = random_text(8, 40, "жзиклм")
    docs = documents(
        spark, [latin, f"{latin} 日本語", cyrillic, f"{cyrillic} abc", None, "", "12"]
    )
    model = train_models(spark)
    assert collect_by_doc_id(identify_languages(docs, model))[2]["score"] > 0.5
    assert collect_rows(drop_unidentified(docs, model)) == collect_rows(
        docs.filter("doc_id < 2")
    )
    assert collect_rows(drop_unidentified(documents(spark, []), model)) == []


def test_pruned_model_respects_max_nodes_and_scores_long_texts_in_full(spark):
    model = train_models(spark, max_nodes=600)
    assert (
        sum(len(ngrams) for levels in model.counts.values() for ngrams, _ in levels)
        <= 600
    )
    mixed_text = random_text(5, 20_000, "abcé") + random_text(6, 200_000, "cdefñ")
    rows = [(1, mixed_text), (None, "abéa"), (2, "abéa"), (2, "abéa")]
    predictions = identify_languages(documents(spark, rows), model).select(
        "doc_id", "lang_pred"
    )
    assert collect_rows(predictions) == [(None, "aa"), (1, "bb"), (2, "aa"), (2, "aa")]


def test_ties_are_broken_alphabetically(spark):
    docs = documents(spark, [(1, "same", "zz"), (2, "same", "aa")], LABELLED_DDL)
    predictions = identify_languages(docs, train_language_model(docs))
    assert collect_rows(predictions, "lang_pred", "score") == [("aa", 0.5)] * 2


def test_language_is_undetermined_without_training_data(spark):
    model = train_language_model(documents(spark, [], LABELLED_DDL))
    docs = documents(spark, ["abc"])
    assert collect_rows(identify_languages(docs, model)) == [
        (0, "und", 0.0, None, None)
    ]
    assert collect_rows(drop_unidentified(docs, model)) == []
    assert (
        collect_rows(identify_languages(documents(spark, []), train_models(spark)))
        == []
    )


def test_held_out_documents_are_identified(spark):
    predictions = collect_by_doc_id(document_languages(spark, data_dir("sf0.01")))
    held_out = [
        row
        for row in sample_rows("documents")
        if predictions[row["doc_id"]]["held_out"]
    ]
    n_correct = sum(
        predictions[row["doc_id"]]["lang_pred"] == row["lang"] for row in held_out
    )
    assert len(held_out) > 200 and n_correct >= 0.98 * len(held_out)
