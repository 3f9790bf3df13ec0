"""Test the HMM recursions against brute-force path enumeration, and scores against token counts."""

import math
import zlib
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from hourmill.llm.arrays import lengths_to_offsets
from hourmill.llm.hmm import (
    Hmm,
    expected_counts,
    initialize_model,
    log10_likelihoods,
    reestimate,
)
from hourmill.llm.lm_scoring import TrainingConfig, score_documents
from hourmill.llm.queries import language_model_scores
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    random_text,
    sample_rows,
    reference_split_words,
)
from tests.support import data_dir, collect_rows

SEQUENCES = [[2], [0, 3, 1, 1, 2], [3, 3], [1, 0, 2, 2, 3]]


def to_ragged(sequences):
    return np.concatenate(sequences), lengths_to_offsets(
        np.array([len(seq) for seq in sequences])
    )


def random_model():
    dirichlet = np.random.default_rng(0).dirichlet
    return Hmm(dirichlet([1] * 3), dirichlet([1] * 3, 3), dirichlet([1] * 4, 3))


def path_probabilities(model, symbols):
    return {
        path: model.start[path[0]]
        * math.prod(model.transition[step] for step in pairwise(path))
        * model.emission[path, symbols].prod()
        for path in product(range(3), repeat=len(symbols))
    }


def reference_tokens(text):
    return [*reference_split_words(text), ""]


def reference_scores(counts, text):
    tokens = reference_tokens(text)
    total = counts.total()
    unigram = sum(
        math.log10((counts[token] + 1) / (total + len(counts) + 1)) for token in tokens
    )
    return (
        len(tokens),
        sum(token in counts for token in tokens),
        total,
        pytest.approx(unigram),
    )


def test_likelihoods_and_expected_counts_match_brute_force():
    model = random_model()
    likelihoods = []
    reference_counts = Hmm(*map(np.zeros_like, model))
    for symbols in SEQUENCES:
        path_probs = path_probabilities(model, symbols)
        likelihoods.append(sum(path_probs.values()))
        for path, prob in path_probs.items():
            reference_counts.start[path[0]] += prob / likelihoods[-1]
            np.add.at(
                reference_counts.emission, (path, symbols), prob / likelihoods[-1]
            )
            for step in pairwise(path):
                reference_counts.transition[step] += prob / likelihoods[-1]

    assert log10_likelihoods(model, *to_ragged(SEQUENCES)) == pytest.approx(
        np.log10(likelihoods)
    )
    for actual, expected in zip(
        expected_counts(model, *to_ragged(SEQUENCES)), reference_counts, strict=True
    ):
        assert actual == pytest.approx(expected)


def test_distributed_training_matches_local_training(spark):
    texts = [
        random_text(n, 40, "ab" if n % 2 else "cD") for n in range(30)
    ] + EDGE_CASE_TEXTS
    config = TrainingConfig(n_states=3, iterations=2)
    docs_df = documents(spark, texts).repartition(5)
    scores = collect_by_doc_id(
        score_documents(docs_df, F.col("doc_id") % 6 != 0, config)
    )

    train_texts = [text for i, text in enumerate(texts) if i % 6]
    counts = Counter(token for text in train_texts for token in reference_tokens(text))
    vocab = {
        token: i for i, token in enumerate(["", None, *sorted(counts.keys() - {""})])
    }

    def encode(batch):
        return to_ragged(
            [
                [vocab.get(token, 1) for token in reference_tokens(text)]
                for text in batch
            ]
        )

    model = initialize_model(
        np.array([counts[token] for token in vocab]), 3, config.seed
    )
    for _ in range(2):
        model = reestimate(expected_counts(model, *encode(train_texts)))
    actual = [scores[i]["score"] for i in range(len(texts))]
    assert actual == pytest.approx(log10_likelihoods(model, *encode(texts)), rel=1e-5)


def test_rare_words_are_counted_exactly_and_share_one_symbol(spark):
    train_texts = [
        "the the the the a a b c " + "w" * 500,
        "the " * 40_000,
        *EDGE_CASE_TEXTS,
    ]
    texts = ["a", "b", "new", *train_texts]
    config = TrainingConfig(iterations=1, frequent_words=1)
    scores = collect_by_doc_id(
        score_documents(documents(spark, texts), F.col("doc_id") > 2, config)
    )
    counts = Counter(token for text in train_texts for token in reference_tokens(text))
    for i, text in enumerate(texts):
        actual = map(
            scores[i].get, ("n_tokens", "n_known", "train_tokens", "unigram_score")
        )
        assert tuple(actual) == reference_scores(counts, text)
        assert -math.inf < scores[i]["score"] < 0
    likelihood_ratios = [
        10 ** (scores[i]["score"] - scores[2]["score"]) for i in (0, 1)
    ]
    assert likelihood_ratios == pytest.approx([counts["a"] + 1, counts["b"] + 1])


def test_handles_null_and_duplicate_ids_and_empty_training_set(spark):
    config = TrainingConfig(iterations=1)
    docs_df = documents(spark, [(None, "a b"), (1, "a"), (1, "a")])
    scores_df = score_documents(docs_df, F.lit(None).cast("boolean"), config)
    lengths = [(None, 3), (1, 2), (1, 2)]
    expected = [
        (doc_id, False, n, 0, 0, 0.0, n * math.log10(0.5)) for doc_id, n in lengths
    ]
    assert collect_rows(scores_df) == [pytest.approx(row) for row in expected]
    assert collect_rows(score_documents(documents(spark, []), training=config)) == []


def test_model_beats_unigram_baseline_on_held_out_documents(spark):
    texts = {row["doc_id"]: row["text"] for row in sample_rows("documents")}
    held_out = {doc_id for doc_id in texts if zlib.crc32(b"%d" % doc_id) % 7 == 2}
    counts = Counter(
        token for i in texts.keys() - held_out for token in reference_tokens(texts[i])
    )
    scores = collect_by_doc_id(language_model_scores(spark, data_dir("sf0.01")))
    for doc_id, text in texts.items():
        actual = tuple(scores[doc_id].values())[1:-1]
        assert actual == (doc_id in held_out, *reference_scores(counts, text))
    model_score, baseline_score = (
        sum(scores[i][name] for i in held_out) for name in ("score", "base_score")
    )
    assert model_score > 0.95 * baseline_score
