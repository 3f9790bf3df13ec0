"""Language identification using prediction by partial matching (PPM).

Each language has a tree of byte contexts. A byte is encoded in the longest context in which it was
observed, after an escape from each longer one (method C with exclusions; Cleary and Witten 1984,
Moffat 1990). Counts are frozen while a text is scored, and the language with the shortest code
length is predicted.

An n-gram packs a byte and its context into one big-endian integer, so masking it shortens the
context.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hourmill.llm.arrays import (
    Batches,
    Ragged,
    releases_memory,
    row_sums,
    run_starts,
    slice_batches,
    unpack_binary,
)
from hourmill.llm.frames import sanitize_text
from hourmill.sources.scratch import materialize, scratch_folder

UNDETERMINED = "und"
MAX_ORDER = 6
MAX_LANGUAGES = 2_000

# This byte never occurs in valid UTF-8, so it can pad the context at the start of a text.
_PADDING_BYTE = 0xFF
_PREDICTION_FIELDS = ["lang_pred", "score", "code_bits", "known_share"]


@dataclass(frozen=True)
class LanguageModel:
    """Sorted n-grams and their counts for each language and context length from 0 to ``order``."""

    order: int
    counts: dict[str, list[tuple[np.ndarray, np.ndarray]]]


class _ContextTreeLevel(NamedTuple):
    """One level of a context tree.

    ``shadow`` is the total count of a context's bytes in its parent, to be excluded after an escape.
    """

    grams: np.ndarray
    counts: np.ndarray
    contexts: np.ndarray
    total: np.ndarray
    distinct: np.ndarray
    shadow: np.ndarray


def _ngram_mask(order: int) -> int:
    return (1 << 8 * (order + 1)) - 1


def _extract_ngrams(texts: pa.Array, order: int) -> Ragged:
    content, offsets = unpack_binary(texts)
    padded = np.insert(content, np.repeat(offsets[:-1], order), _PADDING_BYTE)
    trailing_windows = np.ndarray(len(padded), ">i8", np.pad(padded, (7, 0)), strides=1)
    return (trailing_windows & _ngram_mask(order))[padded != _PADDING_BYTE], offsets


def _lookup_keys(
    keys: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    indices = np.minimum(np.searchsorted(keys, queries), len(keys) - 1)
    return indices, keys[indices] == queries


def _build_context_tree(
    counts_by_order: list[tuple[np.ndarray, np.ndarray]],
) -> list[_ContextTreeLevel]:
    tree = []
    for order, (ngrams, counts) in enumerate(counts_by_order):
        if not len(ngrams):
            break
        offsets = np.append(run_starts(ngrams >> 8), len(ngrams))
        if tree:
            parent_counts = tree[-1].counts[
                np.searchsorted(tree[-1].grams, ngrams & _ngram_mask(order - 1))
            ]
        else:
            parent_counts = np.ones_like(counts)
        context_stats = (
            row_sums(counts, offsets),
            np.diff(offsets),
            row_sums(parent_counts, offsets),
        )
        tree.append(
            _ContextTreeLevel(ngrams, counts, ngrams[offsets[:-1]] >> 8, *context_stats)
        )
    return tree


def _compute_code_lengths(
    tree: list[_ContextTreeLevel], ngrams: np.ndarray
) -> np.ndarray:
    """Return the code length in bits of each n-gram's last byte.

    An escape from the root falls back to a uniform model in which all 256 bytes have count 1.
    """
    probabilities = np.ones(len(ngrams))
    excluded = np.zeros(len(ngrams), np.int64)
    is_pending = np.ones(len(ngrams), bool)
    for order, level in reversed(list(enumerate(tree))):
        rows = np.flatnonzero(is_pending)
        context, has_context = _lookup_keys(
            level.contexts, (ngrams[rows] & _ngram_mask(order)) >> 8
        )
        rows = rows[has_context]
        context = context[has_context]
        node, has_ngram = _lookup_keys(level.grams, ngrams[rows] & _ngram_mask(order))
        escape_counts = level.distinct[context]
        total_counts = level.total[context] - excluded[rows] + escape_counts
        probabilities[rows] *= (
            np.where(has_ngram, level.counts[node], escape_counts) / total_counts
        )
        excluded[rows] = level.shadow[context]
        is_pending[rows[has_ngram]] = False
    probabilities[is_pending] /= 256 - excluded[is_pending]
    return -np.log2(probabilities)


def _count_ngrams(labelled_docs: DataFrame, order: int) -> DataFrame:
    @releases_memory
    def count_max_order_ngrams(batches: Batches) -> Batches:
        for batch in slice_batches(batches):
            for lang in pc.unique(batch["lang"]):
                ngrams, _ = _extract_ngrams(
                    batch["text"].filter(pc.equal(batch["lang"], lang)), order
                )
                ngrams, counts = pc.value_counts(ngrams).flatten()
                langs = pa.repeat(lang, len(ngrams))
                yield pa.record_batch({"lang": langs, "gram": ngrams, "n": counts})

    suffixes = F.array(
        *(F.col("gram").bitwiseAND(_ngram_mask(k)) for k in range(order + 1))
    )
    return (
        labelled_docs.mapInArrow(
            count_max_order_ngrams, "lang string, gram long, n long"
        )
        .groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
        .select("lang", F.posexplode(suffixes).alias("depth", "gram"), "n")
        .groupBy("lang", "depth", "gram")
        .agg(F.sum("n").alias("n"))
    )


def train_language_model(
    docs: DataFrame, order: int = 4, max_nodes: int = 10_000_000
) -> LanguageModel:
    """Train a PPM model on the full ``text`` of every document with a non-null ``lang``.

    ``max_nodes`` is split evenly across languages and depths. A level with a budget of N nodes
    keeps the n-grams that account for at least 1/N of the language's bytes. This bounds the model
    size for any corpus; rarer n-grams are encoded through an escape. Duplicate rows are each
    counted. Null and empty texts are ignored.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"order must be from 0 to {MAX_ORDER}")
    labelled_docs = docs.select(
        F.col("lang").cast("string").alias("lang"), sanitize_text().alias("text")
    )
    with scratch_folder(docs.sparkSession, "languages") as folder:
        counts = materialize(
            _count_ngrams(labelled_docs.dropna(subset="lang"), order), folder
        )
        sizes = (
            counts.filter("depth = 0").groupBy("lang").agg(F.sum("n").alias("n_bytes"))
        )
        n_languages = sizes.count()
        if n_languages > MAX_LANGUAGES:
            raise ValueError(
                f"lang has {n_languages} values; at most {MAX_LANGUAGES} are learned"
            )
        nodes_per_level = max_nodes // max(n_languages * (order + 1), 1)
        is_frequent = F.col("n").cast("double") * nodes_per_level >= F.col("n_bytes")
        nodes = (
            counts.join(F.broadcast(sizes), "lang")
            .filter(is_frequent)
            .drop("n_bytes")
            .toArrow()
        )

    def get_level_counts(lang: str, depth: int) -> tuple[np.ndarray, np.ndarray]:
        level_nodes = nodes.filter(
            (pc.field("lang") == lang) & (pc.field("depth") == depth)
        )
        level_nodes = level_nodes.sort_by("gram")
        return level_nodes["gram"].to_numpy(), level_nodes["n"].to_numpy()

    languages = sorted(pc.unique(nodes["lang"]).to_pylist())
    return LanguageModel(
        order,
        {
            lang: [get_level_counts(lang, depth) for depth in range(order + 1)]
            for lang in languages
        },
    )


def _compute_known_shares(
    texts: pa.Array, trees: list[list[_ContextTreeLevel]], tree_indices: np.ndarray
) -> np.ndarray:
    """Return the fraction of each text's bytes that occur at the root of its selected tree."""
    content, offsets = unpack_binary(texts)
    sizes = np.diff(offsets)
    alphabets = np.stack([np.isin(np.arange(256), tree[0].grams) for tree in trees])
    return row_sums(
        alphabets[np.repeat(tree_indices, sizes), content], offsets
    ) / np.maximum(sizes, 1)


def _compute_code_bits(
    texts: pa.Array, trees: list[list[_ContextTreeLevel]], order: int
) -> np.ndarray:
    """Return each text's code length in bits under each tree, scoring distinct n-grams only once."""
    ngrams, offsets = _extract_ngrams(texts, order)
    ngrams = pa.array(ngrams).dictionary_encode()
    distinct = ngrams.dictionary.to_numpy()
    indices = ngrams.indices.to_numpy()
    return np.stack(
        [
            row_sums(_compute_code_lengths(tree, distinct)[indices], offsets)
            for tree in trees
        ]
    )


def _predict_batch(
    texts: pa.Array, trees: dict[str, list[_ContextTreeLevel]], order: int
) -> pa.StructArray:
    bits = _compute_code_bits(texts, list(trees.values()), order)
    min_bits = bits.min(axis=0)
    best_indices = bits.argmin(axis=0)
    has_letter = pc.match_substring_regex(texts, r"\pL")
    predicted_langs = pa.array(list(trees)).take(best_indices)
    posterior = 1 / np.exp2(min_bits - bits).sum(axis=0)
    fields = [
        pc.if_else(has_letter, predicted_langs, UNDETERMINED),
        pc.if_else(has_letter, posterior, 0.0),
        pc.if_else(has_letter, min_bits, None),
        pc.if_else(
            has_letter,
            _compute_known_shares(texts, list(trees.values()), best_indices),
            None,
        ),
    ]
    return pa.StructArray.from_arrays(fields, _PREDICTION_FIELDS)


def predict_language(
    spark: SparkSession, model: LanguageModel, column: str = "text"
) -> Column:
    """Return a struct of ``lang_pred``, ``score``, ``code_bits`` and ``known_share`` per text.

    ``code_bits`` is the exact code length of the full text under the predicted language, and
    ``score`` is that language's posterior probability, given a uniform prior over the trained
    languages. Ties go to the name that sorts first. A language is predicted even for a script not
    seen in training. Use ``known_share``, the fraction of the text's bytes that occur in the
    predicted language, to detect such texts.

    Null texts, texts without letters and any text scored by an empty model return ``und``, with
    score 0 and null for the remaining fields.
    """
    if not model.counts:
        null_double = F.lit(None).cast("double")
        defaults = F.lit(UNDETERMINED), F.lit(0.0), null_double, null_double
        return F.struct(
            *(
                v.alias(name)
                for v, name in zip(defaults, _PREDICTION_FIELDS, strict=True)
            )
        )
    broadcast_counts = spark.sparkContext.broadcast(model.counts)
    order = model.order

    @F.arrow_udf("lang_pred string, score double, code_bits double, known_share double")
    @releases_memory
    def predict(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        trees = {
            lang: _build_context_tree(counts)
            for lang, counts in broadcast_counts.value.items()
        }
        for batch in slice_batches(
            pa.record_batch({"text": texts}) for texts in columns
        ):
            yield _predict_batch(batch["text"], trees, order)

    return predict(sanitize_text(column))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id`` and the ``predict_language`` fields per row, even for null or duplicate ids."""
    prediction = predict_language(docs.sparkSession, model)
    return docs.select("doc_id", prediction.alias("guess")).select("doc_id", "guess.*")


def drop_unidentified(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    min_known_share: float = 0.5,
) -> DataFrame:
    """Keep only rows confidently identified as a trained language, preserving all columns.

    Null texts, texts without letters and texts mostly in an unseen script are dropped. Duplicate
    rows are kept or dropped together, and ``doc_id`` is not used. No shuffle is required.
    """
    prediction = predict_language(docs.sparkSession, model)
    return docs.filter(
        (prediction["score"] >= min_score)
        & (prediction["known_share"] >= min_known_share)
    )
