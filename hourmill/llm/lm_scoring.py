"""Score documents with a hidden Markov language model trained on the corpus with Baum-Welch.

Each text is tokenized into ASCII-lowercased words followed by an end token. Hidden states emit the
end token, a frequent word, or a shared rare-word symbol. The probability of a specific rare word
comes from its corpus count with add-one smoothing. The frequent-word vocabulary is bounded, so it
is broadcast. Rare words are joined against the full count table, which grows with the corpus; with
frequent words excluded, that join has no hot keys.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourmill.llm.arrays import (
    Batches,
    to_list_array,
    lengths_to_offsets,
    pack_binary,
    row_sums,
    slice_batches,
    split_rows,
    unpack_binary,
)
from hourmill.llm.frames import select_top_within_budget, sanitize_text
from hourmill.llm.hmm import (
    Hmm,
    expected_counts,
    initialize_model,
    log10_likelihoods,
    reestimate,
)
from hourmill.llm.words import split_words
from hourmill.sources.scratch import materialize, scratch_folder

END, RARE, FIRST_WORD = 0, 1, 2
MAX_FREQUENT_WORDS = (1 << 16) - FIRST_WORD

_MAX_FREQUENT_BYTES = 100
_SYMBOL_TYPE = np.dtype("<u2")


@dataclass(frozen=True)
class TrainingConfig:
    """Baum-Welch training parameters.

    For training, texts longer than ``piece_tokens`` are split into consecutive sequences of that
    length. No tokens are dropped, and scoring always treats a text as a single sequence.
    """

    n_states: int = 8
    iterations: int = 6
    frequent_words: int = MAX_FREQUENT_WORDS
    piece_tokens: int = 1024
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 <= self.frequent_words <= MAX_FREQUENT_WORDS:
            raise ValueError(f"frequent_words must be from 0 to {MAX_FREQUENT_WORDS}")


@dataclass(frozen=True)
class _Vocabulary:
    """The frequent words, per-symbol training counts, and number of distinct rare words."""

    words: pa.Array
    symbol_counts: np.ndarray
    n_rare_words: int

    @property
    def n_tokens(self) -> int:
        return int(self.symbol_counts.sum())

    @property
    def n_distinct(self) -> int:
        return len(self.words) + self.n_rare_words + int(self.symbol_counts[END] > 0)


def _count_words(texts: DataFrame) -> DataFrame:
    """Count occurrences of each token, representing the end token as an empty string."""

    def count_partition(batches: Batches) -> Batches:
        for batch in slice_batches(batches):
            words, _ = split_words(batch["text"])
            counts = np.bincount(words.indices.to_numpy())
            yield pa.record_batch({"word": words.dictionary, "n": counts})
            yield pa.record_batch({"word": [""], "n": [len(batch)]})

    partial_counts = texts.mapInArrow(count_partition, "word string, n long")
    return partial_counts.groupBy("word").agg(F.sum("n").alias("n"))


def _build_vocabulary(word_counts: DataFrame, max_words: int) -> _Vocabulary:
    is_word = F.col("word") != ""
    n_end_tokens, n_words, n_distinct = word_counts.agg(
        F.zeroifnull(F.sum(F.when(~is_word, F.col("n")))),
        F.zeroifnull(F.sum(F.when(is_word, F.col("n")))),
        F.count_if(is_word),
    ).first()
    candidates = word_counts.filter(
        F.octet_length("word").between(1, _MAX_FREQUENT_BYTES)
    )
    frequent = (
        select_top_within_budget(candidates, F.col("n"), F.lit(1), max_words)
        .toArrow()
        .sort_by("word")
    )
    frequent_counts = frequent["n"].to_numpy()
    symbol_counts = np.concatenate(
        [[n_end_tokens, n_words - frequent_counts.sum()], frequent_counts]
    )
    return _Vocabulary(
        frequent["word"].combine_chunks(),
        symbol_counts,
        n_distinct - len(frequent_counts),
    )


def _to_symbols(docs: DataFrame, vocabulary: _Vocabulary) -> DataFrame:
    """Encode each text as packed ``symbols`` and a space-separated string of ``rare_words``."""
    broadcast_words = docs.sparkSession.sparkContext.broadcast(vocabulary.words)

    def encode_partition(batches: Batches) -> Batches:
        for batch in slice_batches(batches):
            words, offsets = split_words(batch["text"])
            word_ids = pc.index_in(words.dictionary, broadcast_words.value).fill_null(
                RARE - FIRST_WORD
            )
            symbols = (word_ids.to_numpy() + FIRST_WORD).astype(_SYMBOL_TYPE)[
                words.indices.to_numpy()
            ]
            is_rare = symbols == RARE
            rare_words = to_list_array(
                words.filter(is_rare).dictionary_decode(),
                lengths_to_offsets(is_rare)[offsets],
            )
            packed = pack_binary(
                np.insert(symbols, offsets[1:], END), offsets + np.arange(len(offsets))
            )
            columns = {
                "doc_id": batch["doc_id"],
                "learned": batch["learned"],
                "symbols": packed.cast(pa.binary()),
                "rare_words": pc.binary_join(rare_words, " "),
            }
            yield pa.record_batch(columns)

    schema = "doc_id long, learned boolean, symbols binary, rare_words string"
    return docs.mapInArrow(encode_partition, schema).withColumn(
        "row", F.monotonically_increasing_id()
    )


def _baum_welch_step(sequences: DataFrame, model: Hmm, piece_tokens: int) -> Hmm:
    """Run one EM iteration, summing expected counts per partition and then by matrix column."""
    broadcast_params = sequences.sparkSession.sparkContext.broadcast(
        [p.astype(np.float32) for p in model]
    )
    state_cols = [f"state_{i}" for i in range(len(model.start))]

    def sum_expected_counts(batches: Batches) -> Batches:
        total = 0
        for batch in slice_batches(batches, "symbols"):
            symbols, offsets = unpack_binary(batch["symbols"], _SYMBOL_TYPE)
            chunk_offsets, _ = split_rows(offsets, piece_tokens)
            total += np.column_stack(
                expected_counts(Hmm(*broadcast_params.value), symbols, chunk_offsets)
            )
        if np.any(total):
            nonzero_cols = np.flatnonzero(total.any(axis=0))
            yield pa.record_batch(
                [nonzero_cols, *total[:, nonzero_cols].astype(np.float32)],
                ["column", *state_cols],
            )

    schema = ", ".join(["column long", *(f"{name} float" for name in state_cols)])
    sums = (
        sequences.mapInArrow(sum_expected_counts, schema)
        .groupBy("column")
        .sum(*state_cols)
        .toArrow()
    )
    broadcast_params.unpersist()
    counts = np.zeros_like(np.column_stack(model))
    counts[:, sums["column"].to_numpy()] = [
        state.to_numpy() for state in sums.columns[1:]
    ]
    return reestimate(Hmm(counts[:, 0], *np.hsplit(counts[:, 1:], [len(state_cols)])))


def _score_symbols(
    encoded: DataFrame, model: Hmm, symbol_counts: np.ndarray
) -> DataFrame:
    """Compute each row's log10 likelihood and the count statistics of its non-rare tokens."""
    broadcast_model = encoded.sparkSession.sparkContext.broadcast(
        (tuple(model), symbol_counts)
    )

    def score_partition(batches: Batches) -> Batches:
        parameters, counts = broadcast_model.value
        counts = np.where(np.arange(len(counts)) == RARE, 0, counts)
        for batch in slice_batches(batches, "symbols"):
            symbols, offsets = unpack_binary(batch["symbols"], _SYMBOL_TYPE)
            columns = {name: batch[name] for name in ("row", "doc_id", "learned")} | {
                "n_tokens": np.diff(offsets),
                "n_known": row_sums((counts > 0)[symbols].astype(np.int64), offsets),
                "log_counts": row_sums(np.log10(counts + 1)[symbols], offsets),
                "likelihood": log10_likelihoods(Hmm(*parameters), symbols, offsets),
            }
            yield pa.record_batch(columns)

    return encoded.drop("rare_words").mapInArrow(
        score_partition,
        "row long, doc_id long, learned boolean, n_tokens long, n_known long, log_counts double,"
        " likelihood double",
    )


def _score_rare_words(encoded: DataFrame, word_counts: DataFrame) -> DataFrame:
    words = F.explode(F.split("rare_words", " ")).alias("word")
    occurrences = (
        encoded.filter("rare_words <> ''")
        .select("row", words)
        .join(word_counts, "word", "left")
    )
    return occurrences.groupBy("row").agg(
        F.count("*").alias("n_rare"),
        F.count("n").alias("n_rare_known"),
        F.sum(F.log10(F.col("n") + 1)).alias("log_rare_counts"),
    )


def _combine_scores(scores: DataFrame, vocabulary: _Vocabulary) -> DataFrame:
    # Add-one smoothing reserves a single pseudocount for all words unseen in training.
    unigram_log_norm = np.log10(vocabulary.n_tokens + vocabulary.n_distinct + 1)
    rare_log_norm = np.log10(
        vocabulary.symbol_counts[RARE] + vocabulary.n_rare_words + 1
    )
    log_rare_counts = F.zeroifnull("log_rare_counts")
    return scores.select(
        "doc_id",
        "learned",
        "n_tokens",
        (F.col("n_known") + F.zeroifnull("n_rare_known")).alias("n_known"),
        F.lit(vocabulary.n_tokens).cast("long").alias("train_tokens"),
        (
            F.col("log_counts")
            + log_rare_counts
            - F.col("n_tokens") * float(unigram_log_norm)
        ).alias("unigram_score"),
        (
            F.col("likelihood")
            + log_rare_counts
            - F.zeroifnull("n_rare") * float(rare_log_norm)
        ).alias("score"),
    )


def score_documents(
    docs: DataFrame,
    train_filter: Column | None = None,
    training: TrainingConfig = TrainingConfig(),
) -> DataFrame:
    """Train on the rows matching ``train_filter`` (all rows by default) and score every row.

    Returns ``doc_id``; ``learned``, whether the row was used for training; ``n_tokens``;
    ``n_known``, how many of those were seen in training; ``train_tokens``; ``score``, the log10
    probability of the full text under the model; and ``unigram_score``, the log10 probability
    under a unigram baseline with add-one smoothing.

    Null text is treated as empty, and empty text consists of just the end token. Null and
    duplicate ids are passed through, and duplicate rows each contribute to training. If the
    training set is empty, all tokens are unknown and the end token is as likely as a word.
    """
    is_train = (
        F.lit(True) if train_filter is None else F.coalesce(train_filter, F.lit(False))
    )
    docs = docs.select(
        F.col("doc_id").cast("long"),
        sanitize_text().alias("text"),
        is_train.alias("learned"),
    )
    with scratch_folder(docs.sparkSession, "language_model") as folder:
        word_counts = materialize(
            _count_words(docs.filter("learned").select("text")), folder
        )
        vocabulary = _build_vocabulary(word_counts, training.frequent_words)
        encoded = materialize(_to_symbols(docs, vocabulary), folder)

        sequences = encoded.filter("learned").select("symbols")
        model = initialize_model(
            vocabulary.symbol_counts, training.n_states, training.seed
        )
        for _ in range(training.iterations):
            model = _baum_welch_step(sequences, model, training.piece_tokens)

        scores = _score_symbols(encoded, model, vocabulary.symbol_counts)
        scores = scores.join(_score_rare_words(encoded, word_counts), "row", "left")
        return materialize(_combine_scores(scores, vocabulary))
