"""Queries that run each corpus operator on a full snapshot table, returning one row per input row.

Large outputs such as token ids and spans are reported as digests, so that two runs can be
compared cheaply.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hourmill.llm.chunked_bpe import encode_documents
from hourmill.llm.decontamination import find_benchmark_items
from hourmill.llm.exact_dedup import find_duplicates_in_files
from hourmill.llm.language_id import identify_languages, train_language_model
from hourmill.llm.lm_scoring import score_documents
from hourmill.llm.near_dedup import find_near_duplicates
from hourmill.llm.pii import BASE_RECOGNIZERS, find_pii
from hourmill.llm.secret_scan import BASE_RULES, find_secrets
from hourmill.llm.spans import format_spans
from hourmill.llm.token_files import read_token_files, write_token_files
from hourmill.llm.tokenizer import encode_packed_token_ids
from hourmill.llm.url_filter import ALLOW, BLOCK, UrlRule, classify_urls
from hourmill.session import configure
from hourmill.sources.scratch import scratch_folder

END_OF_DOCUMENT_ID = 2

URL_RULES = (
    UrlRule(BLOCK, "net", "/"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the ``documents``, ``benchmark`` or ``pages`` table from a snapshot folder."""
    return configure(spark).read.parquet(f"{folder}/{name}.parquet")


def _is_held_out(n_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % n_folds == 2


def _build_span_report(
    findings: DataFrame, base_kinds: Sequence[str], *extra_cols: Column
) -> DataFrame:
    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    return findings.select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        *extra_cols,
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on 3/4 of the documents."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _is_held_out(4)
    predictions = identify_languages(docs, train_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        "score",
        "code_bits",
        "known_share",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents containing benchmark items, with the match count and most similar item."""
    docs = read_table(spark, data_dir, "documents")
    matches = find_benchmark_items(docs, read_table(spark, data_dir, "benchmark"))
    match_stats = matches.groupBy("doc_id").agg(
        F.count("*").alias("n_items"),
        F.min_by("item_id", F.struct(-F.col("similarity"), "item_id")).alias("item_id"),
        F.max("similarity").alias("similarity"),
    )
    return (
        docs.select("doc_id")
        .join(match_stats, "doc_id", "left")
        .select(
            "doc_id",
            F.col("n_items").isNotNull().alias("contaminated"),
            F.zeroifnull("n_items").alias("n_items"),
            "item_id",
            "similarity",
        )
    )


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files, then read back each document's offset and checksum."""
    tokens = encode_packed_token_ids(
        read_table(spark, data_dir, "documents"), END_OF_DOCUMENT_ID
    )
    folder = scratch_folder(spark, "token_files").path
    write_token_files(tokens, folder)
    return read_token_files(spark, folder).select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether ``URL_RULES`` allows each page and which rule matched."""
    return classify_urls(read_table(spark, data_dir, "pages"), URL_RULES)


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report all secret spans per document, plus counts and a digest for the base kinds."""
    findings = find_secrets(read_table(spark, data_dir, "documents"))
    return _build_span_report(findings, [rule.kind for rule in BASE_RULES])


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability with a model trained on 6/7 of the documents."""
    held_out = _is_held_out(7)
    return score_documents(read_table(spark, data_dir, "documents"), ~held_out).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        "train_tokens",
        F.col("unigram_score").alias("base_score"),
        "score",
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicate documents, streaming directly from the table's files."""
    # The streaming source requires a directory or a glob, and the table may be a single file.
    groups = find_duplicates_in_files(spark, f"{data_dir}/{{documents.parquet}}")
    return groups.withColumnRenamed("digest", "text_sha256")


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at 75% Jaccard similarity over five-word shingles."""
    return find_near_duplicates(read_table(spark, data_dir, "documents"))


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, and report digests of its token ids and decoded text."""
    decoded = encode_documents(read_table(spark, data_dir, "documents"), with_text=True)
    return decoded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("token_ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def personal_data_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report all PII spans per document, plus counts and a digest for the base kinds."""
    findings = find_pii(read_table(spark, data_dir, "documents"))
    top_score = F.array_max("spans.score").alias("top_score")
    return _build_span_report(
        findings, [recognizer.kind for recognizer in BASE_RECOGNIZERS], top_score
    )
