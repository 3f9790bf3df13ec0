"""Helpers for building small test corpora. All texts are synthetic."""

import os
import random
import re
from collections.abc import Iterable
from functools import cache
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.support import data_dir, make_df

# Column names that the operators use internally, included to catch name collisions.
CLASHING_COLUMNS = "score spans kept key size row digest guess token_ids learned host component first".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "x",
    "1234 !?",
    "  two  spaces \n\n and\u00a0others\u2003 here ",
    "Ünï 😀😀 日本語のテキスト \x00 İß",
    "it's we'll ''s a <|endoftext|>  <|endoftext|>b",
]


def documents(
    spark: SparkSession, texts: Iterable, ddl: str = "text string"
) -> DataFrame:
    """Build a DataFrame from texts (ids start at 0) or id-first tuples, plus clashing columns."""
    rows = [row if isinstance(row, tuple) else (i, row) for i, row in enumerate(texts)]
    docs = make_df(spark, rows, f"doc_id long, {ddl}").coalesce(2)
    return docs.withColumns(
        {c: F.lit("other") for c in CLASHING_COLUMNS if c not in docs.columns}
    )


def random_text(seed: object, n_words: int, alphabet: str = "abcdefghijklmnop") -> str:
    """Generate ``n_words`` space-separated random words, deterministic for a given seed."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(n_words)
    )


def reference_split_words(text: str | None) -> list[str]:
    """Split on ASCII whitespace, lowercasing only ASCII letters."""
    return re.findall(r"[^ \t-\r]+", (text or "").encode().lower().decode())


def sample_rows(table: str, scale: str = "sf0.01") -> list[dict]:
    """Read a sample table as a list of dicts."""
    return pq.read_table(f"{data_dir(scale)}/{table}.parquet").to_pylist()


def collect_by_doc_id(df: DataFrame) -> dict[int, dict]:
    """Collect rows into a dict keyed by ``doc_id``, asserting that the ids are unique."""
    rows = df.toArrow().to_pylist()
    assert len({row["doc_id"] for row in rows}) == len(rows)
    return {row["doc_id"]: row for row in rows}


def tokenizer_file(name: str = "byte_bpe_50k.json") -> Path:
    """Return the path to a public tokenizer file in ``TOKENIZER_DIR``."""
    return Path(os.environ["TOKENIZER_DIR"]) / name


@cache
def reference_tokenizer() -> Tokenizer:
    """Load the default tokenizer with the ``tokenizers`` library."""
    return Tokenizer.from_file(str(tokenizer_file()))


def reference_token_ids(text: str | None) -> list[int]:
    """Return the reference tokenizer's ids for ``text``, encoded without chunking."""
    return reference_tokenizer().encode(text or "", add_special_tokens=False).ids
