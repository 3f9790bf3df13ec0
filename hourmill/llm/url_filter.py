"""Allow or block URLs using a broadcast trie of reversed host labels and path segments."""

import string
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourmill.llm.frames import sanitize_text

ALLOW, BLOCK = "allow", "block"
MAX_RULE_CHARS = 20_000_000

# A node maps a host label or path segment to a child node. Neither can contain a slash, so these
# keys are safe to reserve for a host's path trie and for rules that end inside the next segment.
_PATHS, _ENDINGS = "/", "//"
_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_DECISION = pa.struct({"rule": pa.string(), "verdict": pa.string()})


class UrlRule(NamedTuple):
    """An allow or block rule for a host and its subdomains, limited to the prefix ``path``."""

    verdict: str
    host: str
    path: str = ""


def _build_trie(rules: Sequence[UrlRule]) -> dict:
    """Build a trie of ``(length, verdict, text)`` entries; the greatest entry takes precedence."""
    if sum(len(rule.host) + len(rule.path) for rule in rules) > MAX_RULE_CHARS:
        raise ValueError(
            f"the rules exceed the {MAX_RULE_CHARS} characters that are broadcast"
        )
    root = {}
    for verdict, host, path in rules:
        if (
            verdict not in (ALLOW, BLOCK)
            or not host
            or "/" in host
            or path[:1] not in ("", "/")
        ):
            raise ValueError(f"not a rule: {verdict} {host} {path}")
        node, host = root, host.translate(_LOWER_CASE)
        *segments, last_segment = path.split("/")
        for key in [
            *reversed(host.split(".")),
            _PATHS,
            *segments,
            _ENDINGS,
            len(last_segment),
        ]:
            node = node.setdefault(key, {})
        node[last_segment] = max(
            node.get(last_segment, ()), (len(host + path), verdict, host + path)
        )
    return root


def _matching_path_rules(node: dict | None, segments: list[str]) -> Iterator[tuple]:
    for segment in segments:
        if node is None:
            return
        for length, rules_by_prefix in node.get(_ENDINGS, {}).items():
            if entry := rules_by_prefix.get(segment[:length]):
                yield entry
        node = node.get(segment)


def _matching_rules(node: dict, host: str, path: str) -> Iterator[tuple]:
    segments = path.split("/")
    for label in reversed(host.split(".")):
        if (node := node.get(label)) is None:
            return
        yield from _matching_path_rules(node.get(_PATHS), segments)


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    default: str = ALLOW,
    id_column: str = "page_id",
) -> DataFrame:
    """Return the id, ``host``, ``path``, matched ``rule`` and ``verdict`` for each row's ``url``.

    The host runs from the first ``://`` to ``/``, ``?`` or ``#``, with ASCII letters lowercased,
    and includes any port or user name. The path continues up to ``?`` or ``#``. The longest
    matching rule applies, and block takes precedence over allow on ties. If no rule matches,
    ``rule`` is null and the verdict is ``default``.

    A null URL or one without ``://`` has an empty host and path, and matches no rule. Null and
    duplicate ids are passed through. No shuffle is required.
    """
    trie = pages.sparkSession.sparkContext.broadcast(_build_trie(rules))

    @F.arrow_udf("rule string, verdict string")
    def apply_rules(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        host_paths = zip(hosts.to_pylist(), paths.to_pylist(), strict=True)
        matches = (
            max(_matching_rules(trie.value, *pair), default=(0, default, None))
            for pair in host_paths
        )
        return pa.array([(rule, verdict) for _, verdict, rule in matches], _DECISION)

    url = sanitize_text("url")
    host = F.regexp_extract(url, _HOST_AND_PATH, 1)
    parsed = pages.select(
        id_column,
        F.translate(host, string.ascii_uppercase, string.ascii_lowercase).alias("host"),
        F.regexp_extract(url, _HOST_AND_PATH, 2).alias("path"),
    )
    return parsed.withColumn("decision", apply_rules("host", "path")).select(
        *parsed.columns, "decision.*"
    )
