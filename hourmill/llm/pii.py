"""Detect personally identifiable information (PII) using only built-in Spark functions.

A regular expression finds candidate spans, a checksum or format check validates each one, and
nearby keywords raise or lower its confidence score.
"""

import operator
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourmill.functions.lambdas import let
from hourmill.llm.frames import select_id_and_text
from hourmill.llm.spans import exclusive_scan

CHARS_BEFORE, CHARS_AFTER = 40, 20
CONTEXT_SCORE_STEP = 0.35


@dataclass(frozen=True)
class Recognizer:
    """Detection rule for one kind of PII. ``pattern`` is a Java regex with no empty matches.

    A validated match starts at ``score``, gains ``CONTEXT_SCORE_STEP`` near a ``supporting``
    keyword and loses the same amount near an ``opposing`` one. It is reported if it scores at least
    ``min_score``. ``clue`` is a cheap prefilter that must accept every text with a valid match.
    """

    kind: str
    pattern: str
    clue: Callable[[Column], Column]
    confirm: Callable[[Column], Column]
    score: float
    supporting: Sequence[str]
    opposing: Sequence[str] = ()
    min_score: float = 0.0


def _extract_digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]+", "")


def passes_luhn(digits: Column) -> Column:
    """Check whether a digit string ends in a valid Luhn check digit."""

    def weight_digit(digit: Column, position: Column) -> Column:
        value = (F.ascii(digit) - ord("0")) * (1 + position % 2)
        return F.when(value > 9, value - 9).otherwise(value)

    weighted_digits = F.transform(F.split(F.reverse(digits), ""), weight_digit)
    return (
        F.aggregate(weighted_digits, F.lit(0), lambda acc, value: acc + value) % 10 == 0
    )


def passes_mod_97(account: Column) -> Column:
    """Check whether an uppercase alphanumeric account number has valid ISO 13616 check digits."""

    def update_remainder(remainder: Column, char: Column) -> Column:
        value = F.conv(char, 36, 10).cast("int")
        return (remainder * F.when(value > 9, 100).otherwise(10) + value) % 97

    rotated = F.concat(F.substr(account, F.lit(5)), F.left(account, F.lit(4)))
    return F.aggregate(F.split(rotated, ""), F.lit(0), update_remainder) == 1


def _is_ipv4_address(match: Column) -> Column:
    return F.forall(F.split(match, r"\."), lambda octet: octet.try_cast("int") <= 255)


def _is_card_number(match: Column) -> Column:
    return let(
        _extract_digits(match), lambda d: F.length(d).between(12, 19) & passes_luhn(d)
    )


def _is_iban(match: Column) -> Column:
    normalized = F.replace(match, F.lit(" "))
    return let(
        normalized, lambda iban: F.length(iban).between(15, 34) & passes_mod_97(iban)
    )


def _has_digit(text: Column) -> Column:
    return text.rlike("[0-9]")


# The lookbehinds and possessive quantifiers do not change what matches. They keep matching time
# linear and stack depth constant on long runs of letters or digits.
BASE_RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        clue=lambda text: text.contains("@"),
        confirm=lambda match: F.lit(True),
        score=0.65,
        supporting=(
            "email",
            "e-mail",
            "mail",
            "mailto",
            "contact",
            "courriel",
            "correo",
        ),
        opposing=("git", "ssh", "scp", "npm"),
    ),
    Recognizer(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        clue=_has_digit,
        confirm=_is_ipv4_address,
        score=0.5,
        supporting=("ip", "address", "host", "server", "client", "adresse"),
        opposing=("version", "release", "section", "build"),
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        clue=_has_digit,
        confirm=_is_card_number,
        score=0.6,
        supporting=(
            "card",
            "credit",
            "debit",
            "visa",
            "mastercard",
            "karte",
            "carte",
            "tarjeta",
        ),
        opposing=("isbn", "order", "tracking", "serial", "imei"),
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        clue=lambda text: text.contains("+"),
        confirm=lambda match: F.length(_extract_digits(match)).between(9, 15),
        score=0.55,
        supporting=(
            "phone",
            "tel",
            "call",
            "mobile",
            "fax",
            "telefon",
            "téléphone",
            "teléfono",
        ),
        opposing=("total", "balance", "offset"),
    ),
)

# Of these, only the IBAN check is strong enough to report a match without a supporting keyword.
EXTENDED_RECOGNIZERS = (
    Recognizer(
        "iban",
        r"[A-Z](?<![A-Za-z0-9].)[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
        clue=_has_digit,
        confirm=_is_iban,
        score=0.65,
        supporting=("iban", "account", "bank", "transfer", "konto", "compte", "cuenta"),
        min_score=0.5,
    ),
    Recognizer(
        "ssn",
        r"[0-9](?<![0-9-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        clue=lambda text: text.contains("-"),
        confirm=lambda match: ~match.rlike("^(?:000|666|9)|-00-|0000$"),
        score=0.3,
        supporting=("ssn", "social security", "taxpayer"),
        opposing=("part", "order", "serial"),
        min_score=0.5,
    ),
    Recognizer(
        "local_phone",
        r"[(0-9](?<![(0-9+.-].)(?<![0-9] .)[0-9]{2,3}\)?[ .-][0-9]{3}[.-][0-9]{4}(?![0-9-])",
        clue=_has_digit,
        confirm=lambda match: _extract_digits(match).rlike("^[2-9][0-9]{9}$"),
        score=0.3,
        supporting=("phone", "tel", "call", "mobile", "fax"),
        opposing=("part", "order", "serial"),
        min_score=0.5,
    ),
)

RECOGNIZERS = BASE_RECOGNIZERS + EXTENDED_RECOGNIZERS


def _keyword_indicator(context: Column, keywords: Sequence[str]) -> Column:
    if not keywords:
        return F.lit(0)
    return context.rlike(
        rf"(?iu)(?<!\pL)(?:{'|'.join(map(re.escape, keywords))})(?!\pL)"
    ).cast("int")


def _score_match(recognizer: Recognizer, before: Column, after: Column) -> Column:
    def adjust_score(context: Column) -> Column:
        sign = _keyword_indicator(context, recognizer.supporting) - _keyword_indicator(
            context, recognizer.opposing
        )
        score = F.round(recognizer.score + CONTEXT_SCORE_STEP * sign, 4)
        return F.greatest(F.least(score, F.lit(1.0)), F.lit(0.0))

    context_parts = F.right(before, F.lit(CHARS_BEFORE)), F.left(
        after, F.lit(CHARS_AFTER)
    )
    return let(F.concat_ws(" ", *context_parts), adjust_score)


def _find_recognizer_spans(text: Column, recognizer: Recognizer, rank: int) -> Column:
    """Return the validated, scored spans for one recognizer.

    Spark does not report match offsets, so they are derived from the lengths of matches and gaps.
    """

    def build_spans(parts: Column) -> Column:
        matches, gaps = parts["matches"], parts["gaps"]

        def build_span(offset: Column, i: Column) -> Column:
            start = offset + F.length(gaps[i])
            fields = F.struct(
                start.alias("start"),
                F.lit(rank).alias("rank"),
                (start + F.length(matches[i])).alias("end"),
                _score_match(recognizer, gaps[i], gaps[i + 1]).alias("score"),
            )
            return F.when(recognizer.confirm(matches[i]), fields)

        lengths = F.transform(
            matches, lambda match, i: F.length(gaps[i]) + F.length(match)
        )
        spans = F.transform(exclusive_scan(lengths, operator.add), build_span)
        return F.filter(spans, lambda span: span["score"] >= recognizer.min_score)

    def build_spans_if_matched(matches: Column) -> Column:
        parts = F.struct(
            matches.alias("matches"), F.split(text, recognizer.pattern).alias("gaps")
        )
        return F.when(F.size(matches) > 0, let(parts, build_spans))

    matches = F.regexp_extract_all(text, F.lit(recognizer.pattern), 0)
    return F.coalesce(
        F.when(recognizer.clue(text), let(matches, build_spans_if_matched)), F.array()
    )


def find_pii_spans(
    text: Column, recognizers: Sequence[Recognizer] = RECOGNIZERS
) -> Column:
    """Return the scored PII spans in ``text``, sorted by start offset and then recognizer order."""
    kinds = F.lit([recognizer.kind for recognizer in recognizers])
    spans = F.concat(
        *(
            _find_recognizer_spans(text, recognizer, rank)
            for rank, recognizer in enumerate(recognizers)
        )
    )

    def label_span(span: Column) -> Column:
        fields = (span[name].alias(name) for name in ("start", "end", "score"))
        return F.struct(kinds[span["rank"]].alias("kind"), *fields)

    return F.transform(F.sort_array(spans), label_span)


def find_pii(
    docs: DataFrame, recognizers: Sequence[Recognizer] = RECOGNIZERS
) -> DataFrame:
    """Return ``doc_id``, ``text`` and the PII ``spans`` for every row, without a shuffle.

    Each recognizer finds the leftmost non-overlapping matches. A match that fails validation is
    dropped, and its substrings are not retried. Spans of different kinds may overlap. The context
    window stops at adjacent matches of the same kind. Use ``spans.redact`` to mask the results.

    Null text is treated as empty and has no spans. Null and duplicate ids are passed through.
    """
    return select_id_and_text(docs).withColumn(
        "spans", find_pii_spans(F.col("text"), recognizers)
    )
