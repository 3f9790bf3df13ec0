"""Column expressions over spans: arrays of structs with ``kind``, ``start`` and ``end``.

Positions are zero-based code point offsets, and the end is exclusive.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from hourmill.functions.lambdas import let

_SCAN_BLOCK_SIZE = 256


def exclusive_scan(
    values: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Compute the exclusive prefix scan of an integer array, starting from 0.

    ``combine`` must be associative. Appending to an array copies it, so the scan runs in blocks
    to stay cheap on long arrays.
    """

    def scan(array: Column, initial: Column) -> Column:
        def accumulate(acc: Column, value: Column) -> Column:
            return F.concat(acc, F.array(combine(F.element_at(acc, -1), value)))

        return F.slice(
            F.aggregate(array, F.array(initial), accumulate), 1, F.size(array)
        )

    def split_into_blocks(array: Column) -> Column:
        starts = F.sequence(
            F.lit(1), F.greatest(F.size(array), F.lit(1)), F.lit(_SCAN_BLOCK_SIZE)
        )
        return F.transform(
            starts, lambda start: F.slice(array, start, _SCAN_BLOCK_SIZE)
        )

    def scan_blocks(blocks: Column) -> Column:
        totals = F.transform(
            blocks, lambda block: F.aggregate(block, F.lit(0), combine)
        )
        return F.flatten(F.zip_with(blocks, scan(totals, F.lit(0)), scan))

    return let(let(values, split_into_blocks), scan_blocks)


def format_spans(spans: Column) -> Column:
    """Format spans as comma-separated ``kind:start:end`` items."""
    items = F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
    )
    return F.array_join(items, ",")


def redact(text: Column, spans: Column) -> Column:
    """Replace each span in ``text`` with ``[KIND]``. Spans must be sorted by start.

    Overlapping spans are merged and labelled with the kind of the first.
    """

    def replace_spans(parts: Column) -> Column:
        def substring(start: Column, end: Column) -> Column:
            return F.array_join(F.slice(parts["chars"], start + 1, end - start), "")

        def render_segment(span: Column, prev_end: Column) -> Column:
            tag = F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))
            return F.when(
                span["start"] >= prev_end,
                F.concat(substring(prev_end, span["start"]), tag),
            )

        segments = F.zip_with(
            spans,
            exclusive_scan(parts["ends"], lambda a, b: F.greatest(a, b)),
            render_segment,
        )
        suffix = substring(F.array_max(parts["ends"]), F.size(parts["chars"]))
        return F.concat(F.array_join(segments, ""), suffix)

    parts = F.struct(F.split(text, "").alias("chars"), spans["end"].alias("ends"))
    return F.when(F.size(spans) > 0, let(parts, replace_spans)).otherwise(text)
