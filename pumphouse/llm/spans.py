"""Finding and replacing spans of a text with SQL functions alone.

Positions count code points from 0, and ends are exclusive. The expressions work within a row, and
their time stays close to linear in the text even where it holds very many spans.
"""

import codecs
import operator
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_CONTEXT_CHARS = 48
_SCAN_BLOCK = 256


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, with the value computed once however often the body uses it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """The running sum or maximum of non-negative integers.

    Appending copies an array, so the values are scanned in blocks, after a scan of the blocks.
    """

    def scan(block: Column, first: Column) -> Column:
        return F.aggregate(
            block,
            F.array(first),
            lambda so_far, value: F.array_append(
                so_far, combine(F.element_at(so_far, -1), value)
            ),
        )

    def in_blocks(whole: Column) -> Column:
        firsts = F.sequence(
            F.lit(1), F.greatest(F.size(whole), F.lit(1)), F.lit(_SCAN_BLOCK)
        )
        return F.transform(firsts, lambda first: F.slice(whole, first, _SCAN_BLOCK))

    def scan_blocks(blocks: Column) -> Column:
        totals = F.transform(
            blocks,
            lambda block: F.aggregate(block, F.lit(0), lambda a, b: combine(a, b)),
        )
        bases = F.slice(scan(totals, F.lit(0)), 1, F.size(blocks))
        scans = F.zip_with(blocks, bases, scan)
        return F.flatten(F.transform(scans, lambda one: F.slice(one, 2, _SCAN_BLOCK)))

    return let(let(values, in_blocks), scan_blocks)


def matches(text: Column, pattern: str) -> Column:
    """The leftmost matches that do not overlap, for a pattern that never matches emptily.

    Each has its ``value``, ``start`` and ``end``, and a little of the text ``before`` and
    ``after``.
    """

    def located(values: Column, gaps: Column) -> Column:
        steps = F.transform(
            values, lambda value, n: F.length(gaps[n]) + F.length(value)
        )
        return F.transform(
            prefix_scan(steps, operator.add),
            lambda end, n: F.struct(
                values[n].alias("value"),
                (end - F.length(values[n])).alias("start"),
                end.alias("end"),
                F.right(gaps[n], F.lit(_CONTEXT_CHARS)).alias("before"),
                F.left(gaps[n + 1], F.lit(_CONTEXT_CHARS)).alias("after"),
            ),
        )

    def with_gaps(values: Column) -> Column:
        gaps = F.when(F.size(values) > 0, F.split(text, pattern))
        return let(gaps, lambda bound: located(values, bound))

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), with_gaps)


def replace_spans(
    text: Column, spans: Column, marker: Callable[[Column], Column]
) -> Column:
    """The text with a marker in place of each span, given in order of ``start``.

    Spans that overlap share the marker of the first. The text is cut as UTF-32, in which finding a
    position does not take a scan from the start.
    """

    def rebuilt(wide: Column, reached: Column) -> Column:
        def between(start: Column, end: Column) -> Column:
            piece = F.substring(wide, 4 * start + 1, 4 * (end - start))
            return F.decode(F.concat(F.lit(codecs.BOM_UTF32_BE), piece), "UTF-32")

        def up_to(span: Column, n: Column) -> Column:
            piece = F.concat(between(reached[n], span["start"]), marker(span))
            return F.when(span["start"] >= reached[n], piece)

        tail = between(F.element_at(reached, -1), F.length(text))
        return F.concat(F.array_join(F.transform(spans, up_to), ""), tail)

    ends = F.array_prepend(prefix_scan(spans["end"], F.greatest), 0)
    encoded = F.encode(text, "UTF-32")
    replaced = let(
        encoded, lambda wide: let(ends, lambda reached: rebuilt(wide, reached))
    )
    return F.when(F.size(spans) > 0, replaced).otherwise(text)
