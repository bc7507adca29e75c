"""Locating and replacing stretches of a text with built-in functions, within its own row.

Each of these takes time near to linear in the text, also when it has very many spans.
"""

import functools
import operator
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_BYTE_ORDER_MARK = "\ufeff".encode("utf-32-be")

Slicer = Callable[[Column, Column], Column]


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, with ``value`` computed once however often it is used, in loops too."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """For each element of an array, the associative ``combine`` of it and all before it."""

    def double_reach(partial: Column, reach: Column) -> Column:
        return F.transform(
            partial,
            lambda value, n: F.when(n < reach, value).otherwise(
                combine(partial[n - reach], value)
            ),
        )

    powers = F.expr(f"array({', '.join(str(1 << bit) for bit in range(31))})")
    return let(
        values,
        lambda all_: F.aggregate(
            F.filter(powers, lambda p: p < F.size(all_)), all_, double_reach
        ),
    )


def find_match_spans(
    text: Column, pattern: Column, width: Callable[[Column], Column] = F.length
) -> Column:
    """The leftmost non-overlapping, non-empty matches: ``start``, ``end`` and ``value`` of each.

    Offsets add up the ``width`` of what comes before, by default in code points.
    """

    def locate(found: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(found))
        steps = F.zip_with(gaps, found, lambda gap, value: width(gap) + width(value))
        spans = F.zip_with(
            found,
            prefix_scan(steps, operator.add),
            lambda value, end: F.struct(
                (end - width(value)).alias("start"),
                end.alias("end"),
                value.alias("value"),
            ),
        )
        return F.when(F.size(found) > 0, spans).otherwise(F.array())

    return let(F.regexp_extract_all(text, pattern, 0), locate)


def with_slices(text: Column, body: Callable[[Slicer], Column]) -> Column:
    """Give ``body`` a function from a start and an end, in code points, to that part of ``text``.

    A ``substring`` of UTF-8 walks the text from its beginning; one of UTF-32 goes straight there.
    """

    def part(wide: Column, start: Column, end: Column) -> Column:
        content = F.substring(
            wide, 4 * start + 1, 4 * F.greatest(end - start, F.lit(0))
        )
        return F.decode(F.concat(F.lit(_BYTE_ORDER_MARK), content), "UTF-32")

    return let(
        F.encode(text, "UTF-32"), lambda wide: body(functools.partial(part, wide))
    )


def replace_spans(
    text: Column, spans: Column, replacement: Callable[[Column, Column], Column]
) -> Column:
    """``text`` with each of its ``spans``, sorted by ``start``, replaced.

    ``replacement`` gets a span and how many of its code points no earlier span covers. A span
    that earlier ones cover wholly leaves nothing.
    """

    def rebuild(done: Column, part: Slicer) -> Column:
        def up_to(span: Column, n: Column) -> Column:
            fresh = span["end"] - F.greatest(span["start"], done[n])
            instead = F.when(fresh > 0, replacement(span, fresh)).otherwise("")
            return F.concat(part(done[n], span["start"]), instead)

        rest = part(F.element_at(done, -1), F.length(text))
        return F.concat(F.array_join(F.transform(spans, up_to), ""), rest)

    furthest_before = F.array_prepend(prefix_scan(spans["end"], F.greatest), 0)
    rebuilt = let(
        furthest_before,
        lambda done: with_slices(text, lambda part: rebuild(done, part)),
    )
    return F.when(F.size(spans) > 0, rebuilt).otherwise(text)
