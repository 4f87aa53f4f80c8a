"""Built-in expressions on the spans of one text. None shuffles, and none is quadratic in a text's spans.

A span is struct<start, rank, end, kind>: code points from 0 with the end exclusive, and the place of its kind in
the operator's list of kinds. Sorting spans therefore orders them by start and then by kind.
"""

from __future__ import annotations

import operator
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    call_function,
    concat,
    concat_ws,
    get,
    greatest,
    length,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    zip_with,
)

SPANS_TYPE = "array<struct<start int, rank int, end int, kind string>>"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body(value)` with the value computed once, however often and however deep inside lambdas it is used."""
    return transform(array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Each element of an array combined with all before it, in passes that double their reach."""

    def widen(partial: Column, step: Column) -> Column:
        reach = call_function("shiftleft", lit(1), step)
        return transform(
            partial,
            lambda value, at: when(
                at >= reach, combine(value, get(partial, at - reach))
            ).otherwise(value),
        )

    def steps(items: Column) -> Column:
        return sequence(lit(0), log2(greatest(size(items), lit(1))).cast("int"))

    return let(values, lambda items: aggregate(steps(items), items, widen))


def find_regex_matches(text: Column, pattern: str) -> Column:
    """The leftmost non-overlapping matches of a pattern, as struct<start, end, value>."""

    def place(found: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(found))
        ends = prefix_scan(
            zip_with(gaps, found, lambda gap, value: length(gap) + length(value)),
            operator.add,
        )
        placed = zip_with(
            found,
            ends,
            lambda value, end: struct(
                (end - length(value)).alias("start"),
                end.alias("end"),
                value.alias("value"),
            ),
        )
        return when(size(found) > 0, placed).otherwise(array())

    return let(regexp_extract_all(text, lit(pattern), 0), place)


def as_spans(found: Column, rank: int, kind: str) -> Column:
    spans = transform(
        found, lambda match: struct(match["start"], lit(rank), match["end"], lit(kind))
    )
    return spans.cast(SPANS_TYPE)


def running_max_ends(spans: Column) -> Column:
    """For each of some sorted spans, the furthest end before it; and one entry more for the furthest of all."""
    return concat(array(lit(0)), prefix_scan(spans["end"], greatest))


def redact(text: Column, spans: Column) -> Column:
    """The text with each stretch of overlapping sorted spans replaced by its first kind, as in `[email]`."""

    def rebuild(letters: Column, reach: Column) -> Column:
        def between(start: Column, end: Column) -> Column:
            return array_join(F.slice(letters, start + 1, end - start), "")

        def piece(span: Column, at: Column) -> Column:
            replaced = concat(
                between(reach[at], span["start"]), lit("["), span["kind"], lit("]")
            )
            return when(span["start"] >= reach[at], replaced)

        return concat(
            array_join(transform(spans, piece), ""),
            between(reach[size(spans)], size(letters)),
        )

    redacted = let(
        split(text, ""),
        lambda letters: let(
            running_max_ends(spans), lambda reach: rebuild(letters, reach)
        ),
    )
    return when(size(spans) > 0, redacted).otherwise(text)


def spans_to_string(spans: Column) -> Column:
    """Spans as `kind:start:end`, joined by commas."""
    described = transform(
        spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return array_join(described, ",")
