"""Finding, thinning and redacting spans of a text with built-in functions only.

A span is a struct with at least ``kind``, ``start`` and ``end``. Positions count code points from
0, and the end is exclusive. All steps stay within the row and take time near linear in its length.
"""

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_prepend,
    coalesce,
    col,
    concat,
    decode,
    element_at,
    encode,
    greatest,
    left,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    right,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    upper,
    when,
)

from pulsecard.llm.expressions import let, prefix_scan
from pulsecard.llm.rows import text_of

CONTEXT_CHARS = 40


@dataclass(frozen=True)
class SpanGenerator:
    """Proposes the leftmost non-overlapping matches of a regular expression.

    Attributes:
        lead: What must stand before a match without being part of its span.
        needs: A cheap pattern without which a text cannot match.
        certain: Tells from a match whether it stands whatever a model says.
    """

    kind: str
    pattern: str
    lead: str = ""
    needs: str = ""
    certain: Callable[[Column], Column] = lambda value: lit(False)


def find_candidate_spans(
    text: Column,
    generators: Sequence[SpanGenerator],
    features: Callable[[Column], Sequence[Column]],
) -> Column:
    """All generators' spans, each with ``certain`` and an array of ``features``.

    ``features`` is given the ``kind``, the ``value``, and the text ``before`` and ``after`` in
    lower case, which reaches at most to the same generator's neighbouring match.
    """

    def describe(match: Column) -> Column:
        numbers = array(*(feature.cast("double") for feature in features(match)))
        kept = (match[name].alias(name) for name in ("kind", "start", "end", "certain"))
        return struct(*kept, numbers.alias("features"))

    matches = let(
        text, lambda bound: concat(*(_find_matches(bound, each) for each in generators))
    )
    return transform(matches, describe)


def drop_nested_spans(spans: Column) -> Column:
    """The spans in text order, less those that lie within another and are not certain."""

    def thin(ordered: Column, reached: Column) -> Column:
        return F.filter(
            ordered, lambda span, at: span["certain"] | (span["end"] > reached[at])
        )

    return _sweep_spans(spans, thin)


def redact_spans(
    find: Callable[..., DataFrame], text: str, length: str | None
) -> DataFrame:
    """The rows of ``find(output=...)``, with each span that it adds replaced by ``[KIND]``.

    Spans that overlap share the first one's mark. The column ``length``, if one is named, is
    counted anew. Rows without spans stay exactly as they are.
    """
    spans = f"spans_{uuid4().hex}"
    changes = {text: _replace_spans_with_tags(text_of(text), col(spans))}
    if length:
        changes[length] = F.length(text)
    rows = find(output=spans)
    for name, value in changes.items():
        rows = rows.withColumn(name, when(size(spans) > 0, value).otherwise(col(name)))
    return rows.drop(spans)


def _replace_spans_with_tags(text: Column, spans: Column) -> Column:
    def rebuild(wide: Column, ordered: Column, reached: Column) -> Column:
        def between(start: Column, end: Column) -> Column:
            # Fixed-width characters can be cut anywhere without counting from the start.
            piece = substring(wide, 4 * start + 1, 4 * (end - start))
            return decode(concat(lit("\ufeff".encode("utf-32-be")), piece), "UTF-32")

        def up_to(span: Column, at: Column) -> Column:
            mark = concat(lit("["), upper(span["kind"]), lit("]"))
            apart = span["start"] >= reached[at]
            return when(apart, concat(between(reached[at], span["start"]), mark))

        rest = between(element_at(reached, -1), (F.length(wide) / 4).cast("int"))
        return concat(array_join(transform(ordered, up_to), ""), rest)

    def replace(ordered: Column, reached: Column) -> Column:
        return let(encode(text, "UTF-32"), lambda wide: rebuild(wide, ordered, reached))

    return _sweep_spans(spans, replace)


def _find_matches(text: Column, generator: SpanGenerator) -> Column:
    whole = (
        f"(?:{generator.lead})(?:{generator.pattern})"
        if generator.lead
        else generator.pattern
    )

    def locate(found: Column, gaps: Column) -> Column:
        def describe(end: Column, at: Column) -> Column:
            lead = regexp_extract(found[at], f"^(?:{generator.lead})", 0)
            value = substr(found[at], F.length(lead) + 1)
            return struct(
                lit(generator.kind).alias("kind"),
                (end - F.length(value)).alias("start"),
                end.alias("end"),
                generator.certain(value).alias("certain"),
                value.alias("value"),
                lower(right(concat(gaps[at], lead), lit(CONTEXT_CHARS))).alias(
                    "before"
                ),
                lower(left(gaps[at + 1], lit(CONTEXT_CHARS))).alias("after"),
            )

        advances = transform(
            found, lambda match, at: F.length(gaps[at]) + F.length(match)
        )
        return transform(prefix_scan(advances, operator.add), describe)

    def located(found: Column) -> Column:
        return when(
            size(found) > 0, let(split(text, whole), lambda it: locate(found, it))
        )

    searched = let(regexp_extract_all(text, lit(whole), 0), located)
    return coalesce(when(text.rlike(generator.needs), searched), array())


def _sweep_spans(spans: Column, use: Callable[[Column, Column], Column]) -> Column:
    """``use`` of the spans by start, longest first, and of how far the first 0, 1, 2 ... reach."""

    def keyed(span: Column, at: Column) -> Column:
        return struct(
            span["start"], -span["end"], ~span["certain"], at, span.alias("span")
        )

    def with_reach(ordered: Column) -> Column:
        reached = array_prepend(prefix_scan(ordered["end"], greatest), 0)
        return let(reached, lambda bound: use(ordered, bound))

    return let(sort_array(transform(spans, keyed))["span"], with_reach)
