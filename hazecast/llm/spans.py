"""Find and replace text spans using only built-in Spark functions.

A span's ``start`` and ``end`` are zero-based code point offsets, and ``end`` is exclusive.
"""

from collections.abc import Callable, Iterable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_join,
    array_max,
    array_sort,
    coalesce,
    col,
    concat,
    decode,
    element_at,
    encode,
    flatten,
    greatest,
    length,
    lit,
    regexp_extract_all,
    sequence,
    size,
    split,
    struct,
    substring,
    transform,
    upper,
    when,
    zip_with,
)

from hazecast.llm.texts import text_or_empty

_STRIDE = 256
_BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if ``body`` uses it in a loop."""
    return transform(array(value), lambda bound: body(bound))[0]


def exclusive_scan(
    values: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Compute the exclusive prefix scan of the integer ``values`` with ``combine``, starting at 0.

    Appending to an array copies it, so the scan runs in chunks to stay fast on long arrays.
    ``combine`` must be associative, with 0 as its identity element.
    """

    def fold(numbers: Column) -> Column:
        return aggregate(numbers, lit(0), combine)

    def scan(numbers: Column, initial: Column) -> Column:
        prefixes = aggregate(
            numbers,
            array(initial).cast("array<int>"),
            lambda acc, x: array_append(acc, combine(element_at(acc, -1), x)),
        )
        return F.slice(prefixes, 1, size(numbers))

    def split_into_chunks(numbers: Column) -> Column:
        starts = sequence(lit(1), greatest(size(numbers), lit(1)), lit(_STRIDE))
        return transform(starts, lambda start: F.slice(numbers, start, _STRIDE))

    def scan_chunks(chunks: Column) -> Column:
        def scan_from_totals(totals: Column) -> Column:
            return transform(
                chunks, lambda chunk, i: scan(chunk, fold(F.slice(totals, 1, i)))
            )

        return let(transform(chunks, fold), scan_from_totals)

    return flatten(let(let(values, split_into_chunks), scan_chunks))


def contains_any(text: Column, substrings: Sequence[str]) -> Column:
    """Return whether ``text`` contains any of the literal ``substrings``; true if none are given."""
    return reduce(or_, map(text.contains, substrings)) if substrings else lit(True)


def regex_spans(text: Column, searches: Sequence[tuple[str, Column]]) -> Column:
    """Return each search's leftmost non-overlapping matches, ordered by search and then by start.

    A search pairs a Java regex that never matches the empty string with a cheap prefilter that must
    be true for it to match. Matches are structs of ``search`` (a zero-based index), ``value``,
    ``start`` and ``end``. Offsets are derived from the lengths of the matches and the gaps between.
    """

    def split_on_pattern(pattern: str, prefilter: Column) -> Column:
        def with_gaps(matches: Column) -> Column:
            parts = struct(matches.alias("matches"), split(text, pattern).alias("gaps"))
            return when(size(matches) > 0, parts)

        return when(
            prefilter, let(regexp_extract_all(text, lit(pattern), 0), with_gaps)
        )

    def locate_matches(parts: Column, search_idx: Column) -> Column:
        matches, gaps = parts["matches"], parts["gaps"]

        def to_span(offset: Column, i: Column) -> Column:
            start = offset + length(gaps[i])
            end = start + length(matches[i])
            return named_struct(
                search=search_idx, value=matches[i], start=start, end=end
            )

        lengths = transform(matches, lambda match, i: length(gaps[i]) + length(match))
        return when(
            parts.isNotNull(),
            transform(exclusive_scan(lengths, lambda a, b: a + b), to_span),
        )

    spans_by_search = transform(
        array(*(split_on_pattern(*search) for search in searches)), locate_matches
    )
    return flatten(array_compact(spans_by_search))


def select_by_search(match: Column, choices: Iterable[Column]) -> Column:
    """Return the choice at the search index of ``match``, without evaluating the others."""
    return coalesce(
        *(when(match["search"] == i, choice) for i, choice in enumerate(choices))
    )


def named_struct(**fields: Column) -> Column:
    return struct(*(value.alias(name) for name, value in fields.items()))


def with_excerpts(
    text: Column, body: Callable[[Callable[[Column, Column], Column]], Column]
) -> Column:
    """Return ``body(excerpt)``, where ``excerpt(start, end)`` slices ``text`` by random access."""

    def make_slicer(utf32: Column) -> Callable[[Column, Column], Column]:
        def excerpt(start: Column, end: Column) -> Column:
            start = greatest(start, lit(0))
            span_bytes = substring(
                utf32, 4 * start + 1, 4 * greatest(end - start, lit(0))
            )
            return decode(concat(lit(_BYTE_ORDER_MARK), span_bytes), "UTF-32")

        return excerpt

    return let(encode(text, "UTF-32"), lambda utf32: body(make_slicer(utf32)))


def redact(spans: Column, column: str = "text") -> Column:
    """Replace each span in the text with a placeholder for its ``kind``, such as ``[EMAIL]``.

    Overlapping spans merge into one placeholder, chosen by earliest start, then longest span, then
    kind in alphabetical order. Text without spans is returned unchanged, even if null.
    """
    text = text_or_empty(column)
    sorted_spans = array_sort(
        transform(
            spans,
            lambda span: named_struct(
                start=span.start, longest_first=-span.end, kind=span.kind
            ),
        )
    )

    def replace_spans(excerpt: Callable[[Column, Column], Column]) -> Column:
        def render_span(span: Column, cursor: Column) -> Column:
            placeholder = concat(lit("["), upper(span["kind"]), lit("]"))
            return when(
                span["start"] >= cursor,
                concat(excerpt(cursor, span["start"]), placeholder),
            )

        def build_parts(ordered: Column) -> Column:
            ends = transform(ordered, lambda span: -span["longest_first"])
            return zip_with(
                ordered, exclusive_scan(ends, lambda a, b: greatest(a, b)), render_span
            )

        suffix = excerpt(array_max(spans["end"]), length(text))
        return concat(array_join(let(sorted_spans, build_parts), ""), suffix)

    return when(size(spans) > 0, with_excerpts(text, replace_spans)).otherwise(
        col(column)
    )
