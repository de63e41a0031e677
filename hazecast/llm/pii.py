"""Detect personal data (PII) in text using only built-in functions, without a shuffle.

A regular expression finds candidate spans, a validator such as a checksum filters them, and context
words raise or lower each span's score. Weak patterns, like nine digits, require supporting context.
"""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    isnotnull,
    least,
    lit,
    size,
    transform,
    when,
)

from hazecast.llm.checksums import digit_count, is_luhn_valid, mod97, routing_checksum
from hazecast.llm.joins import unique_column_name
from hazecast.llm.spans import (
    select_by_search,
    contains_any,
    let,
    named_struct,
    redact,
    regex_spans,
    with_excerpts,
)
from hazecast.llm.texts import text_or_empty

CONTEXT_BOOST = 0.35
CONTEXT_PENALTY = 0.2
# Words suggesting that a nearby number or address is a product code or an example value.
NEGATIVE_CONTEXT_WORDS = (
    "sample",
    "dummy",
    "placeholder",
    "version",
    "order",
    "serial",
    "isbn",
    "sku",
)

_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"


@dataclass(frozen=True)
class Recognizer:
    """Detection rule for one kind of PII.

    Leftmost non-overlapping matches of the Java regex ``pattern`` that pass ``validator`` get the
    base ``score``. ``context`` lists the words that boost it. Every match must contain one of the
    literal ``cues``, if any are given, and a digit if ``numeric`` is set.
    """

    kind: str
    pattern: str
    score: float
    context: tuple[str, ...]
    validator: Callable[[Column], Column] = isnotnull
    cues: tuple[str, ...] = ()
    numeric: bool = True


def _contains_keyword(text: Column, keywords: Sequence[str]) -> Column:
    """Return 1 if ``text`` contains any of ``keywords`` as a whole word, ignoring case, else 0."""
    alternation = "|".join(map(re.escape, keywords)) or "(?!)"
    return text.rlike(rf"(?iu)\b(?:{alternation})\b").cast("int")


def _make_card_validator(
    min_digits: int, max_digits: int
) -> Callable[[Column], Column]:
    return lambda value: digit_count(value).between(
        min_digits, max_digits
    ) & is_luhn_valid(value)


_CARD_WORDS = (
    "card",
    "credit",
    "debit",
    "visa",
    "mastercard",
    "amex",
    "karte",
    "carte",
    "tarjeta",
)
_PHONE_WORDS = (
    "phone",
    "tel",
    "call",
    "mobile",
    "fax",
    "telefon",
    "téléphone",
    "teléfono",
)
# Possessive quantifiers and lookbehinds keep matching linear and avoid stack overflow on long runs.
_DIGIT_GROUPS = r"[0-9](?:[ -]?[0-9])++"

# High-confidence patterns: negative context cannot push them below the default minimum score.
STRONG_RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        0.85,
        ("email", "e-mail", "mail", "contact", "courriel", "correo"),
        cues=("@",),
        numeric=False,
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        0.7,
        ("ip", "address", "host", "client", "server", "login"),
        lambda value: value.rlike(rf"^{_OCTET}\.{_OCTET}\.{_OCTET}\.{_OCTET}$"),
    ),
    Recognizer("card", _DIGIT_GROUPS, 0.8, _CARD_WORDS, _make_card_validator(16, 19)),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        0.7,
        _PHONE_WORDS,
        lambda value: digit_count(value).between(8, 15),
        cues=("+",),
    ),
)
DEFAULT_RECOGNIZERS = (
    *STRONG_RECOGNIZERS,
    Recognizer(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [0-9]{1,3})?)\b",
        0.8,
        ("iban", "account", "bank", "transfer", "konto", "compte", "cuenta"),
        mod97,
    ),
    Recognizer(
        "short_card", _DIGIT_GROUPS, 0.35, _CARD_WORDS, _make_card_validator(13, 15)
    ),
    Recognizer(
        "ssn",
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        0.4,
        ("ssn", "social security", "taxpayer"),
        lambda value: ~value.rlike("^(?:000|666|9)|-00-|-0000"),
    ),
    Recognizer(
        "routing_number",
        r"\b[0-9]{9}\b",
        0.25,
        ("routing", "aba", "bank"),
        routing_checksum,
    ),
    Recognizer(
        "local_phone",
        r"(?<![0-9+-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9-])",
        0.35,
        _PHONE_WORDS,
    ),
)


def find_personal_data(
    documents: DataFrame,
    recognizers: Sequence[Recognizer] = DEFAULT_RECOGNIZERS,
    min_score: float = 0.5,
    context_chars: int = 40,
    output: str = "personal_data",
) -> DataFrame:
    """Add an ``output`` column with the PII spans in ``text`` that score at least ``min_score``.

    Spans are structs of ``kind``, ``start``, ``end`` and ``score``, in the order of ``recognizers``
    and then by start. Spans of different kinds may overlap. The context window extends
    ``context_chars`` characters on either side.

    Each row is processed independently and in full, so duplicate rows and null ids don't matter.
    Null or empty text has no spans. Other columns are preserved, but an existing ``output`` column
    is overwritten. Empty input produces an empty result.
    """
    text = text_or_empty()

    def find_candidates(has_digit: Column) -> Column:
        searches = [
            (
                rule.pattern,
                (has_digit | lit(not rule.numeric)) & contains_any(text, rule.cues),
            )
            for rule in recognizers
        ]
        return regex_spans(text, searches)

    def is_valid(match: Column) -> Column:
        return select_by_search(
            match, (rule.validator(match["value"]) for rule in recognizers)
        )

    def score_match(
        match: Column, excerpt: Callable[[Column, Column], Column]
    ) -> Column:
        start, end = match["start"], match["end"]

        def compute_score(context: Column) -> Column:
            boosted = (
                rule.score + CONTEXT_BOOST * _contains_keyword(context, rule.context)
                for rule in recognizers
            )
            total = select_by_search(
                match, boosted
            ) - CONTEXT_PENALTY * _contains_keyword(context, NEGATIVE_CONTEXT_WORDS)
            return F.round(least(total, lit(1.0)), 2)

        contexts = excerpt(start - context_chars, start), excerpt(
            end, end + context_chars
        )
        kind = lit([rule.kind for rule in recognizers])[match["search"]]
        return named_struct(
            kind=kind,
            start=start,
            end=end,
            score=let(concat_ws(" ", *contexts), compute_score),
        )

    def score_matches(matches: Column) -> Column:
        spans = with_excerpts(
            text,
            lambda excerpt: transform(
                matches, lambda match: score_match(match, excerpt)
            ),
        )
        return when(size(matches) > 0, spans).otherwise(array())

    scored_spans = let(
        F.filter(let(text.rlike("[0-9]"), find_candidates), is_valid), score_matches
    )
    return documents.withColumn(
        output, F.filter(scored_spans, lambda span: span["score"] >= min_score)
    )


def redact_personal_data(
    documents: DataFrame,
    recognizers: Sequence[Recognizer] = DEFAULT_RECOGNIZERS,
    min_score: float = 0.5,
) -> DataFrame:
    """Replace each PII span in ``text`` with its kind, preserving all rows and columns."""
    spans_col = unique_column_name("spans", documents)
    annotated = find_personal_data(documents, recognizers, min_score, output=spans_col)
    return annotated.withColumn("text", redact(col(spans_col))).drop(spans_col)
