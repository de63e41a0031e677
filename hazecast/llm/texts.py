"""Text helpers shared by the operators: content hashing and two word tokenization schemes."""

import re
import string
import unicodedata

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    regexp_count,
    sha2,
    unhex,
)

# Matches a sequence of anything but ASCII whitespace. ``bytes.split`` yields the same words.
WORD = r"[^\x20\x09-\x0D]+"

_ASCII_PUNCTUATION = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)
_OTHER_PUNCTUATION = re.compile(r"[^\x00-\x7f\w]+")
# Thai, kana and Han characters, which are written without spaces between the words.
_UNSPACED_SCRIPTS = re.compile(r"[\u0e00-\u0e7f\u3040-\u30ff\u3400-\u9fff]")


def text_or_empty(column: str = "text") -> Column:
    return coalesce(col(column), lit(""))


def readable_text() -> Column:
    """Return text that Python can decode: empty if null, with invalid UTF-8 replaced."""
    return make_valid_utf8(text_or_empty())


def text_digest() -> Column:
    """Return the text's 32-byte SHA-256 digest, treating null as empty."""
    return unhex(sha2(text_or_empty(), 256))


def word_count(column: str = "text") -> Column:
    """Count the :data:`WORD` matches, returning 0 for null text."""
    return regexp_count(text_or_empty(column), lit(WORD)).cast("bigint")


def plain_words(text: str) -> list[bytes]:
    """Tokenize ``text`` into NFKC-normalized, case-folded UTF-8 words without punctuation.

    In scripts without spaces, every character is a word.
    """
    if not text.isascii():
        text = unicodedata.normalize("NFKC", text).casefold()
        text = _UNSPACED_SCRIPTS.sub(r" \g<0> ", _OTHER_PUNCTUATION.sub(" ", text))
    return text.encode().lower().translate(_ASCII_PUNCTUATION).split()
