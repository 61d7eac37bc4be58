"""Text expressions: lowercasing, word tokens and comma-separated fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Word characters are ASCII letters, digits and underscore; every other
# character (white space, punctuation, non-ASCII letters) separates words.
WORD_CLASS = "[A-Za-z0-9_]"


def lowercase_text(text: Column) -> Column:
    """Lowercase without trimming (locale-independent, Unicode aware)."""
    return F.lower(text)


def tokenize_words(text: Column, keep_empty: bool = True) -> Column:
    """Split already-lowercased text into an array of word tokens.

    Text is cut at every run of non-word characters. With ``keep_empty`` (the
    default) the classic split rules hold: an empty line gives one empty token,
    a line that starts with a separator and holds a word gives a leading empty
    token, and trailing empty pieces are dropped, so a line of separators only
    gives no token at all. A null line gives null.
    """
    words = F.regexp_extract_all(text, F.lit(WORD_CLASS + "+"), 0)
    if not keep_empty:
        return words
    leading_empty = (text == F.lit("")) | (
        # Not by the size of ``words``, for which the line would be cut twice.
        text.rlike(WORD_CLASS) & ~text.rlike("^" + WORD_CLASS)
    )
    return F.when(leading_empty, F.concat(F.array(F.lit("")), words)).otherwise(words)


def split_field(text: Column, index: int, sep: str = ",") -> Column:
    """Field ``index`` of ``text`` split on ``sep`` (no quoting); null past the end."""
    return F.get(F.split(text, sep), index)
