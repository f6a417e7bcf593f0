"""Column expressions that split text into tokens and hash tokens to buckets.

All of them are built-in Spark expressions (JVM regular expressions and
higher-order array functions), so they run inside whole-stage code
generation with no Python in the task.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The JVM's whitespace class: space, tab, line feed, vertical tab, form feed, carriage return.
WHITESPACE = "[ \\t\\n\\u000B\\f\\r]"
# The default separator of regex tokenisation: the ASCII non-word class.
NON_WORD = "\\W"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_keeping_inner(text: Column, separator: str) -> Column:
    """Split at every match of ``separator`` as the JVM's ``String.split`` does.

    Empty tokens before or between separators stay and trailing ones go, so
    the empty text gives ``[""]`` and text made only of separators gives ``[]``.
    Null text gives null.
    """
    stripped = F.regexp_replace(text, f"(?:{separator})+\\z", "")
    return (F.when(text.isNull(), F.lit(None))
            .when((F.length(stripped) == 0) & (F.length(text) > 0), F.array().cast("array<string>"))
            .otherwise(F.split(stripped, separator, -1)))


def split_words(c) -> Column:
    """Split at each single space, keeping case (line streams and word vectors)."""
    return split_keeping_inner(_col(c), " ")


def tokenize(c) -> Column:
    """Lower-case, then split at every whitespace character."""
    return split_keeping_inner(F.lower(_col(c)), WHITESPACE)


def regex_tokenize(c, pattern: str = NON_WORD) -> Column:
    """Lower-case, split on ``pattern`` and drop every empty token."""
    return F.array_remove(F.split(F.lower(_col(c)), pattern, -1), "")


def remove_words(tokens, words) -> Column:
    """Drop the tokens equal to one of ``words``, ignoring case; order and repeats stay."""
    lowered = F.array(*[F.lit(w.lower()) for w in words])
    return F.filter(_col(tokens), lambda t: ~F.array_contains(lowered, F.lower(t)))


def hash_bucket(token, num_buckets: int) -> Column:
    """Bucket of a token: Spark's 32-bit Murmur3 hash (seed 42), taken non-negative mod n."""
    return F.pmod(F.hash(_col(token)), F.lit(int(num_buckets)))
