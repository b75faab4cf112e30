"""Column expressions for word statistics.

A token is a maximal run of Unicode letters (category L), Unicode numbers
(category N), underscore and apostrophe. Tokens are lower-cased after they are
found, with Unicode full case mapping: ``İ`` becomes ``i`` plus a combining dot,
which is why lower-casing must come after tokenizing, and a word-final capital
sigma becomes ``ς``. Spark's ``lower`` maps every capital sigma to ``σ``, so the
final-sigma rule is applied first as a rewrite of the line.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Runs of letters, numbers, underscore and apostrophe U+0027.
TOKEN_PATTERN = r"[\p{L}\p{N}_']+"

# Token characters that are case-ignorable (apostrophe and modifier letters),
# and token characters that are cased and not case-ignorable: the rule skips
# ignorable characters before it looks for a cased one. The context is looked
# for only through token characters, so it never crosses a token edge.
_IGNORABLE = r"['\p{Lm}]"
_CASED = r"[\p{L}\p{N}&&[\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase}]&&[^'\p{Lm}]]"
FINAL_SIGMA_PATTERN = rf"({_CASED}{_IGNORABLE}*)Σ(?!{_IGNORABLE}*{_CASED})"


def with_final_sigma(text: Column) -> Column:
    """Rewrite each capital sigma that ends a word to small final sigma."""
    return F.when(
        F.instr(text, "Σ") > 0,
        F.regexp_replace(text, F.lit(FINAL_SIGMA_PATTERN), F.lit("$1ς")),
    ).otherwise(text)


def raw_tokens(text: Column) -> Column:
    """Array of the tokens of a text, left to right, in their original case."""
    return F.regexp_extract_all(with_final_sigma(text), F.lit(TOKEN_PATTERN), 0)


def lower_word(token: Column) -> Column:
    return F.lower(token)


def initial(word: Column) -> Column:
    """First code point of a word."""
    return F.substring(word, 1, 1)


def initial_between(word: Column, lo: str = "a", hi: str = "f") -> Column:
    """True when the word's first code point lies in [lo, hi], by code point."""
    first = initial(word)
    return (first >= F.lit(lo)) & (first <= F.lit(hi))


def format_count(key: Column, n: Column) -> Column:
    """``key: n`` text line for a count row."""
    return F.format_string("%s: %d", key, n)
