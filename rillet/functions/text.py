"""Tokenizing and string expressions, all built-in column functions (no Python per row)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Separator of ASCII words: a run of anything but ASCII letters, digits and underscore.
ASCII_NON_WORD = r"[^A-Za-z0-9_]+"
WHITESPACE_RUN = r"\s+"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ascii_words(text) -> Column:
    """Array of lower-cased ASCII word tokens of ``text``; empty tokens removed, null gives null.

    Non-ASCII letters separate words, so "Who's" gives ``who`` and ``s``.
    """
    parts = F.split(F.lower(_col(text)), ASCII_NON_WORD)
    return F.filter(parts, lambda t: t != F.lit(""))


def split_keep(text, sep: str) -> Column:
    """Split ``text`` on the literal separator ``sep``, keeping pieces as they are, dropping empties."""
    pattern = "".join("\\" + ch if not ch.isalnum() else ch for ch in sep)
    return F.filter(F.split(_col(text), pattern), lambda t: t != F.lit(""))


def whitespace_tokens(text) -> Column:
    """Tokens between runs of white space, as they are (case and punctuation kept)."""
    return F.filter(F.split(_col(text), WHITESPACE_RUN), lambda t: t != F.lit(""))


def tokenize(df: DataFrame, col: str, out: str = "word", mode: str = "ascii_lower",
             sep: str = ",") -> DataFrame:
    """One row per token of ``col``.

    ``mode`` is ``ascii_lower`` (lower-case, split on non-word runs), ``whitespace`` (split on
    white space, tokens kept as they are) or ``separator`` (split on ``sep``, pieces kept).
    """
    if mode == "ascii_lower":
        arr = ascii_words(col)
    elif mode == "whitespace":
        arr = whitespace_tokens(col)
    elif mode == "separator":
        arr = split_keep(col, sep)
    else:
        raise ValueError(f"unknown tokenize mode {mode!r}")
    return df.select("*", F.explode(arr).alias(out))


def parse_delimited(df: DataFrame, col: str, sep: str, ddl: str) -> DataFrame:
    """Typed columns from delimited text lines (comma, tab or space separated) under ``ddl``.

    Fields that do not fit their type become null; the original line is kept as ``line`` so that
    callers can route such rows aside.
    """
    parsed = F.from_csv(F.col(col), ddl, {"sep": sep, "mode": "PERMISSIVE"})
    return df.select(F.col(col).alias("line"), parsed.alias("_p")).select("line", "_p.*")


def tuple_text(*cols) -> Column:
    """Render columns as a tuple line ``(a,b,...)``."""
    return F.concat(F.lit("("), F.concat_ws(",", *[_col(c).cast("string") for c in cols]), F.lit(")"))
