"""Column expressions shared by the operators that stay inside Spark SQL."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, functions as F

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def document_key(doc_id: str = "doc_id", text: str = "text") -> Column:
    """Tells documents apart by id and text; a null id is a value like any other."""
    return F.struct(F.col(doc_id).alias("id"), F.xxhash64(text).alias("hash"), F.length(text).alias("length"))


def bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, even where a lambda in ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def positions(count: Column, first: int = 0) -> Column:
    """``count`` integers from ``first`` on; none if ``count`` isn't positive."""
    return F.when(count > 0, F.sequence(F.lit(first), count + (first - 1))).otherwise(F.array().cast("array<int>"))


def ascii_words(text: Column) -> Column:
    """Runs of 0-9, a-z (A-Z count as a-z) and characters beyond ASCII; none for null."""
    lowered = F.translate(F.coalesce(text, F.lit("")), _UPPER, _UPPER.lower())
    return F.array_remove(F.split(lowered, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")
