"""Texts rearranged for filling in their middle, against cutting them with a regular expression."""

from __future__ import annotations

import hashlib
import re

from outlay.llm import queries
from outlay.llm.fill_in_middle import fill_in_middle, restored_text
from pyspark.sql import functions as F
from tests.llm.conftest import frame

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def plain_move(doc_id: int | None, text: str | None, seed: int = 42, percent: int = 50) -> tuple:
    text = text or ""
    units = UNIT.findall(text)
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    a, b = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= percent:
        return len(units), "plain", None, None, text
    prefix, middle, suffix = ("".join(x) for x in (units[:a], units[a:b], units[b:]))
    if h[3] % 100 < 80:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_every_text_is_cut_between_its_units(spark, odd_texts):
    more = ["<P>", "a <S> b", "a<\nb>", " lead", "tail \n", "\x1f\x08 \x0e x", "é ü  x", "\x00 a\x00", "😀 😀\t\t😀", "a" * 8, "a " * 8]
    texts = odd_texts + more + ["", None] + more * 5
    docs = frame(spark, texts).withColumn("output", F.lit(1)).union(frame(spark, ["without an id"]).selectExpr("null", "text", "lang", "source", "n_chars", "1"))
    for percent in (50, 100):
        moved = fill_in_middle(docs, percent=percent)
        found = moved.withColumn("restored", restored_text(F.col("form"), F.col("output"))).collect()
        assert len(found) == len(texts) + 1
        for r in found:
            text = "without an id" if r.doc_id is None else texts[r.doc_id] or ""
            assert r[1:6] == plain_move(r.doc_id, text, percent=percent)
            assert r.restored == text
    assert {r.form for r in found} == {"plain", "spm", "psm"}
    assert fill_in_middle(docs.limit(0)).collect() == []


def test_query_returns_digests_of_every_document(spark, data_dir):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").collect()}
    found = queries.fill_in_middle_texts(spark, f"{data_dir}/sf0.001").collect()
    assert len(found) == len(texts)
    for r in found:
        *expected, output = plain_move(r.doc_id, texts[r.doc_id])
        digests = [hashlib.sha256(t.encode()).hexdigest() for t in (output, texts[r.doc_id] or "")]
        assert list(r[1:]) == expected + digests
