"""Keeping one document of each group, and dropping documents with leaked passages."""

from __future__ import annotations

import random

from corpus_pipeline import known_language
from outlay.llm.decontamination import without_leaks
from outlay.llm.near_duplicates import near_duplicate_groups, one_of_each_group
from tests.llm.conftest import frame


def test_one_document_of_each_group_stays(spark, odd_texts):
    docs = frame(spark, odd_texts)
    # Repeated rows, a repeated id with another text, a null id and a clashing column name.
    more = docs.where("doc_id < 12").union(frame(spark, ["a text of its own under an id in use"], 3))
    docs = docs.union(more).union(docs.where("doc_id = 20").selectExpr("null", "text", "lang", "source", "n_chars"))
    docs = docs.withColumnRenamed("source", "key")
    kept = one_of_each_group(docs, 4)
    groups = near_duplicate_groups(docs, 4).where("n_shingles > 0").select("component_id").distinct()
    assert kept.columns == docs.columns
    assert kept.where("text rlike '\\\\S'").count() == groups.count() + 1
    assert kept.where("doc_id = 3").count() == 2


def test_texts_in_several_languages_stay(spark):
    # Invented languages, each with letters of its own.
    rng = random.Random(3)
    prose = lambda letters, n: " ".join("".join(rng.choices(letters, k=rng.randint(3, 8))) for _ in range(n))
    languages = {"a": "abcdef", "b": "ghijkl", "c": "mnopqr"}
    rows = [(i, prose(letters, 60), lang) for i, (lang, letters) in enumerate([*languages.items()] * 30)]
    rows.append((1000, " ".join(prose(letters, 40) for letters in languages.values()), None))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = known_language(spark, docs, "")
    assert kept.columns == docs.columns
    assert kept.count() == len(rows)


def test_documents_with_leaks_go(spark, odd_texts):
    docs = frame(spark, odd_texts)
    bench = spark.createDataFrame([("7", odd_texts[20])], "item_id string, text string")
    left = without_leaks(docs, bench)
    assert left.columns == docs.columns
    assert left.count() == len(odd_texts) - 1 and not left.where("doc_id = 20").count()
