"""The operators over documents, against plain versions of what they compute."""

from __future__ import annotations

import gc
import hashlib
import os
import random
import re
import tracemalloc
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from outlay.llm import packing, queries
from outlay.llm.decontamination import benchmark_hits
from outlay.llm.language_id import UNKNOWN, identify_languages, train_language_model
from outlay.llm.license_scan import license_blocks
from outlay.llm.line_runs import without_repeated_lines
from outlay.llm.near_duplicates import near_duplicate_groups
from outlay.llm.packing import packed_pieces, token_bytes, tokenized_pieces
from outlay.llm.repeated_text import without_repeated_text
from outlay.llm.secret_scan import SYMBOLS, secret_spans
from tests.llm.conftest import frame

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def ascii_lower(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def real_texts(spark, data_dir) -> dict[int, str]:
    return {r.doc_id: r.text for r in spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").collect()}


def plain_removal(texts: dict[int, str | None], window: int) -> dict[int, tuple]:
    data = {k: (t or "").encode() for k, t in texts.items()}
    seen = Counter(d[i : i + window] for d in data.values() for i in range(len(d) - window + 1))
    found = {}
    for k, d in data.items():
        gone = bytearray(len(d))
        for i in range(len(d) - window + 1):
            if seen[d[i : i + window]] > 1:
                gone[i : i + window] = b"\1" * window
        kept = bytes(b for b, g in zip(d, gone) if not g)
        found[k] = (len(d), sum(gone), len(re.findall(b"\1+", bytes(gone))), hashlib.sha256(kept).hexdigest())
    return found


def test_repeated_text_equals_counting_all_windows(spark, data_dir, real_texts, odd_texts):
    for texts, docs in (
        (real_texts, None),
        (dict(enumerate(odd_texts)), frame(spark, odd_texts)),
    ):
        if docs is None:
            got = queries.repeated_text(spark, f"{data_dir}/sf0.001")
        else:
            found = without_repeated_text(docs).collect()
            assert {r.doc_id: (r.n_bytes, r.n_removed, len(r.spans), hashlib.sha256(r.kept).hexdigest()) for r in found} == plain_removal(texts, 400)
            continue
        assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in got.collect()} == plain_removal(texts, 400)


def test_grams_with_very_many_anchors_give_the_same_removal(spark, odd_texts, monkeypatch):
    monkeypatch.setattr("outlay.llm.repeated_text.BUCKET", 2)
    # Invented texts that share between 300 and 700 letters around one place, each with other letters beyond.
    rng = random.Random(12)
    letters = lambda n: "".join(rng.choices("abcdefgh", k=n))
    shared = letters(700)
    cuts = [(rng.randint(0, 200), rng.randint(500, 700)) for _ in range(40)]
    texts = odd_texts + [letters(rng.randint(0, 300)) + shared[a:b] + letters(rng.randint(0, 300)) for a, b in cuts]
    found = without_repeated_text(frame(spark, texts)).collect()
    expected = plain_removal(dict(enumerate(texts)), 400)
    assert {r.doc_id: (r.n_bytes, r.n_removed, len(r.spans), hashlib.sha256(r.kept).hexdigest()) for r in found} == expected


def plain_groups(texts: dict[int, str | None], size: int) -> dict[int, tuple[int, int]]:
    sets = {}
    for k, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))
        sets[k] = {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()
    root = {k: k for k in sets}

    def find(k: int) -> int:
        while root[k] != k:
            k = root[k]
        return k

    for a in sets:
        for b in sets:
            if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {k: (len(sets[k]), find(k)) for k in sets}


def test_near_duplicates_equal_all_pairs(spark, data_dir, real_texts, odd_texts):
    got = queries.near_duplicates(spark, f"{data_dir}/sf0.001").collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == plain_groups(real_texts, 4)
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)
    got = near_duplicate_groups(frame(spark, odd_texts), shingle_words=4).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == plain_groups(dict(enumerate(odd_texts)), 4)


def plain_hits(texts: dict[int, str | None], items: dict[str, str | None], size: int = 10) -> dict[int, tuple]:
    windows = defaultdict(set)
    for item, text in items.items():
        words = WORD.findall(ascii_lower(text))
        if words:
            n = min(size, len(words))
            for i in range(len(words) - n + 1):
                windows[tuple(words[i : i + n])].add(item)
    found = {}
    for k, text in texts.items():
        words, hit, held = WORD.findall(ascii_lower(text)), set(), set()
        for n in {len(w) for w in windows}:
            for i in range(len(words) - n + 1):
                if some := windows.get(tuple(words[i : i + n])):
                    held |= some
                    hit |= set(range(i, i + n))
        found[k] = (len(words), len(hit), sorted(held))
    return found


def test_benchmark_hits_equal_a_scan_of_all_windows(spark, data_dir, real_texts, odd_texts):
    bench = spark.read.parquet(f"{data_dir}/sf0.001/benchmark.parquet")
    items = {str(r.item_id): r.text for r in bench.collect()}
    got = benchmark_hits(spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet"), bench).collect()
    expected = plain_hits(real_texts, items)
    assert {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in got} == expected
    assert any(hit for _, hit, _ in expected.values())
    long = odd_texts[20] or ""
    items = {"1": None, "2": "", "3": "ONE two", "4": long, "5": long, "6": "one", "10": " ".join(long.split()[:7])}
    short = spark.createDataFrame(list(items.items()), "item_id string, text string")
    got = benchmark_hits(frame(spark, odd_texts), short).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in got} == plain_hits(dict(enumerate(odd_texts)), items)
    none = benchmark_hits(frame(spark, odd_texts), short.limit(0)).collect()
    assert len(none) == len(odd_texts) and not any(r.n_hit for r in none)


def test_license_phrases_and_notices(spark, data_dir, real_texts):
    texts = {
        0: None, 1: "", 2: "MIT-License, the mit\nlicense; Apache license", 3: "license mit", 4: "mit " * 300 + "license",
        5: "GNU General Public License", 6: "x " * 50 + "Permission is granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
    }
    got = {r.doc_id: r for r in license_blocks(frame(spark, list(texts.values()))).collect()}
    assert [(m.label, m.start) for m in got[2].matches] == [("mit", 0), ("mit", 3), ("apache", 5)]
    assert [(m.label, m.start) for m in got[4].matches] == [("mit", 299)] and not got[3].matches and not got[0].matches
    assert {m.label for m in got[6].matches} == {"mit-text"} and {m.label for m in got[5].matches} == {"gpl"}
    phrases = {("mit", "license"): "mit", ("apache", "license"): "apache", ("general", "public", "license"): "gpl"}
    for row in queries.license_scan(spark, f"{data_dir}/sf0.001").collect():
        words = WORD.findall(ascii_lower(real_texts[row.doc_id]))
        at = [(i, label) for p, label in phrases.items() for i in range(len(words)) if tuple(words[i : i + len(p)]) == p]
        starts = [i for i, _ in at]
        assert (row.n_words, row.n_base, row.first_word, row.last_word, row.base_labels) == (
            len(words), len(at), min(starts, default=None), max(starts, default=None), ",".join(sorted({label for _, label in at})),
        )


ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)


def plain_spans(text: str | None) -> list[tuple[int, int, int]]:
    text = text or ""
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    return sorted(found + [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32])


def test_secret_patterns_and_random_tokens(spark, data_dir, real_texts):
    # Made-up credentials, none of them in use.
    texts = [
        None, "", "token=short token: 'longenough1'", 'é API_KEY = "abc.def-ghi" AKIAABCDEFGHIJKL123', "f" * 32 + " " + "0" * 31,
        "secret: token: abcdefghij", "key qX7vT2mZp9Lk4RwB8sNd3YhJ and thehappyordinaryidentifier", "AKIA AKIASHORT",
    ]
    rng = random.Random(3)
    samples = [("".join(rng.choices(SYMBOLS, k=24)), True) for _ in range(200)]
    samples += [("".join(rng.choices(["the", "happy", "ordinary", "identifier", "and"], k=4)), False) for _ in range(200)]
    samples = spark.createDataFrame(samples, "token string, secret boolean")
    got = {r.doc_id: r.spans for r in secret_spans(frame(spark, texts), samples).collect()}
    for k, text in enumerate(texts):
        assert [(s.start, s.rank, s.stop) for s in got[k] if s.score is None] == plain_spans(text), text
    assert [(s.start, s.stop) for s in got[6]] == [(4, 28)]
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    real = {r.doc_id: r.text for r in docs.collect()}
    found = 0
    for row in secret_spans(docs).collect():
        assert [(s.start, s.rank, s.stop) for s in row.spans if s.score is None] == plain_spans(real[row.doc_id])
        found += len(row.spans)
    assert found


def plain_lines(texts: list[str | None], least: int = 50) -> list[str | None]:
    """Delete each line that lies in a run of enough words that an earlier place holds, too."""
    split = [None if t is None else t.split("\n") for t in texts]
    first: dict[tuple, tuple[int, int, int]] = {}
    gone = defaultdict(set)
    for d, lines in enumerate(split):
        numbered = [(i, line, len(line.split())) for i, line in enumerate(lines or []) if line.split()]
        for a in range(len(numbered)):
            for b in range(a, len(numbered)):
                if sum(n for *_, n in numbered[a : b + 1]) >= least:
                    run = tuple(line for _, line, _ in numbered[a : b + 1])
                    start, stop = numbered[a][0], numbered[b][0]
                    if run not in first:
                        first[run] = (d, start, stop)
                    elif first[run][0] != d:
                        gone[d] |= set(range(start, stop + 1))
                    else:
                        gone[d] |= set(range(max(start, first[run][2] + 1), stop + 1))
    return [t if t is None else "\n".join(x for i, x in enumerate(split[d]) if i not in gone[d]) for d, t in enumerate(texts)]


def test_line_runs_equal_comparing_all_runs(spark):
    words = lambda n, tag: " ".join(f"{tag}{i}" for i in range(n))
    a, b, c = words(60, "a"), words(20, "b"), words(35, "c")
    texts = [
        None, "", "\n\n", f"{a}\n{b}\nown", f"start\n{a}\n{b}\nend", f"{b}\n\n{c}\nx", f"y\n{b}\n\n{c}\nz", f"{b}\nother", f"{a}\n{a}\n{a}",
        "\n".join([words(3, "s")] * 40), "\n".join(words(2, f"u{i}") for i in range(60)), "q\n" + "\n".join(words(2, f"u{i}") for i in range(60)),
    ]
    docs = frame(spark, texts).withColumnRenamed("source", "key")
    got = {r.row.doc_id: r for r in without_repeated_lines(docs).collect()}
    assert [got[i].text for i in range(len(texts))] == plain_lines(texts)
    assert got[4].n_removed == 2 and got[4].row.key == "made-up"


def test_languages_of_held_out_documents(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    lang = {r.doc_id: r.lang for r in docs.select("doc_id", "lang").collect()}
    got = [r for r in queries.language_id(spark, f"{data_dir}/sf0.01").collect() if r.held_out]
    assert all(zlib.crc32(str(r.doc_id).encode()) % 4 == 2 and 0 <= r.score <= 1 for r in got)
    assert sum(r.lang_pred == lang[r.doc_id] for r in got) >= 0.97 * len(got) > 100
    model = train_language_model(docs, texts_per_language=40)
    odd = identify_languages(frame(spark, [None, "", "12 % ½ ² ① Ⅷ", "the and of that"]), model).collect()
    assert {r.row.doc_id: r.lang_pred for r in odd} == {0: UNKNOWN, 1: UNKNOWN, 2: UNKNOWN, 3: "en"}


def test_texts_without_a_labelled_one_are_of_no_known_language(spark):
    docs = frame(spark, [None, "some words", "others"]).withColumn("lang", F.lit(None).cast("string"))
    found = identify_languages(docs, train_language_model(docs)).collect()
    assert [(r.lang_pred, r.score, r.certainty) for r in found] == [(UNKNOWN, 0, 0)] * 3


def test_every_letter_of_a_long_run_counts_for_its_language(spark):
    # Two invented languages, each with letters of its own.
    rng = random.Random(4)
    words = lambda letters, n: ["".join(rng.choices(letters, k=rng.randint(3, 8))) for _ in range(n)]
    rows = [(" ".join(words(letters, 60)), lang) for lang, letters in (("a", "abcdef"), ("b", "ghijkl")) for _ in range(30)]
    model = train_language_model(spark.createDataFrame(rows, "text string, lang string"))
    run = "".join(words("abcdef", 20))[:40] + "".join(words("ghijkl", 100))
    found = identify_languages(frame(spark, [run]), model).first()
    assert found.lang_pred == "b" and found.score > 0.8


def test_words_encoded_by_parts_give_the_tokenizer_s_ids():
    import pyarrow as pa
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    texts = [
        "İ. İ!", "Straße. ÀÉÞ, ÿñ! Ø%", "e\u0301a. ŒUVRE. µm. ª.", "ΑΣ. Σ!", "don't stop!! a.b. 4,5 %#", "x y\tz\r\n\n", "", None,
        "日本語。テスト. สวัสดี! नमस्ते.", "[CLS] <S> $$x$$",
    ]
    exact = [np.array(tokenizer.encode(text or "", add_special_tokens=False).ids, dtype="<u4").tobytes() for text in texts]
    assert token_bytes(pa.array(texts), path) == exact
    assert token_bytes(pa.array(texts)[3:7], path) == exact[3:7]
    assert token_bytes(pa.array([None, ""], pa.string()), path) == [b"", b""]


def test_tokenizing_leaves_no_words_behind_in_its_worker(spark, monkeypatch):
    import pyarrow as pa

    path = os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER)
    docs = frame(spark, ["x"])
    monkeypatch.setattr(type(docs), "mapInArrow", lambda self, task, schema: task)
    task = tokenized_pieces(docs, path)
    # Made-up words, so that none is known from elsewhere.
    batches = [pa.RecordBatch.from_pydict({"doc_id": [k], "text": [" ".join(f"w{k}q{i}" for i in range(20_000))]}) for k in range(3)]
    assert len(list(task(iter(batches[:1])))) == 1
    gc.collect()
    tracemalloc.start()
    try:
        assert len(list(task(iter(batches[1:])))) == 2
        gc.collect()
        assert tracemalloc.get_traced_memory()[0] < 1 << 20
    finally:
        tracemalloc.stop()


def test_packing_keeps_every_token(spark, odd_texts):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER)
    tokenizer = Tokenizer.from_file(path)
    texts = [*odd_texts, "It's <|endoftext|> don't stop é ΣΑΣ\r\nA\x1cB 12 3.5", " lead and trail \n"]
    pieces = tokenized_pieces(frame(spark, texts), path, limit=512)
    rows = packed_pieces(pieces, limit=512, island=16).collect()
    by_doc, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        by_doc[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    for k, text in enumerate(texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        own = sorted(by_doc[k], key=lambda r: r.piece)
        assert [r.piece for r in own] == list(range(len(own))) and sum(r.length for r in own) == len(ids)
        for r in own:
            assert zlib.crc32(b"".join(i.to_bytes(4, "little") for i in ids[r.start : r.start + r.length])) == r.ids_crc32
            assert r.length == 512 or r.piece == len(own) - 1
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 512
    least = -(-sum(r.length for r in rows) // 512)
    assert len(sequences) <= least + 2


def test_islands_stay_small_when_bins_cannot_be_filled(spark, monkeypatch):
    whole, epochs = packing._island, []

    def watched(*settings):
        epochs.append(settings)
        run = whole(*settings)

        def one(table):
            assert table.num_rows <= 100
            return run(table)

        return one

    monkeypatch.setattr(packing, "_island", watched)
    lengths = [300] * 900 + [200] * 100
    pieces = spark.createDataFrame([(i, 0, 0, n, i) for i, n in enumerate(lengths)], "doc_id long, piece int, start long, length long, ids_crc32 long")
    rows = packed_pieces(pieces, limit=512, island=50).collect()
    assert sorted(r.doc_id for r in rows) == list(range(1000)) and len(epochs) <= 3
    assert len({r.sequence_id for r in rows}) == 900


def test_empty_tables_give_empty_results(spark):
    docs = frame(spark, ["x"]).limit(0)
    path = os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER)
    assert not license_blocks(docs).count() and not without_repeated_text(docs).count()
    assert not near_duplicate_groups(docs).count() and not without_repeated_lines(docs).count()
    assert not secret_spans(docs).count() and not packed_pieces(tokenized_pieces(docs, path)).count()
    assert not identify_languages(docs, train_language_model(docs)).count()
    assert not benchmark_hits(docs, spark.createDataFrame([("1", "a b")], "item_id string, text string")).count()
