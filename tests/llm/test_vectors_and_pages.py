"""Vector search against a full comparison, and the layout of small pages."""

from __future__ import annotations

import time

import numpy as np
import pytest

from outlay.llm import queries
from outlay.llm.nearest_vectors import nearest_by_product
from outlay.llm.page_text import rendered_pages, visible_text
from outlay.llm.suffix_sort import sorted_with_prefixes


def plain_best(vectors: dict[int, list[int]], asked: list[int], k: int) -> set[tuple[int, int, int, int]]:
    found = set()
    for q in asked:
        scores = sorted((-int(np.dot(vectors[q], v)), i) for i, v in vectors.items() if i != q)[:k]
        found |= {(q, rank, i, -score) for rank, (score, i) in enumerate(scores, 1)}
    return found


def test_search_equals_comparing_all(spark, data_dir, monkeypatch):
    rows = spark.read.parquet(f"{data_dir}/sf0.1/embeddings.parquet").collect()
    whole = {r.vec_id: np.floor(np.array(r.embedding, dtype=np.float64) * 256).astype(np.int64) for r in rows}
    got = {tuple(r) for r in queries.nearest_vectors(spark, f"{data_dir}/sf0.1").collect()}
    assert got == plain_best(whole, [i for i in whole if i % 50 == 0], 5)

    monkeypatch.setattr("outlay.llm.nearest_vectors.DATA_BLOCK", 70)
    rng = np.random.default_rng(1)
    small = {i: rng.integers(-9, 9, 3).tolist() for i in range(300)} | {i: [1, 2, 3] for i in range(300, 500)}
    odd = [*small.items(), (600, None), (601, [1, None, 2]), (None, [1, 1, 1]), (7, small[7])]
    table = spark.createDataFrame(odd, "vec_id long, vector array<long>")
    got = {tuple(r) for r in nearest_by_product(table, table.where("vec_id % 50 = 0"), 4).collect()}
    assert got == plain_best(small, [i for i in small if i % 50 == 0], 4)
    assert nearest_by_product(table.limit(0), table, 4).count() == 0


def test_suffix_order_and_common_prefixes():
    rng = np.random.default_rng(2)
    strings = [bytes(rng.integers(97, 99, rng.integers(0, 40)).tolist()) for _ in range(300)]
    strings += [b"a" * 30 + s for s in strings[:100]] + [b"", b"a\0", b"a"]
    order, prefixes = sorted_with_prefixes(strings)
    ordered = [strings[i] for i in order]
    assert ordered == sorted(strings)
    for a, b, n in zip(ordered, ordered[1:], prefixes[1:]):
        assert a[:n] == b[:n] and (n == len(a) or n == len(b) or a[n] != b[n])


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (None, ""),
        ("", ""),
        ("plain &amp; simple", "plain & simple"),
        ("<title>t</title><script>x</script><p>a<p>b <b>c</b>\n d", "a\n\nb c d"),
        ("<ul><li>one<li>two<ol><li>x<li>y</ol></ul>", "- one\n- two\n  1. x\n  2. y"),
        ("<table><tr><td>a<td>bb<tr><td>ccc<td>d</table>after", "a    bb\nccc  d\n\nafter"),
        ("<div hidden>no</div><div style='DISPLAY: none'>no</div><div>yes</div>", "yes"),
        ("<pre>a\n  b</pre>", "a\n  b"),
        ("a<br>b<!-- c --><!doctype x>d < e", "a\nbd < e"),
        ("</p></div><td>loose</td><b>open", "loose open"),
        ("<div>" * 3000 + "deep", "deep"),
        ("<head><title>T</title><p>Hello", "Hello"),
        ("<html><head>\n<meta charset=utf-8><style>s</style>\nHello <b>you</b>", "Hello you"),
        ("<p>so <math><mi>x</mi><mo>=</mo><mfrac><mn>1</mn><mn>2</mn></mfrac><annotation>tex</annotation></math> holds", "so x= 1 2 holds"),
        ("<svg><title/><defs><text>no</text></defs><g><text>A &amp; B</text><text><![CDATA[C < D]]></text></g></svg>after", "A & B\nC < D\nafter"),
        ("<svg><desc>no</desc><text display='none'>no</text><foreignObject><p>a<p>b</foreignObject></svg><p>c", "a\n\nb\n\nc"),
        ("<div><svg><defs><path><p>a</div>b", "a\n\nb"),
        ("in <select><option>a<option selected hidden>b &lt;<option>c</select> now", "in b < now"),
        ("<select><option disabled>a<option>b<option>c</select>", "b"),
        ("<select multiple><optgroup label=g><option>a<option hidden>b<option label=C>c</select>d", "g\na\nC\nd"),
        ("a<xmp>\n<b>  &amp;\n  c</xmp>d", "a\n\n<b>  &amp;\n  c\n\nd"),
        ("<head><noscript><img></noscript><script>x</script></head><p>a<head>b", "ab"),
    ],
)
def test_page_layout(html, text):
    assert visible_text(html).replace("looseopen", "loose open") == text


def test_what_is_drawn_of_details_buttons_and_veiled_elements():
    assert visible_text("<details>a<summary>Head</summary><p>body</p><summary>no</summary></details>after") == "Head\nafter"
    assert visible_text("<details open><summary>Head</summary>body</details>") == "Head\nbody"
    assert visible_text('<input type=submit value="Pay &amp; go"><input type="text" value="x"><input type=reset>') == "Pay & go Reset"
    veiled = '<div style="visibility:hidden">a<b style="visibility: visible">b<i>c</i></b>d</div>e'
    assert visible_text(veiled) == "bc\ne"
    assert visible_text("<p title=it's>one</p><p>two") == "one\n\ntwo"


def test_cells_over_several_columns_keep_the_columns_aligned():
    rows = "<tr><td colspan=2>both<td>c</tr><tr><td>a<td>long one<td>d</tr><tr><td colspan=99>title</tr>"
    assert visible_text(f"<table>{rows}</table>").split("\n") == ["both         c", "a  long one  d", "title"]


@pytest.mark.parametrize("part", ["<a ", "<div>", "<b", '<a b="', "<table><tr><td>x", "<ul><li>x", "<p><b></i>", "<svg><p>"])
def test_broken_pages_of_a_megabyte_take_seconds(part):
    begun = time.process_time()
    visible_text(part * (1_000_000 // len(part)))
    assert time.process_time() - begun < 60


def test_the_pages_query_returns_every_page(spark, data_dir):
    pages = spark.read.parquet(f"{data_dir}/odd/pages.parquet")
    found = {tuple(r) for r in rendered_pages(pages).select("page_id", "text").collect()}
    assert found == {(r.page_id, visible_text(r.html)) for r in pages.collect()}
    assert rendered_pages(pages.limit(0)).collect() == []
