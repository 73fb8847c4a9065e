"""Main text of pages: the blocks, the network that labels them, and the job."""

import os
import time

import numpy as np
import pytest

from ledgerloom.llm import block_labeller
from ledgerloom.llm.block_labeller import Block, Labeller, Reader, trained_labeller
from ledgerloom.llm.main_text import extract_main_text, page_blocks, run_main_text
from ledgerloom.llm.page_layouts import MARK, made_up_pages


def texts(html):
    return [b.text for b in page_blocks(html)]


def test_blocks():
    assert texts("<p>One\n <b>two</b>&nbsp;&amp;<br>three<p>four</div>five") == ["One two & three", "four", "five"]
    assert texts("<ul><li>a<li>b</ul><table><tr><td>c<td>d<tr><td>e</table>f") == ["a", "b", "c", "d", "e", "f"]
    assert texts("<script>var a='<p>no</p>'</SCRIPT ><style>p{}</style><!-- <p>no -->yes<!no><?no?></ no>") == ["yes"]
    assert texts("a < b <3 & c > d") == ["a < b <3 & c > d"]
    assert texts('<a title="x>y">in</a> <img alt="<p>">out') == ["in out"]
    assert texts("kept<svg><title>no</title></svg> <svg> open") == ["kept open"]
    assert texts("end<script>lost") == texts("end<!-- lost") == texts("end<p lost") == ["end"]
    assert texts("") == texts(" <p> </p>") == []


def test_paths_follow_the_open_elements():
    inner, outer, after = page_blocks('<div class="siteMenu"><p>a</p><p>b</div><p>b')
    assert inner.path == outer.path != after.path
    assert inner.path & block_labeller.path_bit("menu") and not after.path & block_labeller.path_bit("menu")
    assert page_blocks('<p>x <a href="/">yyy</a>')[0].linked == 0.6


def test_time_grows_with_length_only():
    start = time.monotonic()
    for piece in ("<div>", "<a ", '<p class="', "<!--", "</p>", "<button>", "&", "<", "<p>x", "<svg>"):
        page_blocks(piece * 100_000)
    assert time.monotonic() - start < 20


def test_slopes_of_the_network():
    rng = np.random.default_rng(0)
    reader = Reader(rng)
    reader.weights = [w.astype(float) for w in reader.weights]
    x, real = rng.standard_normal((5, 3, len(reader.weights[0]))), np.array([[1, 1, 1], [1, 1, 1], [1, 1, 0], [1, 0, 0], [1, 0, 0]], float)
    pull = rng.standard_normal((5, 3)) * real
    loss = lambda notes=None: (reader.read(x @ reader.weights[0] + reader.weights[2], real, notes=notes)[0].astype(float) * pull).sum()
    notes = []
    loss(notes)
    for weight, slope in zip(reader.weights, reader.slopes(x, real, notes, pull)):
        for place in [tuple(rng.integers(0, n) for n in weight.shape) for _ in range(5)]:
            weight[place] += 1e-2
            up = loss()
            weight[place] -= 2e-2
            assert (up - loss()) / 2e-2 == pytest.approx(slope[place], abs=2e-3)
            weight[place] += 1e-2


def test_stretches_give_the_same_labels(monkeypatch):
    rng, labeller = np.random.default_rng(1), trained_labeller()
    pages = [[Block("x" * int(n), int(n) ** 9, 0.0) for n in rng.integers(1, 90, size)] for size in (130, 1, 64, 7)]
    want = labeller.main_text(pages)
    monkeypatch.setattr(block_labeller, "STRETCH", 20)
    assert all((a == b).all() for a, b in zip(labeller.main_text(pages), want))
    assert [len(w) for w in want] == [130, 1, 64, 7] and Labeller().main_text([]) == []


def test_held_out_layouts():
    """Pages of another seed than those that the labeller has learned from."""
    right = np.zeros(3)
    for html in made_up_pages(300, seed=77):
        blocks = page_blocks(html)
        want = np.array([MARK in b.text for b in blocks])
        got = trained_labeller().main_text([[b._replace(text=b.text.replace(MARK, "")) for b in blocks]])[0]
        right += [(got & want).sum(), got.sum(), want.sum()]
    assert right[0] / right[1] > 0.96 and right[0] / right[2] > 0.96


@pytest.mark.parametrize("table", ["sf0.01", "odd"])
def test_articles_of_the_pages(spark, data_dir, table):
    """These pages mark their article, which the labeller isn't told."""
    root = os.path.join(data_dir, table)
    pages = spark.read.parquet(f"{root}/pages.parquet").collect()
    article = lambda html: "\n".join(texts(html[html.index("<article>"):html.index("</article>")])) if html else ""
    got = {r.page_id: r for r in run_main_text(spark, root).collect()}
    assert len(got) == len(pages) and all(r.n_chars == len(r.text) for r in got.values())
    assert sum(got[p.page_id].text == article(p.html) for p in pages) >= 0.99 * len(pages)


def test_odd_rows(spark):
    long = "<article>" + "<p>A paragraph of the article, which goes on for a while.</p>" * 30_000 + "</article>"
    rows = [(1, None, "own", 5), (1, "", "own", 5), (None, long, "own", 5), (2, "<nav>", "own", 5)]
    df = spark.createDataFrame(rows, "page_id long, html string, text string, n int").repartition(1)
    got = extract_main_text(df).collect()
    assert sorted((str(r.page_id), r.n_chars, r.n) for r in got) == [("1", 0, 5), ("1", 0, 5), ("2", 0, 5), ("None", 30_000 * 55 - 1, 5)]
    assert extract_main_text(df.limit(0)).count() == 0
    broken = spark.sql("select cast(unhex('3C703EFF3C2F703E') as string) html")
    assert extract_main_text(broken).first().n_chars in (0, 1)
