import re

import numpy as np
import pytest

from riskframe.llm import block_labeller
from riskframe.llm.block_labeller import Labeller
from riskframe.llm.page_text import extract_text, features, page_blocks, page_texts, train_labeller


def test_blocks():
    page = "<title>T</title><script>var a='<p>';</script><!-- x --><div class=\"ad box\">Buy<b> it</b>&nbsp;now</div><article><p><b>A &amp; b.<br><p>C\n d &lt;x&gt;<p>e</article><footer>f</footer>g"
    found = page_blocks(page)
    assert [t for t, _ in found] == ["T", "Buy it now", "A & b.", "C d <x>", "e", "f", "g"]
    assert {"div", "ad"} <= found[1][1] and "article" in found[4][1] and found[6][1] == frozenset()
    assert page_blocks("") == [] and page_blocks("plain") == [("plain", frozenset())]


def test_gradients_follow_the_loss():
    draw = np.random.default_rng(1)
    # The label depends on the first element of the sequence, which only context shows.
    sequences = [draw.normal(size=(draw.integers(2, 9), 3)).astype(np.float32) for _ in range(300)]
    labels = [np.full(len(s), s[0, 0] > 0) for s in sequences]
    model = Labeller(3)
    model.fit(sequences[:200], labels[:200], rounds=40)
    right = np.concatenate([(p > 0.5) == y for p, y in zip(model.predict(sequences[200:]), labels[200:])])
    assert right.mean() > 0.93


def test_omitted_end_tags():
    paths = lambda page: {text: path & {"ad", "note"} for text, path in page_blocks(page)}
    assert paths("<ul><li class=ad>Buy<li>Milk<ul><li class=note>fresh</ul>!<li>Bread</ul>") == {
        "Buy": {"ad"}, "Milk": set(), "fresh": {"note"}, "!": set(), "Bread": set()}
    assert paths("<table><tr class=note><td class=ad>1<td>2<table><tr><td>in</table><tr><th>3</table>") == {
        "1": {"ad", "note"}, "2": {"note"}, "in": {"note"}, "3": set()}
    assert paths("<dl><dt class=ad>a<dd>b<dt>c</dl><p class=ad>d<div>e</div></p>f") == {"a": {"ad"}, "b": set(), "c": set(), "d": {"ad"}, "e": set(), "f": set()}
    assert paths("<select><option class=ad>a<option>b</select></li></b>c") == {"a": {"ad"}, "b": set(), "c": set()}


@pytest.fixture(scope="module")
def trained(spark, data_root):
    """All pages and a model that has seen four fifths of them."""
    pages = [r.html for r in spark.read.parquet(f"{data_root}/sf0.01/pages.parquet").collect()]
    return pages, train_labeller([p for i, p in enumerate(pages) if i % 5])


def test_unseen_layouts(trained):
    pages, model = trained
    right = []
    for page in pages[::5]:
        # Without its tag, the article must be told by words, neighbours and position.
        blocks = page_blocks(page.replace("article>", "div>"))
        inside = {text for text, path in page_blocks(page) if "article" in path}
        wanted = [text in inside and "title" not in path for text, path in blocks]
        right += [(p > 0.5) == w for p, w in zip(model.predict([features(blocks)])[0], wanted)]
    assert np.mean(right) > 0.95


# Pages made up for the test; {} stands for the article.
LAYOUTS = [
    '<title>T</title><body class="right-sidebar"><nav><ul><li>Home<li>News</ul></nav><main class="no-sidebar">{}</main><footer>2020</footer>',
    '<nav>Home</nav><div class="content no-sidebar">{}</div><div class="sidebar">Popular posts</div><footer>Imprint</footer>',
    '<main><article>{}</article><aside>Read also</aside></main><div id=comments><p>Great news!</p><p>Not at all.</p></div>',
    '<div class="cookie-notice">We use cookies.</div><article>{}</article><form>Name <input></form>',
]


def test_hand_written_pages(spark, trained):
    lines = ["The town council met on Monday to discuss the new bridge over the river.", "It will cost four million and open next spring, the mayor said.", "Residents have waited ten years for it."]
    rows = [(i, "u", page.format("<p>".join(["", *lines]))) for i, page in enumerate(LAYOUTS)]
    found = extract_text(spark.createDataFrame(rows, "page_id long, url string, html string"), trained[1])
    assert {r.page_id: r.text for r in found.collect()} == dict.fromkeys(range(len(rows)), "\n".join(lines))


def test_sequences_are_padded_within_bounds(monkeypatch):
    made = []
    monkeypatch.setattr(block_labeller, "padded", lambda s, real=block_labeller.padded: made.append(max(map(len, s)) * len(s)) or real(s))
    found = Labeller(2).predict([np.ones((n, 2), np.float32) for n in [900, *range(60)]], room=1000)
    assert [len(p) for p in found] == [900, *range(60)] and max(made) <= 1000


def article(page):
    return "\n".join(t for t, _ in page_blocks(re.search("<article>.*</article>", page, re.S)[0]))


def test_all_pages_give_their_article(spark, small_dir):
    pages = {r.page_id: r.html for r in spark.read.parquet(f"{small_dir}/pages.parquet").collect()}
    found = {r.page_id: r.text for r in page_texts(spark, small_dir).collect()}
    assert found == {i: article(p) for i, p in pages.items()}


def test_empty_pages(spark):
    rows = [(1, "u", None), (1, "u", ""), (None, None, "<nav>x</nav>")]
    frame = spark.createDataFrame(rows, "page_id long, url string, html string")
    assert [r.text for r in extract_text(frame).collect()] == ["", "", ""]
    assert extract_text(frame.limit(0)).count() == 0
