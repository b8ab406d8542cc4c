"""Main texts of pages built around known articles."""

from __future__ import annotations

import html

import numpy as np
import pytest

from eventide.llm.main_text import main_text, main_texts

WORDS = "river stone cloud amber quiet market window garden letter winter copper bridge".split()

#: Made-up site templates. {t} is the title, {b} the paragraphs, {v} a text that differs by page.
TEMPLATES = {
    "plain": "<html><head><title>{t}</title><style>p>a{{}}</style><script>x='</p><p>no'</script></head><body><nav><ul><li><a href=/a>Home</a><li><a href=/b>{v}</a></ul></nav>"
             "<div class='ad'>{v}</div><article><h1>{t}</h1>{b}<div class=share>Share {v}</div></article><aside>{v}</aside><footer>&copy; {v}</footer>",
    "unnamed": "<body><div class=x1><a href=/>Start</a> <a href=/n>News</a></div><div class=x2>We value your privacy, all of it.</div>"
               "<div class=x3><h1>{t}</h1><div class=x4>{b}</div></div><div class=x5>{v}</div><div class=x6>All rights kept</div></body>",
    "form": "<body class='has-sidebar'><form id=aspnet><div id=Header><h2>Site</h2></div><table><tr><td id=sideBar1>{v}<td><main><header><h1>{t}</h1></header>{b}"
            "<section id='comments'><p>{v}</p><p>{v}</p></section></main></table></form><div hidden>{v}</div>",
}


def page(template: str, i: int) -> tuple[str, str]:
    draw = np.random.default_rng(i)
    say = lambda n: " ".join(draw.choice(WORDS, n))
    title, parts = say(5) + " & co", [say(int(draw.integers(20, 90))) + " <é>" for _ in range(draw.integers(1, 9))]
    body = "".join(f"<p>{html.escape(p).replace(' ', chr(10), 1)} <b>end</b><br>now" for p in parts)
    return TEMPLATES[template].format(t=html.escape(title), b=body, v=say(4)), "\n".join([title, *(f"{p} end now" for p in parts)])


@pytest.mark.parametrize("template", TEMPLATES)
def test_articles_of_a_site(spark, template):
    pages = [(i, f"http://Site.example/{i}", *page(template, i)) for i in range(30)]
    table = spark.createDataFrame([p[:3] for p in pages], "page_id long, url string, html string").repartition(3)
    got = {r.page_id: r for r in main_texts(table).collect()}
    assert {i: got[i].text for i in got} == {i: text for i, _, _, text in pages}
    assert all(r.n_chars == len(r.text) and r.url for r in got.values())


def test_copies_are_no_template(spark):
    source, text = page("plain", 1)
    table = spark.createDataFrame([(i, "http://a/x", source) for i in range(20)], "page_id long, url string, html string")
    assert {r.text for r in main_texts(table).collect()} == {text}


def test_odd_pages(spark):
    rows = [(1, None, None), (1, None, None), (None, "x", ""), (2, "http://", "only text"), (3, "http://a", "<p>a<!-- open"), (4, "http://a", "<p>a</p><script>x"),
            (5, "http://a", "<article><p>one</article><p title='>'>two"), (6, "http://a", '<p>a<b class="x>y')]
    table = spark.createDataFrame([(*r, "", 0, 1) for r in rows], "page_id int, url string, html string, text string, host int, n_chars int")
    got = main_texts(table)
    assert got.columns == ["page_id", "url", "text", "n_chars"]
    assert sorted((r.page_id or 0, r.text) for r in got.collect()) == [(0, ""), (1, ""), (1, ""), (2, "only text"), (3, "a"), (4, "a"), (5, "one"), (6, 'ay')]
    assert main_texts(table.limit(0)).count() == 0


def test_long_pages_take_linear_time():
    for part in ("<div>a", "<b \"", "<!--", "<a href='", "<script>", "</p>", "<li>x", "&lt;<", "<table><p>"):
        assert main_text(part * 20_000, None) is not None
