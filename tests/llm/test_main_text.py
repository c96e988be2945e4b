"""Main text of made-up pages: what stays, what goes, and that the scan decides."""

from __future__ import annotations

import random

import pytest

from tillflow.llm import main_text

# Uneven, so that no two stretches of a page tie.
COSTS = {"li": 5.3171, "/li": 5.1237, "a": 4.7519, "/a": 4.9053, "p": 0.1173, "/p": 0.1319, "div": 3.1091, "/div": 3.3407}


@pytest.mark.parametrize(("page", "text"), [
    ('<article><p>Before it</p><h2 id="cookies">How cookies work</h2><p>They do</p></article>', "Before it How cookies work They do"),
    ('<body><div class="long-form"><p>All of the text</p></div></body>', "All of the text"),
    ('<div class="social"><p>Only this text</p></div>', "Only this text"),
    ("<p>One<p class=ad>Buy<p>Two<p>Three", "One Two Three"),
    ("<article><ul><li>One<li class=ad>Buy<ul><li>now</ul><li>Two</ul></article>", "One Two"),
    ('<article><p>Main words stand here</p><div class="cookie-notice">We use cookies</div><p>and go on</p></article>',
     "Main words stand here and go on"),
    ('<article><p>Main</p></article><section class="comments"><article class="comment"><p>First! A long remark of a reader'
     '</p></article></section>', "Main"),
    ('<div class="ad">left open <article><p>Main words</p></article>', "Main words"),
    ("<nav>Menu</nav><article>a &amp;&#x20;b<br>c<script>x()</script>\n\t d</article><footer>end</footer>", "a & b c d"),
])
def test_what_stays(page, text):
    assert main_text.best_text(page, {}) == text


def test_scan_decides_without_any_marks():
    links = "".join(f'<li><a href="/{i}">Link {i}</a></li>' for i in range(20))
    words = " ".join(f"word{i}" for i in range(60))
    assert main_text.best_text(f"<ul>{links}</ul><p>{words}</p><p>more</p><ul>{links}</ul>", COSTS) == f"{words} more"


def test_scan_finds_the_best_of_all_stretches():
    rng = random.Random(5)
    for _ in range(300):
        parts = [rng.choice(["<p>", "</p>", "<div>", "</div>", "<a>", "</a>", " w" * rng.randrange(1, 9)]) for _ in range(25)]
        page = "".join(parts)
        tokens = list(main_text.page_tokens(page))
        gains = [len(text.split()) if not tag else -COSTS[tag] for tag, text, _ in tokens]
        spans = [(sum(gains[i:j]), i, j) for i in range(len(gains)) for j in range(i + 1, len(gains) + 1)]
        best, i, j = max(spans, default=(0, 0, 0))
        want = sum(len(text.split()) for tag, text, _ in tokens[i:j] if not tag) if best > 0 else 0
        assert len(main_text.best_text(page, COSTS).split()) == want


def test_copies_of_a_page_count_once(spark):
    one, two = "<article><p>a</p></article><div>x</div>", "<article><p>b<p>c</article>"
    rows = spark.createDataFrame([(one,)] * 50 + [(two,), (None,), ("",)], "html string")
    distinct = spark.createDataFrame([(one,), (two,)], "html string")
    assert main_text.learn_tag_costs(rows) == main_text.learn_tag_costs(distinct) != {}
    assert main_text.learn_tag_costs(rows.filter("html = ''")) == {}
