"""Main text of made-up pages: what a site repeats goes, what an article says stays."""

from __future__ import annotations

import random
import re
import time
from collections import defaultdict

import pytest

from claimlens.llm import page_text
from claimlens.llm.page_text import extract_main_text, main_text, parsed

SCHEMA = "page_id long, url string, html string"


def test_names_inside_an_article_do_not_cost_it_text():
    html = (
        "<article><h2 id='related-work'>Related work</h2><p>It costs <span class='share-price'>12.50</span>, see"
        " <a class='nav-link'>here</a>.</p><pre>x = 1 <span class='hljs-comment'># one</span></pre>"
        "<section id='search'><p>Search trees</p></section><div class='notice'>Mind the gap.</div>"
        "<div class='share'>Tweet this</div></article><div class='notice'>We use cookies.</div>"
    )
    assert main_text(html).split("\n\n") == [
        "Related work", "It costs 12.50, see here.", "x = 1 # one", "Search trees", "Mind the gap."
    ]


@pytest.mark.parametrize("most_sent", [0, page_text.BROADCAST_TEMPLATES])
def test_recurring_blocks_equal_a_plain_count(spark, monkeypatch, most_sent):
    """Boxes without telling names, so that only counting can find them; some recur on too few articles."""
    monkeypatch.setattr(page_text, "BROADCAST_TEMPLATES", most_sent)
    rng = random.Random(4)
    pages, texts = [], {}
    for i in range(160):
        host = "big.example" if i % 4 else "small.example"
        story = rng.choice([f"Story {i}", "A story that many pages copy"])
        boxes = [f"Box {rng.choice([0, 1, 1, 2, 2, 2, 2, *range(3, 40)])}" for _ in range(2)]
        inner = f"<div><span>{boxes[0]}</span></div><p>{story}</p><div>{boxes[1]}</div><p>Quoted by all</p>"
        pages.append((i, f"https://{host}/{i}", f"<article>{inner}</article>" if i % 3 else inner))
        texts[i] = (host, [boxes[0], story, boxes[1], "Quoted by all"])
    around = defaultdict(set)
    for host, blocks in texts.values():
        for block in blocks[::2]:
            around[host, block].add(tuple(blocks))
    often = {box for box, articles in around.items() if len(articles) >= 5}
    expected = {
        i: "\n\n".join(b for b in blocks if not (b.startswith("Box") and (host, b) in often))
        for i, (host, blocks) in texts.items()
    }
    # In this plain count a box is a text; the same box with and without a span is one here.
    pages = [(i, url, re.sub("</?span>", "", html)) for i, url, html in pages]
    found = extract_main_text(spark.createDataFrame(pages, SCHEMA).repartition(4), least_articles=5).collect()
    assert {r["page_id"]: r["text"] for r in found} == expected
    assert sum(r["n_template_blocks"] for r in found) == sum(
        (host, b) in often for host, blocks in texts.values() for b in blocks
    )
    assert often and len(often) < len(around)


def test_copies_of_one_article_are_not_template(spark):
    pages = [(1, "http://a.example/", "<div><div>The whole story</div></div>")] * 30
    found = extract_main_text(spark.createDataFrame(pages, SCHEMA)).collect()
    assert [r["text"] for r in found] == ["The whole story"] * 30


def test_time_does_not_grow_with_the_square_of_the_depth():
    start = time.process_time()
    for html in ("<div>" * 20_000 + "</p>" * 20_000, "<div class='menu'>x" * 20_000):
        parsed(html).kept()
    assert time.process_time() - start < 5
