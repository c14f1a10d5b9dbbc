"""Main text of pages that are built from known blocks."""

from __future__ import annotations

import random

import pytest

from chatsieve.llm import main_text

TREE = main_text.grow(main_text.LABELLED_BLOCKS)
MENU = '<nav><ul><li><a href="/">Home</a><li><a href="/n">News</a></ul></nav>'
LONG = "This paragraph of a made-up article goes on for quite a few words, as such paragraphs do."


def sentence(r, least, most):
    return " ".join("".join(r.choices("abcdeé", k=r.randrange(1, 9))) for _ in range(r.randrange(least, most)))


@pytest.mark.parametrize("page, want", [
    (f'<div><a href="/">Menu</a></div><p>{LONG}</p><div><a href="/c">Contact</a></div>', LONG),
    (f'<h1>Bread</h1><p>{LONG}</p><div><a href="/c">Contact us</a></div>', f"Bread\n{LONG}"),
    (f'<article><h1>Bread</h1><p><a href="/a">By A. Writer</a></p><p>{LONG}</p></article>', f"Bread\nBy A. Writer\n{LONG}"),
    (f'<h1>Bread</h1><div><a href="/a">More</a></div><p>{LONG}</p>', f"Bread\n{LONG}"),
    ('<article><ul><li><a href="/1">One</a><li><a href="/2">Two</a><li><a href="/3">Three</a></ul></article>', "One\nTwo\nThree"),
    (f'<article><section class="social-history market-share"><p>{LONG}</p></section></article>', LONG),
    (f'<article class="comments-open"><p>{LONG}</p><div class="shareButtons">Share this</div></article>', LONG),
    (f'<div>{LONG}</div>', LONG),
    (f'<article><p>{"word " * 200_000}</p></article>', ("word " * 200_000).strip()),
    (MENU, ""),
])
def test_single_pages(page, want):
    assert main_text.main_text(page, TREE) == want


def test_pages_of_known_blocks():
    r = random.Random(5)
    text = lambda: sentence(r, 1, 60)
    chrome = [
        lambda: MENU, lambda: f'<div class="ad">{text()}</div>', lambda: f"<aside><p>{text()}</p></aside>",
        lambda: f'<div id="cookie-notice"><p>{text()}</p></div>', lambda: f"<form><label>{text()}</label><input></form>",
        lambda: f'<div class="related posts-list related-links"><p>{text()}</p></div>', lambda: f"<script>{text()}</script>",
        lambda: f'<section class="comments"><h2>{text()}</h2><p>{text()}</p></section>', lambda: f"<!-- {text()} -->"]
    for _ in range(400):
        want, body = [], []
        for _ in range(r.randrange(1, 12)):
            if r.random() < 0.3:
                body.append(r.choice(chrome)())
                continue
            block = text()
            want.append(block)
            tag = r.choice(["p", "h2", "blockquote", "p"])
            body.append(f"<{tag}>" + block.replace(" ", r.choice([" ", "\n ", "&#32;", " <!-- x -->"])) + f"</{tag}>")
        inner = "".join(body)
        page = r.choice([f"<article>{inner}</article>", f"<main><div>{inner}</div></main>", f"<div>{inner}</div>"])
        page = f"<head><title>{text()}</title></head><body>{MENU}<header>{text()}</header>{page}<footer><p>{text()}</p></footer>"
        assert main_text.main_text(page, TREE) == "\n".join(want), page


def test_odd_tables(spark):
    schema = "page_id long, url string, html string, text string, n_chars int"
    rows = [(1, "u", f"<p>{LONG}</p>", "old", 3), (1, "u", f"<p>{LONG}</p>", "old", 3), (None, None, None, None, None), (2, "", "", "", 0)]
    found = main_text.extract(spark.createDataFrame(rows, schema))
    assert found.columns == ["page_id", "url", "text", "n_chars"]
    assert sorted(r.text for r in found.collect()) == ["", "", LONG, LONG]
    assert main_text.extract(spark.createDataFrame([], schema)).collect() == []
