"""Round-trip tests for HTML extraction: render synthetic articles into site templates, then extract them."""

import html
import random
import re
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pairscore.llm import host_counts, html_extraction, queries
from pairscore.llm.html_blocks import parse_page
from pairscore.llm.html_extraction import (
    extract_main_text,
    build_suffix_array,
    compute_token_page_frequencies,
)
from tests.comparing import assert_rows
from tests.costs import bytes_moved
from tests.llm import corpora

SCHEMA = "page_id long, url string, html string"
COMMON_ARTICLE_LINE = "This line is part of a good many of the articles themselves."

SEMANTIC_SITE = """<html><head><title>Site</title><script>var x = "</p>";</script></head><body class="has-sidebar">
<header><h1>The Site</h1></header><nav><a href="/">Home</a></nav><div class="cookieNotice">{noise}</div>
<main><article><h1>{title}</h1>{body}<div class="x7">Tell all your friends and relations about this story</div>
<section><h3>2 Comments</h3><p>{noise}</p></section></article><div><p>{noise}</p></div></main>
<aside><article><p>{noise}</p></article></aside><form><label>{noise}</label></form><footer>{noise}</footer>"""

# This template has no semantic markup to identify the article.
PLAIN_SITE = """<body><div class="a"><div><a href="/">Home</a> <a href="/{title}">{title}</a></div></div>
<div class="b"><p>{blurb}</p><p>{blurb} again</p></div><div class="c"><h1>{title}</h1>{body}
<div class="e">Tell all your friends and relations about this story</div></div>
<div class="d"><p>All rights are reserved by the owners of this made-up site</p></div></body>"""


def make_site_pages(template, host, num_pages, rng):
    """Yield (URL, HTML, expected text) for each page. The second page duplicates the first page's article."""
    blurb = " ".join(corpora.generate_words(rng, 60))
    for i in range(num_pages):
        if i != 1:
            lines = [
                " ".join(corpora.generate_words(rng, rng.randrange(25, 60))) + " <&> é"
                for _ in range(3)
            ]
            title, lines = f"Story {i}", [
                *lines,
                f"Short{i}.",
                *[COMMON_ARTICLE_LINE] * (i % 3 == 0),
            ]
        body = "".join(
            f"<p> {html.escape(line).replace(' ', chr(10) + ' <i></i>', 2)}"
            for line in lines
        )
        page = template.format(
            title=title,
            body=body,
            blurb=blurb,
            noise=" ".join(corpora.generate_words(rng, 70)),
        )
        yield f"https://{host}/{i}", page + f"<div><a>{i}</a></div>", "\n".join(
            [title, *lines]
        )


@given(
    st.lists(st.lists(st.integers(0, 2), max_size=14), min_size=1, max_size=5),
    st.integers(1, 6),
)
@settings(deadline=None)
def test_suffix_array_is_sorted_and_page_frequencies_match_brute_force(
    pages, min_length
):
    tokens = np.array(sum(pages, []), np.int64)
    prefixes = [
        tokens[start : start + min_length].tolist()
        for start in build_suffix_array(tokens, min_length)[0]
    ]
    assert prefixes == sorted(prefixes) and len(prefixes) == len(tokens)

    def compute_page_frequency(text, pos):
        spans = combinations(range(len(text) + 1), 2)
        substrings = (
            text[start:end]
            for start, end in spans
            if start <= pos < end and end - start >= min_length
        )
        return max(
            (
                sum(substring in page_text for page_text in texts)
                for substring in substrings
            ),
            default=1,
        )

    texts = ["".join(map(str, page)) for page in pages]
    page_ids = np.repeat(np.arange(len(pages)), list(map(len, pages)))
    expected = [
        compute_page_frequency(text, pos) for text in texts for pos in range(len(text))
    ]
    assert (
        compute_token_page_frequencies(tokens, page_ids, min_length).tolist()
        == expected
    )


def test_extracts_articles_from_semantic_plain_sharded_and_single_page_sites(
    spark, monkeypatch
):
    monkeypatch.setattr(html_extraction, "SHARD_BYTES", 80_000)
    rng = random.Random(8)
    sites = [
        (SEMANTIC_SITE, "a.test", 12),
        (PLAIN_SITE, "b.test", 12),
        (PLAIN_SITE, "large.test", 150),
    ]
    pages = [
        page
        for template, host, num_pages in sites
        for page in make_site_pages(template, host, num_pages, rng)
    ]
    pages += (
        list(
            make_site_pages(
                SEMANTIC_SITE.replace("x7", "share-bar"), "alone.test", 1, rng
            )
        )
        * 3
    )
    long_text = " ".join(corpora.generate_words(rng, 100_000))
    pages += [
        (None, "<p>No address", "No address"),
        ("", None, ""),
        ("//c.test", "", ""),
        ("d.test", long_text, long_text),
    ]
    pages_df = spark.createDataFrame(
        [(i % 170 or None, url, page) for i, (url, page, _) in enumerate(pages)], SCHEMA
    )
    result_df = extract_main_text(corpora.with_conflicting_columns(pages_df)).select(
        "page_id", "url", "text", "n_chars"
    )
    assert_rows(
        result_df,
        [
            (i % 170 or None, url, text, len(text))
            for i, (url, _, text) in enumerate(pages)
        ],
    )


@pytest.mark.parametrize("broadcasts", [True, False])
def test_host_sharding_does_not_change_results(spark, monkeypatch, request, broadcasts):
    if not broadcasts:
        request.getfixturevalue("without_broadcasts")
    rng = random.Random(15)
    notice = "<div>Our offices stay closed for the whole of next week</div>"
    pages = list(make_site_pages(PLAIN_SITE, "large.test", 60, rng)) + list(
        make_site_pages(SEMANTIC_SITE, "other.test", 30, rng)
    )
    for i in (7, 41):
        url, page, text = pages[i]
        pages[i] = (
            url,
            page.replace('<div class="e">', notice + '<div class="e">'),
            text,
        )
    pages += [pages[7]] * 70 + [
        ("https://large.test/", None, ""),
        ("https://large.test/", "<p>Hi", "Hi"),
    ] * 9
    pages_df = spark.createDataFrame(
        [(i, url, page) for i, (url, page, _) in enumerate(pages)], SCHEMA
    )
    unsharded_rows = sorted(extract_main_text(pages_df).collect())
    monkeypatch.setattr(html_extraction, "SHARD_BYTES", 4_000)
    monkeypatch.setattr(html_extraction, "MIN_SHARD_PAGES", 1)
    sharded_rows = sorted(extract_main_text(pages_df).collect())
    assert [row.text for row in sharded_rows] == [text for _, _, text in pages]
    assert sharded_rows == unsharded_rows


def test_host_sharding_has_low_shuffle_overhead_and_tolerates_hash_collisions(
    spark, monkeypatch
):
    pages = make_site_pages(SEMANTIC_SITE, "large.test", 200, random.Random(19))
    rng = random.Random(20)
    results = []
    shuffle_bytes = []
    rows = [
        (i, url, f"{page}<p>{' '.join(corpora.generate_words(rng, 1_000))}")
        for i, (url, page, _) in enumerate(pages)
    ]
    for shard_bytes, hash_bits in [(1 << 30, 21), (400_000, 21), (400_000, 2)]:
        monkeypatch.setattr(html_extraction, "SHARD_BYTES", shard_bytes)
        monkeypatch.setattr(host_counts, "_LEADING_BITS", hash_bits)
        with bytes_moved(spark) as metrics:
            results.append(
                sorted(extract_main_text(spark.createDataFrame(rows, SCHEMA)).collect())
            )
        shuffle_bytes.append(metrics["shuffled"])
    assert results[0] == results[1] == results[2]
    assert shuffle_bytes[1] - shuffle_bytes[0] < 3 * sum(
        len(page.split()) for _, _, page in rows
    )
    assert not [table for table in spark.catalog.listTables() if not table.isTemporary]


def test_removes_boilerplate_on_three_pages_but_keeps_shared_paragraphs_and_quotations(
    spark,
):
    pages = list(make_site_pages(SEMANTIC_SITE, "a.test", 30, random.Random(16)))
    quotation = "We shall have more to say about this in due course"
    extra_html = f"<blockquote><p>{quotation}</p></blockquote><div>Order two pairs of boots and pay for only one</div>"
    for i in (5, 10, 20):
        url, page, text = pages[i]
        pages[i] = (
            url,
            page.replace('<div class="x7">', extra_html + '<div class="x7">'),
            f"{text}\n{quotation}",
        )
    shared_text = " ".join(corpora.generate_words(random.Random(17), 12))
    titles = [
        " ".join(corpora.generate_words(random.Random(seed), 9))
        for seed in range(18, 23)
    ]
    pages += [
        (
            "//a.test",
            f"<article><h1>{title}</h1><p>{shared_text}",
            f"{title}\n{shared_text}",
        )
        for title in titles
    ]
    pages_df = spark.createDataFrame(
        [(i, url, page) for i, (url, page, _) in enumerate(pages)], SCHEMA
    )
    assert_rows(
        extract_main_text(pages_df).select("page_id", "text"),
        [(i, page[2]) for i, page in enumerate(pages)],
    )


def test_extracts_articles_from_sample_pages(spark, sample_folder, sample_rows):
    def extract_article(page):
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        return "\n".join(
            filter(
                None,
                (" ".join(corpora.words(html.unescape(block))) for block in blocks),
            )
        )

    expected = [
        (row["page_id"], extract_article(row["html"])) for row in sample_rows("pages")
    ]
    assert_rows(
        queries.main_texts(spark, sample_folder).select("page_id", "text"), expected
    )


@pytest.mark.parametrize(
    ("page", "content"),
    [
        (
            "<p>a<b>b</b> &amp;&#233;&eacute; <!-- c --><br>d<li>e<li>f",
            ["ab &éé", "d", "e", "f"],
        ),
        ("<p>a <span hidden>b<span>c</span>d</span> e<style>f</style>", ["a e"]),
        ("<form><div class='sidebar-layout'><main><p>a</main></div></form>", ["a"]),
        (
            "<article><header><h1>a</h1><p>by</header><p>b<footer>c</footer></article>",
            ["a", "b"],
        ),
        (
            "<div id='comments'><article><p>a</article></div><h2 id='related-work'>b</h2>",
            ["b"],
        ),
        ("</div></p>a < b<![odd[c]]>" + "<div>" * 5000 + "d", ["a < b", "d"]),
    ],
    ids=["inline", "hidden", "wrapped", "own header", "comments", "broken"],
)
def test_parsed_content_matches_browser_rendering(page, content):
    assert [
        block.text for block in parse_page(page).blocks if not block.is_furniture
    ] == content


def test_extracts_article_from_single_page_site_regardless_of_layout(spark):
    comments = (
        "<div class=q><p>a reader goes on for longer than the article</p></div>" * 3
    )
    layouts = [
        f"<div class=a><h1>Title</h1><p>First part<p>Second part</div><div class=b>{comments}</div>",
        f"<div><p>Elsewhere today</div><h1>Title</h1><div class=a><p>First part<p>Second part</div><div>{comments}</div>",
        "<main><h1><a href=x>Title</a></h1><div class=a><p>First part</div><div class=b><p>Second part</div></main>",
        "<article><h1>Title</h1>First part<br>Second part<article>Nice</article><ul><li><a>More</a></ul></article>",
        "<h1>Title</h1><article><p>First part<p><a>Second</a> part</article><div><article><p>A teaser</article></div>",
        "<table><tr><td><a>Home</a><br><a>News</a><td><h1>Title</h1><p>First part<ul><li>Second part</ul></table>",
    ]
    rows = [(i, f"https://site{i}.test/", page) for i, page in enumerate(layouts)]
    result_df = extract_main_text(spark.createDataFrame(rows, SCHEMA)).select(
        "page_id", "text"
    )
    assert_rows(
        result_df, [(i, "Title\nFirst part\nSecond part") for i in range(len(layouts))]
    )


def test_empty_input_returns_no_rows(spark):
    assert extract_main_text(spark.createDataFrame([], SCHEMA)).collect() == []
