import html
import re

import numpy as np
import pytest

from ebbwatch.llm import queries
from ebbwatch.llm.main_text import BoilerplateRules, extract_main_text, suffix_array
from ebbwatch.llm.markup import BLOCK_SEPARATOR, FURNITURE, token_stream
from ebbwatch.runtime import create_local_df
from tests.helpers import assert_same_rows, get_physical_plan, collect_rows
from tests.llm.corpus import generate_text, add_conflicting_columns

PAGE_SCHEMA = "page_id long, url string, html string"


def make_non_semantic_page(page_number: int, article: str) -> str:
    """Build a synthetic page with no semantic markup to distinguish boilerplate from content."""
    menu = "".join(f"<div>{word}</div>" for word in generate_text(-1, 7).split())
    return (
        f"<body>{menu}<div>{generate_text(1000 + page_number % 4, 15)}</div><div>{article}</div>"
        f"<div>{generate_text(2000, 12)} day{page_number} {generate_text(2001, 12)}</div></body>"
    )


@pytest.mark.parametrize("depth", [1, 3, 8])
@pytest.mark.parametrize("size", [0, 2, 300])
def test_suffix_array_sorts_and_groups_suffixes(size, depth):
    tokens = np.random.default_rng(size).integers(0, 2, size)
    order, intervals = suffix_array(tokens, depth)
    prefixes = [tuple(tokens[i : i + depth]) for i in order]
    assert sorted(order) == list(range(size)) and prefixes == sorted(prefixes)
    assert [prefixes[i] for i in intervals[:-1]] == sorted(set(prefixes))


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("<p>un<b>bro</b>ken<br>next\n\t line<p>a", "unbroken next line a"),
        ("&lt;b&gt; &amp;amp; &#233;", "<b> &amp; é"),
        (
            '<title>t</title><script>x="</p>"</script><STYLE>p{}</STYLE><!-- <p>no -->1 < 2',
            "1 < 2",
        ),
        ('<div title="a>b">kept</div><div class="top ad">no</div>', "kept"),
        ("<form>no<article>Body<div class=share>no</div></article></form>", "Body"),
        ("<p id=comments>no<p>kept", "kept"),
        (
            "<nav>no</nav>no<article><header><h1>Head</h1></header>Body</article>no",
            "Head Body",
        ),
        (
            "<main><p>Body <b hidden>no</b>text<form>no</form><aside><article>no",
            "Body text",
        ),
        (
            "<ul><li><a>One</a><li><a>Two</a></ul><p>See <a>this</a>.</p></div></b>",
            "See this.",
        ),
        (
            "<div class='has-sidebar'>kept<svg/> too</div><script>never closed",
            "kept too",
        ),
        ("&#" + "9" * 5000 + "; <a " * 20_000, "�"),
    ],
    ids=range(11),
)
def test_html_parsing_matches_browser_behaviour(page, text):
    blocks = [
        block.strip().split(" ", 1)
        for block in token_stream(page).split(BLOCK_SEPARATOR)[1:]
    ]
    assert (
        " ".join(words for marker, words in blocks if int(marker[0]) != FURNITURE)
        == text
    )


@pytest.mark.parametrize("shard_bytes", [1 << 20, 6000])
def test_detects_boilerplate_by_repetition_regardless_of_sharding(
    spark, at_scale, shard_bytes
):
    articles = [f"start{i} {generate_text(i, 60)} end{i}" for i in range(40)]
    rows = [
        (i, f"http://a.example/{i}", make_non_semantic_page(i, articles[i]))
        for i in range(40)
    ]
    # The same text is unique on another host, so it is not boilerplate there.
    articles.append(generate_text(2000, 12))
    rows.append((40, "http://b.example/", f"<div>{articles[-1]}</div>"))
    pages_df = create_local_df(spark, rows, PAGE_SCHEMA)
    assert_same_rows(
        extract_main_text(pages_df, BoilerplateRules(shard_bytes=shard_bytes)),
        [(*row[:2], text, len(text)) for row, text in zip(rows, articles, strict=True)],
    )


@pytest.mark.parametrize("shard_bytes", [1 << 20, 2000])
def test_removes_infrequent_boilerplate_on_large_host(spark, at_scale, shard_bytes):
    articles = [f"start{i} {generate_text(i, 30)} end{i}" for i in range(400)]
    notices = [generate_text(3000, 12)] * 2 + [generate_text(3001, 12)] * 3 + [""] * 395
    rows = [
        (i, f"http://a.example/{i}", f"<div>{notices[i]}</div><div>{articles[i]}</div>")
        for i in range(400)
    ]
    pages_df = create_local_df(spark, rows, PAGE_SCHEMA)
    result_df = extract_main_text(pages_df, BoilerplateRules(shard_bytes=shard_bytes))
    assert_same_rows(result_df.select("page_id", "text"), enumerate(articles))


@pytest.mark.parametrize("shard_bytes", [1 << 20, 3000, 200])
def test_semantic_pages_count_towards_repetition_regardless_of_sharding(
    spark, shard_bytes
):
    texts = [f"a{i} {generate_text(i, 30)} z{i}" for i in range(41)]
    rows = [
        (
            i,
            f"http://{'ab'[i % 2]}.example/",
            f"<article><p>{text}<p>{generate_text(98, 10)}</article>",
        )
        for i, text in enumerate(texts[:40])
    ]
    # The only page without semantic markup includes an article from the same host as a teaser.
    rows.append(
        (40, "http://a.example/", f"<div>{texts[40]}</div><div>{texts[0]}</div>")
    )
    pages_df = create_local_df(spark, rows, PAGE_SCHEMA)
    result_df = extract_main_text(pages_df, BoilerplateRules(shard_bytes=shard_bytes))
    assert_same_rows(result_df.select("page_id", "text"), enumerate(texts))


def test_removes_sitewide_lines_but_keeps_quoted_passages(spark):
    texts = [
        f"a{i} {generate_text(i, 30)} z{i}" + f" {generate_text(99, 50)}" * (i < 3)
        for i in range(10)
    ]
    rows = [
        (
            i,
            "http://a.example/",
            f"<article><p>{text}<p>{generate_text(98, 10)}</article>",
        )
        for i, text in enumerate(texts)
    ]
    result_df = extract_main_text(create_local_df(spark, rows, PAGE_SCHEMA))
    assert_same_rows(result_df.select("page_id", "text"), enumerate(texts))


def test_returns_one_row_per_edge_case_page(spark):
    long_text = generate_text(1, 60_000)
    duplicate_text = generate_text(2, 40)
    cases = [
        (1, None, None, ""),
        (None, "", "", ""),
        (2, "http://x", "<nav>menu</nav>", ""),
    ]
    cases += [
        (2, "no scheme", "😀 plain", "😀 plain"),
        (3, "http://y/", f"<p>{long_text}", long_text),
    ]
    cases += [(4, "http://z/", f"<p>{duplicate_text}</p>", duplicate_text)] * 6 + [
        (5, "http://w/", None, "")
    ]
    pages_df = add_conflicting_columns(
        create_local_df(spark, [case[:3] for case in cases], PAGE_SCHEMA)
    )
    expected = [(page_id, url, text, len(text)) for page_id, url, _, text in cases]
    assert_same_rows(extract_main_text(pages_df), expected)
    assert collect_rows(extract_main_text(pages_df.limit(0))) == []


def test_query_extracts_articles_and_parses_each_page_once(spark, sample_dir):
    expected = []
    for page_id, url, page in collect_rows(
        queries.read_corpus_table(spark, sample_dir, "pages")
    ):
        article = re.sub(
            "<[^>]*>", " ", re.search("<article>.*</article>", page, re.DOTALL)[0]
        )
        text = " ".join(html.unescape(article).split())
        expected.append((page_id, url, text, len(text)))
    result_df = queries.page_texts(spark, sample_dir)
    assert_same_rows(result_df, expected)
    assert (
        get_physical_plan(result_df).partition("Initial Plan")[0].count("MapInArrow")
        == 1
    )
