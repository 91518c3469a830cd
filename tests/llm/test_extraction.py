"""Tests for wrapper induction and main text extraction. All sites and pages are synthetic."""

import html
import random
import re
from functools import reduce
from unittest import mock

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from branchwork.llm import extraction
from branchwork.llm.article import Template
from branchwork.llm.extraction import extract_main_text, infer_wrappers
from branchwork.llm.markup import Block, label_of, tokenize
from branchwork.llm.queries import page_texts
from branchwork.llm.wrappers import (
    TEXT,
    format_wrapper,
    from_json,
    generalise,
    build_page_wrapper,
    to_json,
)
from tests.llm import corpora
from tests.support import assert_same_rows

# Page layouts that surround the article's ``title`` and ``body`` with static and per-page boilerplate.
LAYOUTS = {
    "marked": """<header><h1>The Site</h1><nav>{menu}</nav></header><div class="cookie-notice">We use cookies.</div>
        <main><article><header><h1>{title}</h1></header>{body}<div class="ad">{advert}</div>
        <form><label>Mail</label><button>Go</button></form></article><section id="comments">{comments}</section></main>
        <aside>{teaser}</aside><footer>{advert}</footer>""",
    "meaningless names": """<div class="k1">{menu}</div><div class="q">{advert}</div><div class="w"><div class="z3">
        <h1>{title}</h1>{body}<p class="m">Please tell your friends about this site.</p></div>
        <div class="v">{comments}</div><div class="t">{teaser}</div></div><div class="e">All rights reserved.</div>""",
    "no names": """<div>{menu}</div>{maybe_notice}<div><h1>{title}</h1>{body}</div><div>{comments}</div>
        <div>{advert}</div>""",
    "headline apart": """<form><div id="a">{menu}</div><div id="b" class="has-sidebar"><h1>{title}</h1>
        <div id="c">{body}</div><div id="d">{comments}</div></div><div id="e">{teaser}</div></form>""",
    "all in one": """<div class="r">{menu}</div><article><h1>{title}</h1><div class="u">{stock_advert}</div>{body}
        <h5>More to read</h5><div class="y">{menu}</div><h5>What readers say</h5>{comments}</article>""",
    "lesser headline": """<div id="header"><h1>The Site</h1></div><div class="post"><h2>{title}</h2>
        <div class="entry">{body}</div></div><div><article>{teaser}</article><article>{teaser}</article></div>""",
    "table": """<table><tr><td>The Site<tr><td>{menu}<td><h1>{title}</h1>{body}<td>{advert}</table>""",
}


def generate_page(layout, seed):
    """Return a page's HTML and its article text. Every fifth article is shorter than the comments below it."""
    rng = random.Random(seed)

    def make_text(num_words):
        return corpora.generate_prose(rng.random(), num_words)

    title, blocks = make_text(5), [
        ("p", make_text(8 if seed % 5 == 0 else 60) + " <&>")
    ]
    blocks += [
        (rng.choice(["p", "p", "p", "h2", "blockquote", "li"]), make_text(30))
        for _ in range(seed % 5 * 2)
    ]
    body = "".join(
        f"<{tag}>{html.escape(text)}</{tag}>".replace(" ", " <i></i>\n", 1)
        for tag, text in blocks
    )
    parts = {
        "title": title,
        "body": re.sub("(<li>.*?</li>)", r"<ul>\1</ul>", body, flags=re.DOTALL),
        "menu": "<ul>"
        + "".join(
            f"<li><a href='/x?a>b'>{make_text(1)}</a>" for _ in range(rng.randint(3, 7))
        )
        + "</ul>",
        "advert": make_text(12),
        "stock_advert": corpora.generate_prose(seed % 4, 12),
        "teaser": f"<h3>{make_text(3)}</h3><p>{make_text(20)}</p>",
        "comments": "".join(
            f"<div><h4>{make_text(1)}</h4><p>{make_text(25)}</p></div>"
            for _ in range(rng.randint(0, 6))
        ),
        "maybe_notice": rng.choice(["", "<div>The site is closed on Sunday.</div>"]),
    }
    head = f"<!DOCTYPE html><head><title>{title}</title><script>if (a<b) write('<p>no</p>')</script></head>"
    return f"{head}<body>{LAYOUTS[layout].format(**parts)}", "\n".join(
        [title, *(text for _, text in blocks)]
    )


def read(source):
    return build_page_wrapper(*tokenize(source, label_of))


def merge_wrappers(wrappers):
    return reduce(lambda acc, wrapper: generalise(acc, wrapper) or acc, wrappers)


def induce_wrapper(sources):
    return merge_wrappers([read(source)[0] for source in sources])


def extract_article_text(source, wrapper=None):
    page, texts = read(source)
    return "\n".join(
        texts[block] for block in Template(wrapper or page).article_blocks(page)
    )


def matches(wrapper, source):
    """Return whether the wrapper, treated as a regular expression, matches the page's tokens. Explores every path."""
    tokens = [
        TEXT if isinstance(token, Block) else token
        for token in tokenize(source, label_of)[0]
    ]

    def match_token(token, positions):
        return {
            position + 1
            for position in positions
            if tokens[position : position + 1] == [token]
        }

    def match_node(node, positions):
        after_label = match_token(node.label, positions)
        return (
            after_label
            if node.label == TEXT or not after_label
            else match_token(None, match_content(node, after_label))
        )

    def match_content(node, positions):
        for factor in node.factors:
            assert factor.repeated or len(factor.nodes) == 1
            reached, frontier = set(), positions
            while (
                frontier := set().union(
                    *(match_node(child, frontier) for child in factor.nodes.values())
                )
                - reached
            ):
                reached |= frontier
                frontier = frontier if factor.repeated else set()
            positions = reached | positions if factor.optional else reached
        return positions

    return len(tokens) in match_content(wrapper, {0})


def make_pages_df(spark, rows):
    schema = pa.schema({"page_id": pa.int64(), "url": pa.string(), "html": pa.string()})
    df = spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )
    return df.selectExpr(
        "*",
        *(
            f"'clash' AS {name}"
            for name in ("host", "wrapper", "text", "n_chars", "lane")
        ),
    )


@pytest.mark.parametrize(
    "sources, inferred",
    [
        (
            ["<p>same</p><h2>one</h2>", "<p>same</p><h2>two</h2>"],
            "<p>#constant</p><h2>#text</h2>",
        ),
        (
            ["<h1>a</h1><pre>b</pre>", "<h1>c</h1>"],
            "<h1>#text</h1>(<pre>#constant</pre>)?",
        ),
        (["<ul><li>a</ul>", "<ul><li>b<li>c</ul>"], "<ul>(<li>#text</li>)+</ul>"),
        (
            ["<div><p>a</div>", "<div><p>b</div><div><p>c</div>"],
            "(<div><p>#text</p></div>)+",
        ),
        (
            ["<dl><dt>a<dd>b</dl>", "<dl><dt>c<dd>d<dt>e<dd>f</dl>"],
            "<dl>((<dt>#text</dt>)?(<dd>#text</dd>)?)+</dl>",
        ),
        (
            ["<div><p>a</div>", "<div>b</div><div><p>c</div>"],
            "(<div>#constant</div>)?<div><p>#text</p></div>",
        ),
    ],
)
def test_mismatches_generalise_to_text_slots_optionals_and_repeats(sources, inferred):
    assert format_wrapper(induce_wrapper(sources)) == inferred


TAG_SOUP = st.lists(
    st.sampled_from(
        "<div> </div> <div> </div> <p> </p> <ul> <li> </ul> <h1> <td> <br> <a> <nav> </nav> x y".split()
    ),
    max_size=25,
).map("".join)


@settings(max_examples=400, deadline=None)
@given(st.lists(st.lists(TAG_SOUP, min_size=1, max_size=4), min_size=1, max_size=3))
def test_wrappers_merged_in_any_grouping_match_every_page(groups):
    wrapper = merge_wrappers(
        [from_json(to_json(induce_wrapper(group))) for group in groups]
    )
    for source in (source for group in groups for source in group):
        assert matches(wrapper, source)
        assert set(extract_article_text(source, wrapper)) <= set("xy\n")


@pytest.mark.parametrize("layout", LAYOUTS)
def test_wrapper_extracts_articles_from_held_out_pages(layout):
    wrapper = induce_wrapper(generate_page(layout, seed)[0] for seed in range(1, 30))
    for source, article in (generate_page(layout, seed) for seed in range(30, 80)):
        assert extract_article_text(source, wrapper) == article


def test_empty_article_does_not_fall_back_to_ads_or_comments():
    wrapper = induce_wrapper(
        generate_page("meaningless names", seed)[0] for seed in range(30)
    )
    boilerplate_html = re.sub(
        '<h1>.*(?=<p class="m">)',
        "",
        generate_page("meaningless names", 31)[0],
        flags=re.DOTALL,
    )
    assert extract_article_text(boilerplate_html) and not extract_article_text(
        boilerplate_html, wrapper
    )


def test_unmarked_boilerplate_is_retained_without_wrapper():
    source, article = generate_page("meaningless names", 1)
    assert (
        extract_article_text(source)
        == article + "\nPlease tell your friends about this site."
    )


def test_duplicate_articles_are_not_treated_as_boilerplate():
    copies = [
        f"<title>T</title><div class='x'>Offer {n}</div><div><h1>T</h1><p>The one story.</div>"
        for n in range(9)
    ]
    assert (
        extract_article_text(copies[0], induce_wrapper(copies)) == "T\nThe one story."
    )


@pytest.mark.parametrize(
    "source, text",
    [
        ("plain  words\n only", "plain words only"),
        (
            "<P>a&amp;lt;b &#233;&#x1F642;&nbsp; c &unknown; 1 < 2",
            "a&lt;b é🙂 c &unknown; 1 < 2",
        ),
        ("<p>a&#" + "9" * 5_000 + ";&#00000000065;", "a�A"),
        ("<p><b>un<i>closed<br><p>next<br>line</div></b>", "unclosed\nnext\nline"),
        (
            "<p>a<!-- <p>no --> b<span hidden>no</span><svg/> c<script>never closed<p>no",
            "a b c",
        ),
        (
            "<article><p>Story.<article><p>A reply that is longer.</article></article>",
            "Story.",
        ),
        ("<nav>menu</nav><footer>end</footer>", ""),
        ("<div>" * 5_000 + "<nav>menu</nav><p>deep</p><p>down", "deep\ndown"),
        ("<p>cut" + "<a b='" * 50_000, "cut"),
    ],
    ids=range(9),
)
def test_malformed_and_unusual_markup(source, text):
    assert (
        extract_article_text(
            source, from_json(to_json(induce_wrapper([source, source])))
        )
        == extract_article_text(source)
        == text
    )


def test_infers_wrappers_per_host_across_partitions_and_preserves_edge_case_rows(
    shuffling_spark,
):
    hosts = [*LAYOUTS, *["no names"] * 3]
    sites = [
        (f"//{host.replace(' ', '-')}.example/", *generate_page(host, n))
        for n, host in enumerate(hosts * 21)
    ]
    hostless_page = generate_page("marked", 1)
    paragraph = corpora.generate_prose("long", 60)
    sites += [
        (None, *hostless_page),
        ("no host", *hostless_page),
        (sites[0][0], None, ""),
        (None, "", ""),
        sites[0],
    ]
    sites.append(
        (
            "//long.example",
            f"<h2>{paragraph}</h2><p>{paragraph}" * 3_000,
            "\n".join([paragraph] * 6_000),
        )
    )
    rows = [(None if i == 3 else i // 2, *site) for i, site in enumerate(sites)]
    pages_df = make_pages_df(shuffling_spark, [row[:3] for row in rows]).repartition(7)
    with mock.patch.object(extraction, "MERGED_AT_ONCE", 3):
        texts_df = extract_main_text(pages_df)
    assert texts_df.dtypes == [
        ("page_id", "bigint"),
        ("url", "string"),
        ("text", "string"),
        ("n_chars", "bigint"),
    ]
    assert_same_rows(
        texts_df, [(page_id, url, text, len(text)) for page_id, url, _, text in rows]
    )


def test_host_without_template_has_bounded_wrapper_size_and_preserves_text(spark):
    class_names = corpora.generate_words("names", 150)
    rows = [
        (n, "http://a.example", f"<div class='{name}'><p>Story {n}.</div>")
        for n, name in enumerate(class_names)
    ]
    wrappers_df = infer_wrappers(make_pages_df(spark, rows), most_nodes=20)
    ((page_count, inferred),) = wrappers_df.select("pages", "expression").collect()
    assert page_count == len(rows) and inferred.count("</") <= 20
    texts_df = extract_main_text(make_pages_df(spark, rows), wrappers_df)
    assert_same_rows(
        texts_df.select("page_id", "text"),
        [(n, f"Story {n}.") for n in range(len(rows))],
    )


def test_empty_input_returns_no_rows(spark):
    assert extract_main_text(make_pages_df(spark, [])).count() == 0


def test_sample_text_matches_article_element_blocks(spark, sample):
    def parse_article(source):
        blocks = re.split(
            "</?(?:p|h1|br)>",
            re.search("<article>(.*)</article>", source, re.DOTALL)[1],
        )
        return "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(block.replace("<b>", "")).split())
                    for block in blocks
                ),
            )
        )

    expected = [
        (page["page_id"], parse_article(page["html"]))
        for page in corpora.read_rows(sample, "pages")
    ]
    assert_same_rows(page_texts(spark, sample).select("page_id", "text"), expected)
