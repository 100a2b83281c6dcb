import html
import random
import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelwise.llm import jobs
from reelwise.llm.html_text import extract_main_text, parse_main_text
from tests.llm.support import sort_rows, collect_sorted_rows, read_sample_table, table
from tests.support import sample_data_dir, to_sorted_tuples

# All pages defined here are synthetic test data.
FIRST_PARAGRAPH = "The first paragraph is long enough to count, has commas, and goes on for a while, too."
SECOND_PARAGRAPH = "The second paragraph, which follows it, is about as long and also ends like a sentence."
BODY = f"<p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p>"
READER_COMMENTS = (
    "<p>I disagree, strongly, and at length, with many, many commas, as readers do.</p>"
    * 9
)
LINKS = "".join(
    f"<li><a href='/{n}'>Another story, with a long title, number {n}</a>"
    for n in range(9)
)

LAYOUTS = {
    "semantic": f"<header>Site</header><nav>{LINKS}</nav><main><article>{BODY}</article>"
    f"<aside>{READER_COMMENTS}</aside></main><footer>{FIRST_PARAGRAPH}</footer>",
    "named": f"<div id='siteHeader'>Site</div><div class='cookie-notice'>{FIRST_PARAGRAPH}</div>"
    f"<div class='post'>{BODY}</div><div id='comments'><article>{READER_COMMENTS}</article></div>",
    "unnamed": f"<div><ul>{LINKS}</ul></div><div>{BODY}</div><div>Imprint</div>",
    "table": f"<table><tr><td><ul>{LINKS}</ul><td>{FIRST_PARAGRAPH}<br><br>{SECOND_PARAGRAPH}<tr><td>Imprint</table>",
    "split by an advert": f"<div><div><p>{FIRST_PARAGRAPH}</div><div class=ad>Buy, now</div>"
    f"<div><p>{SECOND_PARAGRAPH}</div></div>",
    "sections": f"<article><section><p>{FIRST_PARAGRAPH}</section>"
    f"<section><div>{SECOND_PARAGRAPH}</div></section></article>",
    "intruders": f"<article><p>{FIRST_PARAGRAPH}<span class='sponsored'>Buy</span>"
    "<form><label>Mail</label></form>"
    f"<script>w('</p><p>x')</script><style>p{{}}</style><!-- <p>old --><p hidden>no</p>"
    f"<div style='display: none'>no</div><p>{SECOND_PARAGRAPH}<ul>{LINKS}</ul></article>",
    "wrapped": f"<body class='has-sidebar'><form><div class='with-sidebar'>"
    f"<main>{BODY}</main></div></form>",
    "unclosed": f"<html><head><title>Title</title><body><div><b><p>{FIRST_PARAGRAPH}</b></span><p><i>{SECOND_PARAGRAPH}",
    "bare text": f"{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    assert parse_main_text(LAYOUTS[layout]) == f"{FIRST_PARAGRAPH} {SECOND_PARAGRAPH}"


def test_preserves_all_article_content_in_order():
    page = (
        "<div><h1>A &amp; B</h1><p>un<b>break</b>able&nbsp;\n &#x1F600;&lt;p&gt; "
        "<a href=x>link</a></p>loose<ul><li>one<li>two</ul>"
        f"<table><tr><td>1<td>2</table><blockquote>{BODY}</blockquote>"
        "<pre>x  <span class=comment># y</span></pre><p>Hi</p></div>"
    )
    assert (
        parse_main_text(page)
        == f"A & B unbreakable 😀<p> link loose one two 1 2 {FIRST_PARAGRAPH} {SECOND_PARAGRAPH} x # y Hi"
    )


FOUR = BODY * 2
STORY = f"{FIRST_PARAGRAPH} {SECOND_PARAGRAPH} {FIRST_PARAGRAPH} {SECOND_PARAGRAPH}"
MISLEADING_LAYOUTS = {
    f'<article class="post category-social"><h2>T</h2>{FOUR}</article>': f"T {STORY}",
    f'<article class="story sponsored">{FOUR}</article><div>Imprint</div>': STORY,
    f'<div class="content-sidebar-wrap"><article>{FOUR}</article></div>': STORY,
    f'<div class="sidebar-left"><div>{FOUR}</div></div><div>Imprint</div>': STORY,
    f'<x-shell class="menu-open"><div>{FOUR}</div></x-shell>': STORY,
    f'<form><div id="content"><h2>T</h2>{FOUR}</div></form>': f"T {STORY}",
    f'<main><h1>T</h1><article class="post has-comments">{FOUR}</article></main>': f"T {STORY}",
    f'<div><a name="top">{FOUR}</div>': STORY,
    f'<div>{FOUR}</div><div class="text-center"><p>Call us today.</p></div>': STORY,
    f"<div>{FOUR}</div><article><p>Next week, a story about something else.</p></article>": STORY,
    f"<main><header><h1>T</h1></header>{FOUR}</main>": f"T {STORY}",
    f'<article>{BODY}<section id="related-work">{BODY}</section></article>': STORY,
    f'<article>{FOUR}<ol class="commentlist"><li>{READER_COMMENTS}</ol></article>': STORY,
    f'<article>{FOUR}<section id="reader-comments">{READER_COMMENTS}</section></article>': STORY,
    f'<article>{FOUR}<div id="comments">{READER_COMMENTS * 20}</div></article>': STORY,
    f'<div>{FOUR}</div><div class="post-comments">{READER_COMMENTS}</div>': STORY,
    f'<div>{FOUR}</div><div id="comments">{READER_COMMENTS * 500}</div>': STORY,
}


@pytest.mark.parametrize("page", MISLEADING_LAYOUTS, ids=range(len(MISLEADING_LAYOUTS)))
def test_content_scores_override_misleading_attributes_and_tags(page):
    assert parse_main_text(page) == MISLEADING_LAYOUTS[page]


def generate_random_div(rng, depth):
    """Generate two or more children, each a nested div or ``(link text, plain text)`` paragraph."""

    def generate_words(n_words):
        return "".join(
            f"w{rng.randrange(99)}{rng.choice('----,')}" for _ in range(n_words)
        )

    def generate_paragraph():
        return generate_words(rng.choice([0, 0, 2, 20])), generate_words(
            rng.randint(1, 90)
        )

    children = range(rng.randint(2, 4))
    div_flags = [depth and rng.random() < 0.5 for _ in children]
    return [
        generate_random_div(rng, depth - 1) if is_div else generate_paragraph()
        for is_div in div_flags
    ]


def markup(node):
    if isinstance(node, list):
        return f"<div>{''.join(map(markup, node))}</div>"
    return f"<p><a href=x>{node[0]}</a>{node[1]}</p>"


def scored_by_recursion(root):
    """Extract the main text from a tree of divs with no class or ID, scoring each from scratch."""

    def walk(node, depth=0):
        yield node, depth
        for child in node if isinstance(node, list) else ():
            yield from walk(child, depth + 1)

    def find_paragraphs(node):
        return [
            (element, depth)
            for element, depth in walk(node)
            if isinstance(element, tuple)
        ]

    def link_density(node):
        link_len, plain_len = (
            sum(len(parts[i]) for parts, _ in find_paragraphs(node)) for i in (0, 1)
        )
        return link_len / (link_len + plain_len)

    def score(node):
        depth_weights = {1: 1, 2: 1 / 2, 3: 1 / 6, 4: 1 / 9, 5: 1 / 12}
        total = 0
        for parts, depth in find_paragraphs(node):
            text = "".join(parts)
            paragraph_score = (
                min(len(text) / 25, 1) + text.count(",") + min(len(text) // 100, 3)
            )
            total += paragraph_score * depth_weights.get(depth, 0)
        return total * (1 - link_density(node))

    def get_texts(node):
        if isinstance(node, tuple):
            return ["".join(node)]
        content = (
            child
            for child in node
            if isinstance(child, tuple) or link_density(child) <= 0.5
        )
        return [text for child in content for text in get_texts(child)]

    def is_content(node):
        is_prose = isinstance(node, tuple) and len("".join(node)) >= 80
        return link_density(node) <= 0.25 and (
            is_prose or score(node) >= 0.2 * score(best)
        )

    divs = [node for node, _ in walk(root) if isinstance(node, list)]
    best = max(divs, key=score)
    siblings = next(
        (node for node in divs if any(child is best for child in node)), [best]
    )
    return " ".join(
        t
        for node in siblings
        if node is best or is_content(node)
        for t in get_texts(node)
    )


def test_job_matches_recursive_scorer_on_pages_without_semantic_hints(spark, tmp_path):
    trees = [generate_random_div(random.Random(seed), depth=6) for seed in range(300)]
    rows = [(page_id, "url", markup(tree)) for page_id, tree in enumerate(trees)]
    pages = table(spark, rows, "page_id bigint, url string, html string")
    pages.write.parquet(str(tmp_path / "pages.parquet"))
    actual = [
        text
        for _, _, text, _ in to_sorted_tuples(jobs.page_texts(spark, str(tmp_path)))
    ]
    assert actual == list(map(scored_by_recursion, trees))


@pytest.mark.parametrize(
    "page_of",
    [
        lambda n: "<b>" * n + "<div>" + "<i>" * n + "text" + "</b>" * n,
        lambda n: "<ul>text" * n,
    ],
    ids=["misnested", "nested lists"],
)
def test_parse_time_scales_linearly_with_page_size(page_of):
    def measure_parse_time(n_tags):
        start_time = time.process_time()
        assert parse_main_text(page_of(n_tags)).endswith("text")
        return time.process_time() - start_time

    assert measure_parse_time(100_000) < 40 * measure_parse_time(10_000)


FRAGMENTS = (
    "<p> </p> <div> </div> <a> </a> <b> </b> <li> <td> <tr> <table> </table> <nav> </nav> "
    "<article> <svg/> </svg> <br/> <form> <h1> <![x <!-- --> <? & &#99999999999; < > text,text"
).split()


@settings(max_examples=1000, deadline=None, database=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join))
def test_malformed_html_yields_whitespace_normalized_text(page):
    text = parse_main_text(page)
    assert text == " ".join(text.split())


def test_edge_case_rows(spark):
    expected = [
        (None, ""),
        ("", ""),
        (
            f"<nav>{LINKS}</nav><div class=ad>{FIRST_PARAGRAPH}</div><article></article><footer>{SECOND_PARAGRAPH}",
            "",
        ),
        ("\ufeff<p>Hi", "Hi"),
        ("\ufeff<p>Hi", "Hi"),
        ("<div><b>" * 20_000 + FIRST_PARAGRAPH, FIRST_PARAGRAPH),
        (BODY * 5000, " ".join([FIRST_PARAGRAPH, SECOND_PARAGRAPH] * 5000)),
    ]
    pages = table(
        spark, [(page, "old") for page, _ in expected], "html string, text string"
    )
    assert collect_sorted_rows(extract_main_text(pages), "html", "text") == sort_rows(
        expected
    )
    assert extract_main_text(pages.limit(0)).collect() == []


def test_job_extracts_articles_from_sample_pages(spark):
    def build_expected_row(row):
        article_html = re.search("(?s)<article>(.*)</article>", row["html"])[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article_html)).split())
        return row["page_id"], row["url"], text, len(text)

    expected = sort_rows(
        map(build_expected_row, read_sample_table("pages", "sf0.01").to_pylist())
    )
    assert (
        to_sorted_tuples(jobs.page_texts(spark, sample_data_dir("sf0.01"))) == expected
    )
