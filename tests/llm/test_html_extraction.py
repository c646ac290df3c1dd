"""Tests for main text extraction. All pages are synthetic, and some have deliberately malformed HTML."""

import html
import random
import re

import numpy as np
import pytest

from popstrata.llm import queries
from popstrata.llm.html_extraction import (
    cluster_threshold,
    extract_main_text,
    main_text,
    gaussian_smooth,
)
from popstrata.llm.html_lines import parse_lines
from popstrata.sources.extracts import literal_table
from tests.comparison import assert_rows
from tests.llm.corpora import (
    get_executed_plan,
    generate_prose,
    read_rows,
    with_conflicting_columns,
    write_corpus,
)

TITLE = "A title"
PARAGRAPHS = [
    generate_prose(1, 70),
    "Yes.",
    generate_prose(2, 50),
    generate_prose(3, 90),
    "The end.",
]
ARTICLE_TEXT = "\n".join([TITLE, *PARAGRAPHS])
BODY_HTML = "".join(f"<p>{paragraph}</p>" for paragraph in PARAGRAPHS)
ARTICLE_HTML = f"<h1>{TITLE}</h1>{BODY_HTML}"
NAV_LINKS_HTML = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">Section {n}</a></li>' for n in range(6))
    + "</ul>"
)
NOTICE = generate_prose(4, 60)
REMARK = generate_prose(5, 120)
UNMARKED_COMMENTS_HTML = "".join(
    f"<div><div><img src=a><a href=u>Reader {n}</a></div><p>{generate_prose(n, 12)}</p><div><a href=r>Reply</a></div></div>"
    for n in range(4)
)

LAYOUTS = {
    "semantic tags": f"<header><h1>Site</h1></header><nav>{NAV_LINKS_HTML}</nav><main><article>{ARTICLE_HTML}</article></main>"
    f"<aside><p>{NOTICE}</p></aside><form><label>{NOTICE}</label></form><footer>{NOTICE}</footer>",
    "class names": f'<body class="sidebar"><div id="cookieBanner">{NOTICE}</div><div class="page has-sidebar">'
    f'<div>{ARTICLE_HTML}</div><div class="side-widget"><p>{NOTICE}</p></div><div id=comments><p>{REMARK}</p></div></div>',
    "no hints at all": f"<div><div><b>The best site there is</b></div>{NAV_LINKS_HTML}</div><div><div>{ARTICLE_HTML}</div>"
    f"<div><h3>More</h3>{NAV_LINKS_HTML}<p>Buy now, pay later.</p></div></div><div>{NAV_LINKS_HTML}<p>All rights reserved.</p></div>",
    "unmarked comments": f"<div>{NAV_LINKS_HTML}</div><div>{ARTICLE_HTML}</div><div>{UNMARKED_COMMENTS_HTML}</div>",
    "comments as articles": f"<article>{ARTICLE_HTML}<section><article><b>Ann</b><p>{generate_prose(6, 20)}</p></article></section>"
    "</article>",
    "a layout table": f"<table><tr><td>{NAV_LINKS_HTML}<td>{ARTICLE_HTML}<tr><td colspan=2><a href=/>Home</a> | Contact</table>",
    "adverts within": f'<article><header><h1>{TITLE}</h1></header><div class="ad">{NOTICE}</div>{BODY_HTML}'
    f'<span class="share">Share this</span><div hidden>{NOTICE}</div><footer>Filed under x</footer></article>',
    "a form around the page": f"<form><div>{NAV_LINKS_HTML}</div><div>{ARTICLE_HTML}</div><button>Send</button></form>",
    "a menu left open": f"<nav>{NAV_LINKS_HTML}<article>{ARTICLE_HTML}</article><footer>{NOTICE}",
    "wrapped paragraphs": f"{NAV_LINKS_HTML}<div><h1>{TITLE}</h1><div><div><p>{'</div><div><p>'.join(PARAGRAPHS)}</div></div>",
    "loose in the body": f"<body>{NAV_LINKS_HTML}<div>{generate_prose(7, 20)}</div>{ARTICLE_HTML}<div><p>{generate_prose(8, 20)}</p></div></body>",
    "joined class names": f'<div id=topnav>{NOTICE}</div><div class="post-header"><h1>{TITLE}</h1></div>'
    f'<div class="commentary">{BODY_HTML}</div><ol class="commentlist"><li>{REMARK}<li>{REMARK}</ol>',
    "line breaks": f"<div>{NAV_LINKS_HTML}</div><div><h1>{TITLE}</h1>{'<br><br>'.join(PARAGRAPHS)}</div>",
    "teasers as articles": f"<div>{ARTICLE_HTML}</div><div><article><h3>Next</h3><p>Read on.</p></article></div>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    head = '<!DOCTYPE html><head><title>Site</title><style>p{}</style><script>w("<p>no</p>")</script>'
    assert main_text(head + LAYOUTS[layout]) == ARTICLE_TEXT


def test_keeps_all_content_inside_article():
    page = f"""<nav>{NAV_LINKS_HTML}</nav><article><h1>T</h1><section><h2 id="ads">Ads</h2><p>{NOTICE}</p></section>
        <section><h2>More</h2><ul><li>one<li>two</ul><blockquote><p>Said.</blockquote><pre>a\n  b</pre></section>"""
    assert main_text(page).split("\n") == [
        "T",
        "Ads",
        NOTICE,
        "More",
        "one",
        "two",
        "Said.",
        "a b",
    ]


@pytest.mark.parametrize("part", ["section", "div"])
@pytest.mark.parametrize(
    "wrapper", ["main", "div role=main", "div role=article", "div", "body"]
)
@pytest.mark.parametrize("n_paragraphs", [5, 200])
def test_keeps_short_sections_adjacent_to_long_section(wrapper, part, n_paragraphs):
    sections = [
        ["A", NOTICE],
        ["B", *(generate_prose(n, 120) for n in range(n_paragraphs))],
        ["C", "That is all."],
    ]
    body = "".join(
        f"<{part}><h2>{heading}</h2><p>{'<p>'.join(paragraphs)}</{part}>"
        for heading, *paragraphs in sections
    )
    page = (
        f"<nav>{NAV_LINKS_HTML}</nav><{wrapper}><h1>T</h1>{body}</{wrapper.split()[0]}>"
    )
    assert main_text(page).split("\n") == [
        "T",
        *(line for section in sections for line in section),
    ]


def test_keeps_small_dense_region_alongside_much_larger_one():
    short_region = [generate_prose(n, 100) for n in range(4)]
    long_region = [generate_prose(n, 100) for n in range(4, 204)]
    page = "".join(
        f"<div>{NAV_LINKS_HTML}</div><div><p>{'<p>'.join(region)}</div>"
        for region in (short_region, long_region)
    )
    assert main_text(page).split("\n") == short_region + long_region


def test_site_name_heading_does_not_select_entire_page():
    page = f"<div><h1>Site</h1>{NAV_LINKS_HTML}</div><div><h2>{TITLE}</h2>{BODY_HTML}</div><div>{NAV_LINKS_HTML}<p>All rights reserved.</div>"
    assert main_text(page) == ARTICLE_TEXT


@pytest.mark.parametrize(
    "wrapper", ["<main>", "<main><div>", "<article><div>", "<div>", "<body>"]
)
def test_keeps_blocks_around_unwrapped_paragraphs_despite_breadcrumb(wrapper):
    lead = generate_prose(9, 150)
    paragraphs = [generate_prose(n, 100) for n in range(6)]
    page = f"""{wrapper}<a href=/>Home</a><div><h1>T</h1></div><div><p>{lead}</div><p>{"<p>".join(paragraphs)}
        <section><h2>End</h2><p>{NOTICE}</section><table><tr><td>x<td>1</table>"""
    assert main_text(page).split("\n") == [
        "T",
        lead,
        *paragraphs,
        "End",
        NOTICE,
        "x",
        "1",
    ]


def test_trimming_one_region_does_not_affect_others():
    long_region = [generate_prose(n, 100) for n in range(20)]
    short_region = [generate_prose(n, 100) for n in range(20, 24)]
    page = f"<div><div>Welcome</div>{NAV_LINKS_HTML}<p>{'<p>'.join(long_region)}</div>{NAV_LINKS_HTML}<div><p>{'<p>'.join(short_region)}</div>"
    assert main_text(page).split("\n") == long_region + short_region


@pytest.mark.parametrize("wrapper", ["article", "main", "div", "body"])
def test_keeps_linked_sentence_between_paragraphs(wrapper):
    page = f"<{wrapper}>{NAV_LINKS_HTML}{ARTICLE_HTML}<p><a href=x>Read the report.</a></p>{BODY_HTML}</{wrapper}>{NAV_LINKS_HTML}"
    assert main_text(page).split("\n") == [
        TITLE,
        *PARAGRAPHS,
        "Read the report.",
        *PARAGRAPHS,
    ]


def test_keeps_trailing_source_links_and_drops_navigation():
    sources = "<h2>Sources</h2><ol><li><a href=1>One</a><li><a href=2>Two</a></ol>"
    assert (
        main_text(
            f"<article>{ARTICLE_HTML}{sources}<nav>{NAV_LINKS_HTML}</nav></article>"
        )
        == f"{ARTICLE_TEXT}\nSources\nOne\nTwo"
    )


def test_decodes_entities_and_normalizes_whitespace():
    page = "<p> Fish\n &amp;\t<b>chi</b>ps<!-- no --> &lt;b&gt; &#233;&#x1F31F; &amp;amp; <a href=x>at</a> noon </p>"
    assert main_text(page) == "Fish & chips <b> é🌟 &amp; at noon"


def test_parse_lines_counts_tags_and_link_characters():
    lines, _ = parse_lines(
        "<div><ul><li><a href=x>Home</a></li></ul><p>Some <i>text</i></p></div>"
    )
    assert [(line.text, line.n_tags, line.n_link_chars) for line in lines] == [
        ("Home", 6, 4),
        ("Some text", 5, 0),
    ]


def test_smoothing_and_clustering():
    assert gaussian_smooth(np.full(3, 2.0), 5) == pytest.approx([2, 2, 2])
    assert gaussian_smooth(np.eye(21)[10], 1)[9:12] == pytest.approx(
        [0.242, 0.399, 0.242], abs=1e-3
    )
    assert cluster_threshold(np.array([9, 1, 2, 8, 0, 7.0])) == 7


def test_handles_malformed_html():
    rng = random.Random(3)
    fragments = [
        "<p>",
        "</p>",
        "<div",
        ">",
        "</div>",
        "<article>",
        "<nav>",
        "<![",
        "]]>",
        "<!--",
        "<?",
        "&#",
        "&#x110000;",
    ]
    fragments += [
        "<a href>",
        "</a>",
        "<br/>",
        "<svg/>",
        "<li>",
        "<td>",
        "<tr>",
        "<script>",
        "</",
        "text ",
        "\x00",
    ]
    fragments += ["<b class=ad>", "</b>", "<h1>", "<form>"]
    for _ in range(3000):
        assert all(
            line == line.strip() != ""
            for line in main_text("".join(rng.choices(fragments, k=15))).splitlines()
        )
    assert main_text("<div>" * 20_000 + "deep" + "</i>" * 20_000) == "deep"
    assert main_text(f"<p>a &#{'9' * 5000}; b") == "a \ufffd b"


def test_extract_main_text_on_edge_cases(spark):
    paragraphs = [generate_prose(n, 40) for n in range(6000)]
    expected = {
        None: "",
        "": "",
        NAV_LINKS_HTML: "",
        "just text": "just text",
        "<p>" + "<p>".join(paragraphs): "\n".join(paragraphs),
    }
    rows = [(None, page, "old") for page in expected] * 2
    pages = literal_table(spark, rows, "page_id int, html string, text string")
    texts = extract_main_text(with_conflicting_columns(pages))
    assert_rows(
        texts.select("html", "text", "score"),
        [(*pair, "extra") for pair in expected.items()] * 2,
    )


def test_page_texts_on_sample_data(spark, small_dir):
    expected = []
    for page_id, url, page in read_rows(small_dir, "pages"):
        blocks = re.split(
            "</?(?:h1|p|br)>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        text = "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
                    for block in blocks
                ),
            )
        )
        expected.append((page_id, url, text, len(text)))
    texts = queries.page_texts(spark, small_dir)
    assert_rows(texts, expected)
    assert get_executed_plan(texts).count(
        "extract("
    ) == 1 and "Exchange" not in get_executed_plan(texts)


def test_sample_pages_yield_same_text_without_article_tags(small_dir):
    for _, _, page in read_rows(small_dir, "pages"):
        unmarked_page = page.replace("article>", "div>")
        assert (
            unmarked_page != page and main_text(unmarked_page) == main_text(page) != ""
        )


def test_falls_back_to_text_to_tag_ratio_without_semantic_tags_or_title():
    def render_div(paragraphs: list[str], is_dense: bool) -> str:
        text = "".join(f"<p>{paragraph}</p>" for paragraph in paragraphs)
        return (
            f"<div>{text if is_dense else text.replace(' ', ' <i></i><b></b>')}</div>"
        )

    first = [generate_prose(n, 80) for n in range(6)]
    second = [generate_prose(n, 80) for n in range(6, 12)]
    assert (
        main_text(render_div(first, True) + render_div(second, False)).split("\n")
        == first
    )
    assert (
        main_text(render_div(first, False) + render_div(second, True)).split("\n")
        == second
    )


def test_page_texts_on_empty_table(spark, tmp_path):
    assert_rows(queries.page_texts(spark, write_corpus(tmp_path)), [])
