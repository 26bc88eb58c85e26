"""Tests for main-text extraction on synthetic pages with and without semantic markup."""

import html
import re

import numpy as np
import pytest

from parcelclock.llm.documents import read_table
from parcelclock.llm.html_text import (
    extract_main_text,
    gaussian_smooth,
    high_cluster_mask,
    extract_page_text,
)
from parcelclock.llm.queries import page_texts
from tests.llm.corpus import generate_text, with_clashing_columns
from tests.support.compare import assert_same_rows, to_sorted_rows

BLOCKS = [
    "A title",
    generate_text(1, 90),
    "Short.",
    generate_text(2, 300),
    generate_text(3, 60),
    "The end.",
]
ARTICLE = f"<h1>{BLOCKS[0]}</h1>" + "".join(f"<p>{block}</p>\n" for block in BLOCKS[1:])
MENU = "<ul>" + "".join(f'<li><a href="/{n}">Item {n}</a>' for n in range(8)) + "</ul>"
ASIDE = f"<p>{generate_text(4, 120)}</p>"
TITLE, *PARAGRAPHS = [
    f"<h1>{BLOCKS[0]}</h1>",
    *(f"<p>{block}</p>" for block in BLOCKS[1:]),
]


def wrap_groups(opening_tags, *groups):
    closing_tags = "".join(
        f"</{tag}>" for tag in reversed(re.findall(r"<(\w+)", opening_tags))
    )
    return "".join(opening_tags + "".join(group) + closing_tags for group in groups)


LAYOUTS = {
    "named elements": f"""<header>Site{MENU}</header><main><article>{ARTICLE}<aside>{ASIDE}</aside>
        </article><section id="comments">{ASIDE * 9}</section></main><footer>{ASIDE}</footer>""",
    "named classes": f"""<div class="cookie-notice">{ASIDE}</div><div class="page has-sidebar">
        <div id="story">{ARTICLE}<form>Write to us <input></form></div>
        <div class="sideBar widget">{ASIDE}</div></div>""",
    "no names": f"""<div>{MENU}</div><div>Buy now</div><div>{MENU}</div><div>{ARTICLE}</div>
        <div>{MENU}</div><div><b>Copyright</b> <i>us</i></div>""",
    "table": f"<table><tr><td>{MENU}<td>{ARTICLE}<tr><td>{MENU}<td>Copyright</table>",
    "a box for each block": f"""<div>{MENU}</div>
        <div>{"".join(f"<div>{block}</div>" for block in BLOCKS)}</div><div>{MENU}Copyright</div>""",
    "all in a form": f"<form>{MENU}<div>{ARTICLE}</div>{MENU}</form>",
    "unnamed comments": f"<article>{ARTICLE}</article><div>{ASIDE * 9}</div>",
    "nothing named at all": f"""<div>{ASIDE}</div><div><div>{ARTICLE}</div><div>{ASIDE}{MENU}</div></div>
        <div>{f"<div><b>Reader</b>{ASIDE * 2}</div>" * 5}</div>""",
    "title above the text": f"""{MENU}<div><div><h1>{BLOCKS[0]}</h1></div>
        <div class="a">{ARTICLE.partition("</h1>")[2]}</div><div class="b">{ASIDE}</div></div>""",
    "ending in a table": f"""<div>{MENU}</div>
        <div>{ARTICLE.rpartition("<p>")[0]}<table><tr><td>The<td>end.</table></div>""",
    "cut in two by an advert": f"""{MENU}<div class="x">{TITLE}{"".join(PARAGRAPHS[:2])}</div>
        <div class="y">{ASIDE}</div><div class="x">{"".join(PARAGRAPHS[2:])}</div>""",
    "a lead and sections": f"""{MENU}<div>{TITLE}{PARAGRAPHS[0]}
        {wrap_groups("<section>", PARAGRAPHS[1:3], PARAGRAPHS[3:])}</div><div>{ASIDE}</div>""",
    "a long start and sections": f"""{MENU}<div>{TITLE}{"".join(PARAGRAPHS[:3])}
        {wrap_groups("<section>", PARAGRAPHS[3:4], PARAGRAPHS[4:])}</div><div>{ASIDE}</div>""",
    "two boxes for each block": f"""{MENU}<div>{TITLE}
        {wrap_groups('<div class="x"><div class="y">', *PARAGRAPHS)}</div><div class="z">{ASIDE}</div>""",
    "menus set as paragraphs": f"""<div><p><a href="/">Home</a> | <a href="/a">About us</a></p>
        {ARTICLE}<p>&laquo; <a href="/1">Older</a> <a href="/3">Newer</a> &raquo;</p></div>""",
    "hidden parts": f"""<script>let a = "<p>{generate_text(5, 500)}</p>"</script><!-- {ASIDE} -->
        <div hidden>{ASIDE}</div>{ARTICLE}<style>{"p {margin: 0}" * 99}</style>""",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    page = f"<html><head><title>Tab</title></head><body>{LAYOUTS[layout]}</body></html>"
    assert extract_page_text(page) == " ".join(BLOCKS)


HEADLINE = "What the page is about"
TEXT = "".join(PARAGRAPHS)
HEADLINED_LAYOUTS = {
    "wrapper named like furniture": f"""<div class="sidebar-layout"><div><h1>{HEADLINE}</h1>{TEXT}</div>
        <div class="sidebar">{ASIDE}</div></div><div>{ASIDE}</div>""",
    "second level": f"""<div><h1>Site</h1></div><div><h2>{HEADLINE}</h2>{TEXT}</div>
        <div>{ASIDE * 5}</div>""",
    "in the page's header": f"<header>Site{MENU}<h1>{HEADLINE}</h1>Log in</header><div>{TEXT}</div>",
    "repeated in a sidebar": f"""<div class="sidebar"><h2><a href="/">{HEADLINE}</a></h2>{ASIDE}</div>
        <div><h1>{HEADLINE}</h1>{TEXT}</div><div id="comments"><h2>{HEADLINE}</h2>{ASIDE * 5}</div>""",
}


@pytest.mark.parametrize("layout", HEADLINED_LAYOUTS)
def test_article_starts_with_heading_matching_page_title(layout):
    page = f"<title>{HEADLINE} | Site</title><body>{HEADLINED_LAYOUTS[layout]}"
    assert extract_page_text(page) == " ".join([HEADLINE, *BLOCKS[1:]])


def test_excludes_header_when_page_title_is_site_name():
    header = f'<div class="header"><h1>The Daily Site</h1>{ASIDE}</div>'
    assert extract_page_text(
        f"<title>The Daily Site</title>{header}<div>{ARTICLE}</div>"
    ) == " ".join(BLOCKS)


def test_keeps_short_lead_between_title_and_body():
    page = f"<body>{MENU}<div>{TITLE}<p>In brief.</p><div>{TEXT}</div></div><div>Copyright</div>"
    assert extract_page_text(page) == " ".join([BLOCKS[0], "In brief.", *BLOCKS[1:]])


STORIES = {
    "main": f"<main>{ARTICLE}</main>",
    "div": f"<div>{ARTICLE}</div>",
    "title apart": f'<div>{TITLE}</div><div class="x">{TEXT}</div>',
}
TEASERS = {
    "advert": '<article class="ad"><p>Buy now.</p></article>',
    "titled": "<article><h1>Next</h1><p>Read on.</p></article>",
    "dense": f"<article><h2>Next</h2>{ASIDE * 2}</article>",
}


@pytest.mark.parametrize("story", STORIES)
@pytest.mark.parametrize("teaser", TEASERS)
def test_teaser_in_only_article_element_does_not_replace_main_text(story, teaser):
    assert extract_page_text(
        f"{MENU}{STORIES[story]}{TEASERS[teaser]}{MENU}"
    ) == " ".join(BLOCKS)
    assert extract_page_text(
        f"{MENU}{TEASERS[teaser]}{STORIES[story]}{MENU}"
    ) == " ".join(BLOCKS)


@pytest.mark.parametrize("box", ["<main>", "<div>"])
@pytest.mark.parametrize("title", ["", "T"])
def test_prefers_dense_paragraph_over_sparse_article_element(box, title):
    page = wrap_groups(box, [f"<h1>{title}</h1>", PARAGRAPHS[2]]) + TEASERS["advert"]
    assert extract_page_text(page) == f"{title} {BLOCKS[3]}".strip()


@pytest.mark.parametrize(
    "page",
    [
        f"<article>{TITLE}<p>In brief.</p></article><div>{TEXT}</div>",
        f"{TITLE}<article><p>In brief.</p></article><div>{TEXT}</div>",
        f"<main>{TITLE}<p>In brief.</p><article>{TEXT}</article></main>",
    ],
    ids=["title and lead", "lead", "text"],
)
def test_extracts_full_text_when_article_element_is_partial(page):
    assert extract_page_text(f"{MENU}{page}{MENU}") == " ".join(
        [BLOCKS[0], "In brief.", *BLOCKS[1:]]
    )


AMBIGUOUS_LAYOUTS = {
    "no titles": f"<div>{TEXT}</div><article>{ASIDE * 2}</article>",
    "titled teaser below": f"<div>{TEXT}</div><article><h1>Next</h1>{ASIDE * 2}</article>",
    "two titles": f"<article><h1>Next</h1>{ASIDE * 2}</article><div>{ARTICLE}</div>",
    "longer advert": f"<div>{ARTICLE}</div><article>{ASIDE * 9}</article>",
    "far longer advert": f"<div>{ARTICLE}</div><article>{ASIDE * 50}</article>",
    "longer titled advert": f"<main>{ARTICLE}</main><article><h1>Next</h1>{ASIDE * 9}</article>",
    "far longer titled advert": f"<div>{ARTICLE}</div><article><h1>Next</h1>{ASIDE * 50}</article>",
    "titled comments": f"<article>{ARTICLE}</article><div><h1>Readers</h1>{ASIDE * 50}</div>",
    "longer comments": f"<article>{TEXT}</article><div>{ASIDE * 9}</div>",
    "far longer comments": f"<article>{TEXT}</article><div>{ASIDE * 50}</div>",
    "comments apart": f"<article>{ARTICLE}</article><p>Have your say.</p><div>{ASIDE * 50}</div>",
    "about the site": f"<div><h1>Site</h1>{ASIDE * 2}</div><article>{TEXT}</article>",
}


@pytest.mark.parametrize("layout", AMBIGUOUS_LAYOUTS)
def test_keeps_main_text_when_markup_and_density_disagree(layout):
    assert " ".join(BLOCKS[1:]) in extract_page_text(
        f"{MENU}{AMBIGUOUS_LAYOUTS[layout]}{MENU}"
    )


def test_keeps_short_main_element_next_to_long_ad():
    page = f"<main><h1>Hi</h1><p>Brief.</p></main>{MENU}<article>{ASIDE * 9}</article>"
    assert extract_page_text(page).startswith("Hi Brief.")


def test_page_title_disambiguates_dense_sections_with_headings():
    teaser = f"<article><h1>Next</h1>{ASIDE * 2}</article>"
    page = (
        f"<title>{HEADLINE}</title>{MENU}{teaser}<div><h1>{HEADLINE}</h1>{TEXT}</div>"
    )
    assert extract_page_text(page) == " ".join([HEADLINE, *BLOCKS[1:]])


def test_sparse_section_with_heading_does_not_replace_dense_text():
    page = (
        f"<div><h1>Index</h1>{'<p><b>Entry</b></p>' * 300}</div>{MENU}<div>{TEXT}</div>"
    )
    assert extract_page_text(page).endswith(" ".join(BLOCKS[1:]))


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("<p>a&amp;b &lt;c&gt; &#233;&#x1F600; &amp;lt;</p>", "a&b <c> é😀 &lt;"),
        (
            "<p> un<b>bro</b>ken\n\t line<br><a href=x>linked words</a>",
            "unbroken line linked words",
        ),
        ("no markup", "no markup"),
        ("<p>one<p><b>two</div></i><![odd]><p>three", "one two three"),
        ("<div>" * 20_000 + "deep", "deep"),
        (f"<nav>{MENU}</nav><script>never closed", ""),
        (
            f"<div class=ad>{ASIDE}</div><article><h1>Hi</h1><p>Brief.</article>",
            "Hi Brief.",
        ),
    ],
    ids=["references", "inline", "plain", "broken", "deep", "no article", "brief"],
)
def test_small_pages(page, text):
    assert extract_page_text(page) == text


def test_smoothing_and_clustering():
    assert gaussian_smooth(np.full(2, 3.0), 1.0) == pytest.approx([3, 3])
    smoothed = gaussian_smooth(np.array([0, 0, 0, 9, 9, 0, 9, 9, 0, 0, 0.0]), 1.0)
    assert np.flatnonzero(high_cluster_mask(smoothed)).tolist() == [3, 4, 5, 6, 7]


def test_edge_case_rows_and_empty_input(spark):
    long_text = generate_text(1, 200_000)
    pages = [
        (1, None, None),
        (2, "u", ""),
        (None, "u", "<p>é😀"),
        *[(3, "u", f"<p>{long_text}")] * 2,
    ]
    pages_df = with_clashing_columns(
        spark.createDataFrame(pages, "page_id long, url string, html string")
    )
    expected = [
        (1, None, "", 0),
        (2, "u", "", 0),
        (None, "u", "é😀", 2),
        *[(3, "u", long_text, len(long_text))] * 2,
    ]
    assert_same_rows(
        extract_main_text(pages_df.withColumn("text", pages_df.url)), expected
    )
    assert extract_main_text(pages_df.limit(0)).count() == 0


def test_page_texts_on_sample_data(spark, sample_data):
    data_dir, expected = sample_data("sf0.01"), []
    for page_id, url, page in to_sorted_rows(read_table(spark, data_dir, "pages")):
        article = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page_id, url, text, len(text)))
    assert_same_rows(page_texts(spark, data_dir), expected)
