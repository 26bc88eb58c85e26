"""Extract the main text of web pages using text-to-tag ratios (Weninger, Hsu and Han, 2010).

Parser events are grouped into one line per block element, so line breaks in the source do not matter.
A line's ratio is its characters per tag. The ratios are smoothed along the page and split into a high
(dense) and a low cluster. Elements that contain dense lines are the content regions. They are extracted
in full, so an article keeps its heading and short paragraphs. Titles, ``<article>`` and ``<main>`` are
used to select or extend those regions, but never to replace them with a region that has no dense lines.
"""

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from html.parser import HTMLParser
from itertools import compress, dropwhile
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import length

from parcelclock.llm.arrays import slice_text_batches
from parcelclock.llm.documents import text_or_empty
from parcelclock.llm.spread import repartition_small_input

# HTML tags, grouped by how they affect text extraction.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_CONTAINER_TAGS = set(
    "article aside body center div footer form html main nav section td".split()
)
_HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = (
    _CONTAINER_TAGS
    | _HEADING_TAGS
    | set(
        """address blockquote caption dd details dialog dl dt fieldset figcaption figure header hgroup hr
    li menu ol p pre summary table tbody tfoot th thead tr ul""".split()
    )
)
_NON_TEXT_TAGS = set(
    """audio button canvas iframe noscript object script select style svg template textarea title
    video""".split()
)
_IMPLIED_END_TAGS = {
    "dd": "dd dt",
    "dt": "dd dt",
    "li": "li",
    "td": "td th",
    "th": "td th",
    "tr": "td th tr",
}

# Tags and class, id or role keywords that identify boilerplate around the article.
_BOILERPLATE_TAGS = set("aside dialog footer menu nav".split())
_BOILERPLATE_WORDS = set(
    """ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment
    comments complementary consent contentinfo cookie cookies footer masthead menu modal nav navbar
    navigation newsletter notice pagination popup promo related replies reply share sidebar social
    sponsor sponsored subscribe widget""".split()
)
_NEVER_BOILERPLATE_TAGS = {"article", "body", "html", "main"}
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_LAYOUT_STATE_PATTERN = re.compile(r"\b(?:has|no|with|without)[-_]\S+")

_SLICE_BYTES = 4_000_000
# A candidate region needs at least this fraction of the top region's dense text.
_MIN_REGION_RATIO = 0.2
# A shorter heading that matches the page's <title> is more likely the site name than a headline.
_MIN_HEADLINE_WORDS = 3
# Line attributes that indicate the line belongs to the main article.
_ARTICLE_SIGNALS = ("is_title", "is_headline", "element.in_main")


def extract_main_text(pages: DataFrame, sigma: float = 1.0) -> DataFrame:
    """Extract each page's article text, dropping menus, headers, footers, ads, forms, scripts and comments.

    Takes ``page_id``, ``url`` and ``html``, and returns one row per input row with ``page_id``,
    ``url``, ``text`` and ``n_chars``. Character references are decoded, whitespace is collapsed, and
    blocks are joined with a single space. Null, empty or textless HTML yields an empty string.
    Malformed markup is parsed on a best-effort basis, and long pages are not truncated. ``sigma`` is
    the standard deviation of the Gaussian smoothing kernel, in lines.
    """
    html_df = pages.select("page_id", "url", text_or_empty("html").alias("text"))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, _SLICE_BYTES):
            texts = [
                extract_page_text(html, sigma) for html in batch["text"].to_pylist()
            ]
            yield batch.set_column(2, "text", pa.array(texts, batch["text"].type))

    extracted_df = repartition_small_input(html_df).mapInArrow(extract, html_df.schema)
    return extracted_df.withColumn("n_chars", length("text").cast("long"))


def extract_page_text(html: str, sigma: float = 1.0) -> str:
    """Extract the main text of a single page."""
    lines = _LineReader().read(html)
    ratios = np.array([line.ratio for line in lines])
    if not ratios.any():
        return ""
    # Use a log scale so that one very long paragraph does not push the others into the low cluster.
    is_dense = high_cluster_mask(gaussian_smooth(np.log1p(ratios), sigma)) & (
        ratios > 0
    )
    is_dense[ratios.argmax()] = True
    content_lines = _select_content_lines(
        list(compress(lines, ratios)), list(compress(lines, is_dense))
    )
    return " ".join(line.text for line in content_lines)


def gaussian_smooth(values: np.ndarray, sigma: float) -> np.ndarray:
    """Return the Gaussian-weighted moving average of ``values``."""
    radius = int(np.ceil(3 * sigma))
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    return (np.convolve(values, kernel) / np.convolve(np.ones(len(values)), kernel))[
        radius:-radius
    ]


def high_cluster_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the values in the upper cluster of an exact 2-means split."""
    sorted_values = np.sort(values)
    if sorted_values[-1] - sorted_values[0] < 1e-9:
        return np.ones(len(values), bool)
    lower_sizes = np.arange(1, len(values))
    separation = np.cumsum(sorted_values - sorted_values.mean())[:-1] ** 2 / (
        lower_sizes * lower_sizes[::-1]
    )
    return values > sorted_values[separation.argmax()]


@dataclass(eq=False, slots=True)
class _Element:
    """An open element and its inherited state. ``markup`` hashes its tag and class path from the root."""

    tag: str
    style_class: str | None = None
    region: "_Element | None" = None
    outer_region: "_Element | None" = None
    link: "_Element | None" = None
    markup: int = 0
    heading: str | None = None
    in_article: bool = False
    in_main: bool = False
    in_form: bool = False
    in_prose: bool = False
    in_page_header: bool = False
    furniture: bool = False
    unseen: bool = False


_TextRuns = list[tuple[str, _Element]]


class _Line(NamedTuple):
    text: str
    ratio: float
    element: _Element
    is_title: bool
    is_headline: bool


class _LineReader(HTMLParser):
    """Streaming parser that converts HTML to lines using a stack of open elements instead of a DOM tree."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        root = _Element("")
        root.region = root
        self._open, self._open_tags = [root], Counter()
        self._lines: list[_Line] = []
        self._runs: _TextRuns = []
        self._tags = 0
        self._page_name, self._has_headline = "", False

    def read(self, html: str) -> list[_Line]:
        # Treat marked sections as comments, as browsers do; HTMLParser may otherwise reject them.
        self.feed(html.replace("<![", "<! ["))
        self.close()
        self._end_line()
        return self._lines

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS:
            self._end_line()
            self._close("p")
            while self._open[-1].tag in _IMPLIED_END_TAGS.get(tag, "").split():
                self._close(self._open[-1].tag)
        self._tags += 1
        if tag == "br":
            self.handle_data(" ")
        elif tag not in _VOID_TAGS:
            self._open.append(_create_element(tag, dict(attrs), self._open[-1]))
            self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        self._tags += tag not in _VOID_TAGS
        if tag in _BLOCK_TAGS:
            self._end_line()
        self._close(tag)

    def handle_data(self, data: str) -> None:
        if not self._open[-1].unseen:
            self._runs.append((data, self._open[-1]))
        elif self._open[-1].tag == "title" and not self._page_name:
            self._page_name = " ".join(data.split())

    def _close(self, tag: str) -> None:
        """Close the innermost open element with this tag, if any, along with its open descendants."""
        closed_tag = None
        while closed_tag != tag and self._open_tags[tag]:
            closed_tag = self._open.pop().tag
            self._open_tags[closed_tag] -= 1

    def _end_line(self) -> None:
        """Flush the buffered text as a line, excluding boilerplate. A blank line's tag count carries over."""
        runs, self._runs = self._runs, []
        if not any(data.strip() for data, _ in runs):
            return
        if is_headline := self._is_headline(runs):
            # The headline's ancestors contain the article, even with a class such as "sidebar-layout".
            self._has_headline = True
            for element in self._open:
                element.furniture = False
        content_runs = [
            run
            for run in runs
            if is_headline or not (run[1].furniture or run[1].in_page_header)
        ]
        text = _join_text_runs(content_runs)
        element = next(
            (element for data, element in content_runs if data.strip()), runs[0][1]
        )
        ratio = (
            0
            if _is_menu(content_runs, text, element.in_prose)
            else len(text) / max(self._tags, 1)
        )
        self._lines.append(
            _Line(
                text,
                ratio,
                element,
                is_headline or element.heading == "h1",
                is_headline,
            )
        )
        self._tags = 0

    def _is_headline(self, runs: _TextRuns) -> bool:
        """Return whether this is the first heading to match most of ``<title>``, ignoring teaser links."""
        first_element = next(element for data, element in runs if data.strip())
        if (
            self._has_headline
            or not first_element.heading
            or (first_element.link and first_element.heading != "h1")
        ):
            return False
        text = _join_text_runs(runs)
        is_long_enough = len(text.split()) >= _MIN_HEADLINE_WORDS and 2 * len(
            text
        ) > len(self._page_name)
        return is_long_enough and text in self._page_name


def _join_text_runs(runs: _TextRuns) -> str:
    return " ".join("".join(data for data, _ in runs).split())


def _is_menu(runs: _TextRuns, text: str, is_prose: bool) -> bool:
    """Return whether a line is mostly link text or, for prose, has multiple links and no other words."""
    link_runs = [(data, element.link) for data, element in runs if element.link]
    if not is_prose:
        return 2 * sum(len(data.strip()) for data, _ in link_runs) > len(text)
    non_link_chars = (
        character for data, element in runs if not element.link for character in data
    )
    return len({link for _, link in link_runs}) > 1 and not any(
        map(str.isalnum, non_link_chars)
    )


def _create_element(
    tag: str, attributes: dict[str, str | None], parent: _Element
) -> _Element:
    words = _extract_name_words(attributes)
    element = _Element(
        tag,
        attributes.get("class"),
        parent.region,
        link=parent.link,
        markup=hash((parent.markup, tag, attributes.get("class"))),
        heading=tag if tag in _HEADING_TAGS else parent.heading,
        in_article=parent.in_article or tag == "article",
        in_main=parent.in_main or tag == "main",
        in_form=parent.in_form or tag == "form",
        in_prose=parent.in_prose or tag == "p" or tag in _HEADING_TAGS,
        in_page_header=(parent.in_page_header and tag != "main")
        or _is_page_header(tag, words, parent),
        furniture=(parent.furniture and tag != "main") or _is_boilerplate(tag, words),
        unseen=parent.unseen or tag in _NON_TEXT_TAGS or _is_hidden(attributes),
    )
    if tag == "a" and "href" in attributes:
        element.link = element
    if tag in _CONTAINER_TAGS and not parent.in_article:
        element.region, element.outer_region = element, parent.region
    return element


def _is_hidden(attributes: dict[str, str | None]) -> bool:
    style = (attributes.get("style") or "").replace(" ", "")
    return "hidden" in attributes or "display:none" in style


def _extract_name_words(attributes: dict[str, str | None]) -> set[str]:
    names = " ".join(filter(None, map(attributes.get, ("class", "id", "role"))))
    return {
        word.lower()
        for word in _NAME_WORD_PATTERN.findall(_LAYOUT_STATE_PATTERN.sub("", names))
    }


def _is_page_header(tag: str, words: set[str], parent: _Element) -> bool:
    if tag in _NEVER_BOILERPLATE_TAGS:
        return False
    belongs_to_article = (
        parent.in_article or parent.in_main or words & {"article", "entry", "post"}
    )
    return (
        bool(tag == "header" or words & {"banner", "header", "masthead"})
        and not belongs_to_article
    )


def _is_boilerplate(tag: str, words: set[str]) -> bool:
    if tag in _NEVER_BOILERPLATE_TAGS:
        return tag == "article" and "comment" in words
    return tag in _BOILERPLATE_TAGS or not _BOILERPLATE_WORDS.isdisjoint(words)


def _select_content_lines(
    lines: list[_Line], dense_lines: list[_Line]
) -> Iterator[_Line]:
    """Return the lines that belong to the content regions."""
    # Keep form text only if every dense line is in a form, since some sites wrap the whole page in one.
    if not all(line.element.in_form for line in dense_lines):
        lines, dense_lines = (
            [line for line in group if not line.element.in_form]
            for group in (lines, dense_lines)
        )
    return _iter_region_lines(_find_content_regions(lines, dense_lines), lines)


def _iter_region_lines(regions: set[_Element], lines: list[_Line]) -> Iterator[_Line]:
    """Yield each region's lines, any nested lines between them, and any immediately preceding title."""

    def in_region(line: _Line) -> bool:
        region = line.element.region
        return region in regions or (
            region.tag == "td" and region.outer_region in regions
        )

    last_index_by_region = {
        line.element.region: index for index, line in enumerate(lines)
    }
    span_end = -1
    for index, (line, next_line) in enumerate(zip(lines, [*lines[1:], lines[-1]])):
        if in_region(line):
            span_end = max(span_end, last_index_by_region[line.element.region])
        if index <= span_end or (
            line.is_title and not next_line.is_title and in_region(next_line)
        ):
            yield line


def _find_content_regions(
    lines: list[_Line], dense_lines: list[_Line]
) -> set[_Element]:
    """Find regions with enough dense text, narrow them to one article, and extend them to its start."""
    scores, lengths = Counter(), Counter()
    for char_counts, group in ((scores, dense_lines), (lengths, lines)):
        for line in group:
            char_counts[line.element.region] += len(line.text) * (not line.is_title)
    threshold = _MIN_REGION_RATIO * max(scores.values())
    title_regions = {line.element.region for line in lines if line.is_title}
    titled_bodies = {
        region
        for region in title_regions
        if lengths[region] >= threshold and not region.in_article
    }
    candidates = [
        region
        for region, score in scores.items()
        if score >= threshold or (score and region in titled_bodies)
    ]

    def get_parents(regions: Iterable[_Element]) -> set[_Element]:
        outer_regions = (region.outer_region for region in regions)
        return {
            parent
            for parent in outer_regions
            if parent and parent.tag not in ("", "body")
        }

    def expand_to_article(top_region: _Element) -> set[_Element]:
        similar_regions = _parts(top_region, lengths)
        parents = get_parents([top_region])
        under_titles = (
            titled_bodies
            | _find_continuation_regions(titled_bodies, lines)
            | (similar_regions if top_region.outer_region in titled_bodies else set())
        )
        # If there is dense text under the title, treat dense text elsewhere as unrelated.
        if titled_bodies.intersection(candidates):
            return under_titles
        # Regions with the same markup belong to one article, so include the short ones too.
        if parents and (
            len(similar_regions.intersection(candidates)) > 1
            or parents <= title_regions
        ):
            return under_titles | similar_regions | parents
        return under_titles | similar_regions.intersection(candidates)

    articles = {region for region in candidates if region.in_article}
    if articles.isdisjoint(title_regions):
        articles |= get_parents(articles) & title_regions
    other_candidates = [region for region in candidates if not region.in_article]
    other_regions = (
        expand_to_article(max(other_candidates, key=scores.get))
        if other_candidates
        else set()
    )
    selected = (
        _select_article_regions(articles, other_regions, scores, lines)
        if articles and other_regions
        else articles | other_regions
    )

    # A single low-scoring region may still be the article if it has at least as many article signals.
    dense_regions = {region for region, score in scores.items() if score}
    low_score_regions = {
        region
        for region in dense_regions - selected - set(candidates)
        if (
            not articles
            if region.in_article
            else region in title_regions or region.tag == "main"
        )
    }
    if len(low_score_regions) == 1 and _count_article_signals(
        low_score_regions, lines
    ) >= _count_article_signals(selected, lines):
        selected |= low_score_regions
    return selected | _find_article_start(
        selected.intersection(candidates), titled_bodies | dense_regions, lines
    )


def _count_article_signals(regions: set[_Element], lines: list[_Line]) -> int:
    """Count the distinct article signals present in the lines of ``regions``."""
    region_lines = list(_iter_region_lines(regions, lines))
    return sum(
        any(map(attrgetter(signal), region_lines)) for signal in _ARTICLE_SIGNALS
    )


def _select_article_regions(
    articles: set[_Element],
    other_regions: set[_Element],
    scores: Counter[_Element],
    lines: list[_Line],
) -> set[_Element]:
    """Select the main content: the ``<article>`` regions, the other regions, or both if ambiguous."""

    def sum_scores(regions: set[_Element]) -> int:
        return sum(scores[region] for region in regions)

    signal_margin = _count_article_signals(articles, lines) - _count_article_signals(
        other_regions, lines
    )
    if signal_margin < 0:
        return (
            other_regions
            if sum_scores(other_regions) > sum_scores(articles)
            else articles | other_regions
        )
    top_region = max(scores, key=scores.get)
    if top_region.in_article:
        has_titled_alternative = (
            sum_scores(
                other_regions & {line.element.region for line in lines if line.is_title}
            )
            > 0
        )
        min_margin = int(has_titled_alternative)
    else:
        # Comments can outscore the article they follow, but higher-scoring text before it is not a comment.
        first_region = next(
            region for region in scores if region is top_region or region in articles
        )
        min_margin = 2 if first_region is top_region else 1
    return articles if signal_margin >= min_margin else articles | other_regions


def _find_article_start(
    regions: set[_Element], text_regions: set[_Element], lines: list[_Line]
) -> set[_Element]:
    """Find the article's opening regions from the headline, a title in ``<main>``, or the nearest title.

    A title in a generic container that is not in ``text_regions`` is more likely the site name.
    """
    end = max(
        index for index, line in enumerate(lines) if line.element.region in regions
    )
    title_indices = [
        i
        for i in (*range(end, -1, -1), *range(end + 1, len(lines)))
        if lines[i].is_title
    ]
    if not title_indices:
        return set()
    title_index = max(
        title_indices, key=lambda i: (lines[i].is_headline, lines[i].element.in_main)
    )
    title_region, next_region = (
        lines[i].element.region
        for i in (title_index, min(title_index + 1, len(lines) - 1))
    )
    start_regions = {
        region for region in (title_region, next_region) if region.in_article
    }
    has_own_container = (
        title_region.tag not in ("", "body") and not title_region.in_page_header
    )
    if (
        title_region in text_regions
        or title_region.in_main
        or (lines[title_index].is_headline and has_own_container)
    ):
        start_regions.add(title_region)
    return start_regions


def _parts(reference: _Element, regions: Iterable[_Element]) -> set[_Element]:
    """Return regions with the same markup as ``reference``. If it has no class, they must be its siblings."""
    match_key = (
        attrgetter("markup")
        if reference.style_class
        else attrgetter("markup", "outer_region")
    )
    return {region for region in regions if match_key(region) == match_key(reference)}


def _find_continuation_regions(
    titled_bodies: set[_Element], lines: list[_Line]
) -> set[_Element]:
    """Find continuations of titled regions: repeated child sections, or later prose with the same class."""
    remaining_lines = dropwhile(
        lambda line: line.element.region not in titled_bodies, lines
    )
    prose_regions = {
        line.element.region for line in remaining_lines if line.element.in_prose
    }
    sections = {
        region
        for region in prose_regions
        if region.tag == "section" and region.outer_region in titled_bodies
    }
    markup_hashes = {region.markup for region in titled_bodies if region.style_class}
    markup_counts = Counter(section.markup for section in sections)
    return {region for region in prose_regions if region.markup in markup_hashes} | {
        section for section in sections if markup_counts[section.markup] > 1
    }
