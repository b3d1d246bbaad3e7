"""Main text extraction from web pages using text-to-tag ratios (Weninger, Hsu and Han, 2010).

A line's ratio is its content length per tag; links, comment threads and elements marked up as
boilerplate do not count as content. The ratios are smoothed across neighbouring lines with a
Gaussian kernel, and two-means clustering finds the threshold above which lines are dense. Dense
lines are grouped into regions by their containing box, and the highest-weighted regions form the
article. It is kept from its first line to its last, so that headings, lists and short paragraphs
are not lost.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from sunwake.llm.batches import offsets, per_text
from sunwake.llm.columns import sanitize_text, with_struct_fields
from sunwake.llm.html_lines import HEADING_TAGS, Box, Line, Page, parse_page

KERNEL_RADIUS_SIGMAS = 3
ARTICLE_ROLES = ("article", "main")
# Tags whose short lines are part of the surrounding text, never a comment's author or date.
TEXT_ELEMENT_TAGS = HEADING_TAGS | frozenset(
    "caption dd dt figcaption li pre td th".split()
)
SENTENCE_TERMINATORS = tuple('.!?…。！？"”»')


@dataclass(frozen=True)
class ExtractionSettings:
    """Settings for separating the article from the rest of a page."""

    # Standard deviation of the Gaussian kernel, in lines.
    sigma: float = 1.5
    # A line with a higher share of link text is navigation, unless it is a paragraph.
    max_link_share: float = 0.7
    # A comment has few lines and starts with a short byline (author or date).
    max_comment_lines: int = 8
    max_stamp_chars: int = 60
    # Outside article markup, a header's heading up to this length is treated as the site name.
    max_site_name_chars: int = 25
    # Weight multiplier for content in the same box as the headline.
    headline_weight: float = 4.0
    # Minimum content length of an additional article region, relative to the best region.
    min_part_share: float = 0.25


def gaussian_smooth(ratios: np.ndarray, sigma: float) -> np.ndarray:
    """Return the Gaussian-weighted moving average of the ratios."""
    radius = math.ceil(KERNEL_RADIUS_SIGMAS * sigma)
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    means = np.convolve(ratios, kernel) / np.convolve(np.ones(len(ratios)), kernel)
    return means[radius:-radius]


def cluster_threshold(values: np.ndarray) -> float:
    """Return the upper cluster's minimum in the two-way split that minimizes squared error."""
    sorted_values = np.sort(values)
    if len(sorted_values) == 1:
        return sorted_values[0]
    n_below = np.arange(1, len(sorted_values))
    separation = np.cumsum(sorted_values - sorted_values.mean())[:-1] ** 2 / (
        n_below * n_below[::-1]
    )
    return sorted_values[1 + separation.argmax()]


def find_dense_lines(ratios: np.ndarray, sigma: float) -> np.ndarray:
    """Return the indices of lines whose raw and smoothed ratios are both in the upper cluster.

    Clustering uses a log scale so that one very long paragraph does not form its own cluster.
    Zero padding provides the lower cluster even if the whole page is article text.
    """
    padding = math.ceil(KERNEL_RADIUS_SIGMAS * sigma)
    smoothed = np.log1p(gaussian_smooth(np.pad(ratios, padding), sigma))
    min_log_ratios = np.minimum(np.log1p(ratios), smoothed[padding:-padding])
    is_dense = (ratios > 0) & (min_log_ratios >= cluster_threshold(smoothed))
    return np.flatnonzero(is_dense if is_dense.any() else ratios == ratios.max())


def _find_comment_boxes(page: Page, settings: ExtractionSettings) -> Iterator[Box]:
    """Yield unmarked comments: small, repeated boxes with similar bylines after an article."""

    def is_byline(line: Line) -> bool:
        is_short = len(line.text) <= settings.max_stamp_chars
        return (
            is_short
            and line.block not in TEXT_ELEMENT_TAGS
            and not line.text.endswith(SENTENCE_TERMINATORS)
        )

    boxes_by_structure = defaultdict(list)
    for box in page.boxes:
        lines = page.lines[
            box.first : min(box.end, box.first + settings.max_comment_lines)
        ]
        is_small = 1 < len(lines) == len(box.lines)
        if (
            is_small
            and is_byline(lines[0])
            and all(line.block != "h1" for line in lines)
        ):
            boxes_by_structure[box.kind, lines[0].box.kind, lines[0].block].append(box)
    for thread in boxes_by_structure.values():
        if (
            len(thread) > 1
            and thread[0].first
            and page.lines[thread[0].first - 1].block != "h1"
        ):
            yield from thread


def _find_eligible_lines(
    page: Page, content_chars: np.ndarray, settings: ExtractionSettings
) -> np.ndarray:
    """Return a mask of the lines that may be content."""
    char_offsets = offsets(content_chars)
    title_offsets = offsets([line.block == "h1" for line in page.lines])

    def is_boilerplate(box: Box) -> bool:
        """Check for a boilerplate role, exempting page wrappers with a title and most content."""
        has_title = title_offsets[box.end] > title_offsets[box.first]
        has_most_content = (
            2 * (char_offsets[box.end] - char_offsets[box.first]) > char_offsets[-1]
        )
        return box.role == "furniture" and not (has_title and has_most_content)

    def is_content(line: Line, in_header: bool, in_article: bool) -> bool:
        is_heading = line.block in HEADING_TAGS
        if in_header:
            return is_heading and (
                in_article or len(line.text) > settings.max_site_name_chars
            )
        is_title = line.block == "h1" and in_article
        return (
            line.link_share <= settings.max_link_share or line.block == "p" or is_title
        )

    content_flags = map(
        is_content, page.lines, page.marked_as("header"), page.marked_as(*ARTICLE_ROLES)
    )
    eligible = np.fromiter(content_flags, bool) & ~page.inside(
        filter(is_boilerplate, page.boxes)
    )
    without_comments = eligible & ~page.inside(_find_comment_boxes(page, settings))
    return without_comments if without_comments.any() else eligible


def _find_headline(page: Page, eligible: np.ndarray) -> int | None:
    """Return the index of the longest h1 or heading found in the title, preferring article markup."""
    headings = [
        index
        for index, line in enumerate(page.lines)
        if eligible[index]
        and (
            line.block == "h1"
            or (line.block in HEADING_TAGS and line.text in page.title)
        )
    ]
    in_article = page.marked_as(*ARTICLE_ROLES)
    return max(
        headings, key=lambda i: (in_article[i], len(page.lines[i].text)), default=None
    )


def _restrict_to_article(
    page: Page, eligible: np.ndarray, headline: int | None
) -> np.ndarray:
    """Restrict the eligible lines to the article, if the markup identifies one."""
    if headline is None:
        in_article = page.marked_as(*ARTICLE_ROLES)
    else:
        articles = [
            box
            for box in page.lines[headline].box.outwards()
            if box.role in ARTICLE_ROLES
        ]
        in_article = page.inside(articles[:1])
    return eligible & in_article if (eligible & in_article).any() else eligible


def _group_dense_lines(page: Page, dense_lines: np.ndarray) -> list[list[int]]:
    """Group dense lines by box, merging single-line boxes of the same kind."""
    regions = defaultdict(list)
    for index in dense_lines.tolist():
        box = page.lines[index].box
        regions[box if len(box.lines) > 1 else box.kind].append(index)
    return list(regions.values())


def _find_enclosing_box(page: Page, first: int, last: int) -> Box:
    """Return the smallest multi-line box that contains lines ``first`` and ``last``."""
    boxes = page.lines[first].box.outwards()
    return next(
        (box for box in boxes if last < box.end and len(box.lines) > 1), page.boxes[0]
    )


def _find_article_container(
    core_box: Box, content_chars: np.ndarray, headline: int | None
) -> Box:
    """Return the enclosing article element or box starting with the headline, else ``core_box``."""
    for box in core_box.outwards():
        has_headline = (
            box.parent and headline is not None and box.first <= headline < box.end
        )
        if box.role == "article" or (
            has_headline and not content_chars[box.first : headline].any()
        ):
            return box
    return core_box


def _find_article_body(
    page: Page,
    content_chars: np.ndarray,
    dense_lines: np.ndarray,
    headline: int | None,
    settings: ExtractionSettings,
) -> tuple[Box, list[int]]:
    """Return the article's container and the indices of its high-confidence body lines."""
    weights = content_chars.astype(float)
    if headline is not None and dense_lines[-1] > headline:
        headline_box = _find_enclosing_box(
            page, headline, dense_lines[dense_lines > headline][0]
        )
        weights[headline_box.first : headline_box.end] *= settings.headline_weight
    regions = _group_dense_lines(page, dense_lines)
    best_region = max(regions, key=lambda region: weights[region].sum())
    best_box = page.lines[best_region[0]].box
    min_chars = settings.min_part_share * content_chars[best_region].sum()
    large_regions = [
        region for region in regions if content_chars[region].sum() >= min_chars
    ]
    similar_regions = [
        region
        for region in large_regions
        if page.lines[region[0]].box.kind == best_box.kind
    ]
    core = list(chain(*similar_regions)) if best_box.has_class else best_region
    container = _find_article_container(
        _find_enclosing_box(page, min(core), max(core)), content_chars, headline
    )
    region_lines = set(
        chain(core, *(region for region in large_regions if len(region) > 1))
    )

    def is_body_line(index: int) -> bool:
        box = page.lines[index].box
        block = page.lines[index].block
        if container.role == "article" or index in region_lines or box is best_box:
            return True
        is_wrapper = block == "p" and len(box.lines) == 1 and not box.has_class
        if box.role == "td" or (is_wrapper and container.parent):
            box = box.parent
        return box.kind in (best_box.kind, container.kind) and block not in HEADING_TAGS

    return container, [
        index
        for index in container.lines
        if content_chars[index] and is_body_line(index)
    ]


def _find_article_start(
    page: Page,
    content_chars: np.ndarray,
    container: Box,
    start: int,
    headline: int | None,
) -> int:
    """Move the body's ``start`` index back to include the headline and any leading headings."""
    if headline is not None and headline < start:
        # A heading outside the container that is followed by a menu is the site name.
        start = (
            headline
            if headline >= container.first or content_chars[headline + 1]
            else start
        )
    while start > container.first and page.lines[start - 1].block in HEADING_TAGS:
        start -= 1
    return start


def extract_page_text(
    html: str, settings: ExtractionSettings = ExtractionSettings()
) -> str:
    """Return a page's article text, one block per line, with whitespace collapsed."""
    page = parse_page(html)
    if not page.lines:
        return ""
    content_chars = np.array(
        [round(len(line.text) * (1 - line.link_share)) or 1 for line in page.lines]
    )
    eligible = _find_eligible_lines(page, content_chars, settings)
    if not eligible.any():
        return ""
    headline = _find_headline(page, eligible)
    content_chars *= _restrict_to_article(page, eligible, headline)
    dense_lines = find_dense_lines(
        content_chars / [line.tags for line in page.lines], settings.sigma
    )
    container, body = _find_article_body(
        page, content_chars, dense_lines, headline, settings
    )
    article_lines = range(
        _find_article_start(page, content_chars, container, body[0], headline),
        body[-1] + 1,
    )
    return "\n".join(
        page.lines[index].text for index in article_lines if content_chars[index]
    )


def extract_main_text(
    pages: DataFrame, settings: ExtractionSettings = ExtractionSettings()
) -> DataFrame:
    """Add a ``text`` column with the article from each page's ``html``, however long or malformed.

    The text is empty if the HTML is null, empty or all boilerplate. Ties between regions go to the
    first. Rows, including duplicates, are processed independently without a shuffle. An existing
    ``text`` column is replaced, other columns pass through, and empty input gives empty output.
    """

    def extract_batch(html_batch: pa.Array) -> list[list[str]]:
        return [[extract_page_text(html, settings) for html in html_batch.to_pylist()]]

    return with_struct_fields(
        pages, per_text(extract_batch, sanitize_text("html"), "text string")
    )
