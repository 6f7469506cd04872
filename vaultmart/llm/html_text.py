"""Main content extraction from web pages using text-to-tag ratios.

Articles have a high text-to-tag ratio, while menus and teasers have a low one. Per-line ratios are
smoothed with a Gaussian kernel, so that a short line between long ones is retained, and then split
into a high and a low cluster. The high cluster locates the content, and each run of its lines is
expanded to the enclosing element, which recovers short lines at the edges. Links, and anything the
page itself marks as boilerplate, count as markup. See Weninger et al., "CETR: Content Extraction
via Tag Ratios".
"""

import re
from itertools import compress, filterfalse

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from vaultmart.llm.columns import to_utf8_bytes
from vaultmart.llm.html_lines import HEADING_TAGS, Element, PageLineParser
from vaultmart.llm.runtime import prepare_workers

SMOOTHING_SIGMA = 1.0
# Fraction of the high-cluster text that the core container holds; the rest is added separately.
REGION_SHARE = 0.8

# Elements that can enclose a whole article rather than part of one; the empty tag is the page root.
_REGION_TAGS = frozenset(("", "article", "body", "center", "div", "form", "main", "td"))
_COMMENTS_HEADING = re.compile(
    r"[\W\d]*(leave a |reader |user )?"
    r"(comments?|reply|replies|responses|kommentare?|commentaires?|comentarios?)[\W\d]*",
    re.IGNORECASE,
)


def extract_main_text(
    pages: DataFrame, smoothing: float = SMOOTHING_SIGMA
) -> DataFrame:
    """Add the main ``text`` of each page's ``html``, replacing any column of that name.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    by newlines. Pages are never truncated. Null or empty HTML, or a page with only boilerplate,
    yields an empty string. Rows are processed independently, without a shuffle, so other columns,
    duplicate rows and empty tables pass through unchanged.
    """
    prepare_workers(pages.sparkSession)

    @arrow_udf("string")
    def extract(html_bytes: pa.Array) -> pa.Array:
        decoded = (html.decode(errors="replace") for html in html_bytes.to_pylist())
        return pa.array(
            [extract_page_text(html, smoothing) for html in decoded], pa.string()
        )

    return pages.withColumn("text", extract(to_utf8_bytes("html")))


def extract_page_text(html: str, smoothing: float = SMOOTHING_SIGMA) -> str:
    """Extract the main text of a single page."""
    page = PageLineParser(html)
    lines = page.lines
    is_eligible = ~_boilerplate_mask(page)
    chars = (
        np.array([len(line.text) - line.link_chars for line in lines], int)
        * is_eligible
    )
    if not chars.any():
        return ""
    ratios = np.log1p(chars / np.maximum([line.tags for line in lines], 1))
    smoothed = gaussian_smooth(ratios, smoothing)
    is_dense = high_cluster_mask(smoothed)

    dense_chars = chars * is_dense if chars[is_dense].any() else chars
    is_prose = 2 * chars > [len(line.text) for line in lines]
    is_headline = is_eligible & [line.block == "h1" for line in lines]
    is_eligible &= ~_comment_mask(page, dense_chars, is_headline)
    is_strong = (
        _strong_content_mask(ratios, smoothed, is_dense) & is_eligible & is_prose
    )
    in_region = _content_region_mask(
        page, dense_chars * is_eligible, is_strong, is_headline
    )
    is_selected = in_region & is_eligible & (is_dense | is_prose | is_headline)
    return "\n".join(line.text for line in compress(lines, is_selected))


def gaussian_smooth(values: np.ndarray, sigma: float) -> np.ndarray:
    """Smooth the values with a Gaussian kernel of width ``sigma``, using edge padding."""
    radius = int(np.ceil(3 * sigma))
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    padded = values[np.arange(-radius, len(values) + radius).clip(0, len(values) - 1)]
    return np.convolve(padded, kernel / kernel.sum(), "valid")


def high_cluster_mask(values: np.ndarray) -> np.ndarray:
    """Flag the values above the optimal 2-means split threshold.

    A zero is added to anchor the low cluster, so that an all-prose page is not split in two.
    """
    ordered = np.sort(np.append(values, 0))
    low_count = np.arange(1, len(ordered))
    sums = ordered.cumsum()
    high_count = len(ordered) - low_count
    mean_diff = (sums[-1] - sums[:-1]) / high_count - sums[:-1] / low_count
    return values > ordered[np.argmax(low_count * high_count * mean_diff**2)]


def _strong_content_mask(
    ratios: np.ndarray, smoothed: np.ndarray, is_dense: np.ndarray
) -> np.ndarray:
    """Flag lines that qualify as content by their raw ratio, not just the ``smoothed`` one.

    This includes an isolated paragraph above the high cluster's mean whose smoothed ratio is
    lowered by adjacent menus.
    """
    if not is_dense.any():
        return is_dense
    low_mean = np.append(smoothed[~is_dense], 0).mean()
    high_mean = smoothed[is_dense].mean()
    return ratios >= np.where(is_dense, (low_mean + high_mean) / 2, high_mean)


def _boilerplate_mask(page: PageLineParser) -> np.ndarray:
    """Flag lines the page marks as boilerplate, ignoring candidates that wrap the article."""
    is_boilerplate = np.array([line.furniture for line in page.lines], bool)
    char_sums = _prefix_sums(
        np.array([len(line.text) for line in page.lines], int) * ~is_boilerplate
    )
    is_landmark = np.array([line.block == "h1" for line in page.lines], bool)
    is_landmark[
        [element.first for element in page.elements if element.tag == "main"]
    ] = True
    landmark_sums = _prefix_sums(is_landmark)

    def wraps_article(candidate: Element) -> bool:
        first, end = candidate.first, candidate.end
        return (
            landmark_sums[end] > landmark_sums[first]
            and 2 * (char_sums[end] - char_sums[first]) > char_sums[-1]
        )

    return is_boilerplate | _coverage_mask(
        list(filterfalse(wraps_article, page.suspects)), len(is_boilerplate)
    )


def _comment_mask(
    page: PageLineParser, dense_chars: np.ndarray, is_headline: np.ndarray
) -> np.ndarray:
    """Flag lines of reader comments that are not identified by a class or id.

    Two patterns match: an ``article`` with no heading that follows a complete article (one with a
    headline and more than a lead paragraph), and an element that starts with a heading such as
    "3 comments" after the container in which the main text begins.
    """
    is_heading = np.array([line.block in HEADING_TAGS for line in page.lines], bool)
    heading_sums = _prefix_sums(is_heading)
    headline_sums = _prefix_sums(is_headline)
    paragraph_sums = _prefix_sums((dense_chars > 0) & ~is_heading)

    articles = [element for element in page.elements if element.tag == "article"]
    complete_article_ends = (
        a.end
        for a in articles
        if _held(headline_sums, a) and _held(paragraph_sums, a) > 1
    )
    article_end = next(complete_article_ends, len(is_heading))
    comments = [
        a for a in articles if a.first >= article_end and not _held(heading_sums, a)
    ]

    containers = [
        element
        for element in page.elements
        if _is_container(element) and _held(paragraph_sums, element)
    ]
    if lead_container := max(
        containers, key=lambda element: _held(headline_sums, element) > 0, default=None
    ):
        comment_heading_lines = {
            line_no
            for line_no in np.flatnonzero(is_heading & ~is_headline)
            if line_no >= lead_container.end
            and _COMMENTS_HEADING.fullmatch(page.lines[line_no].text)
        }
        comments += [
            element
            for element in page.elements
            if element.first in comment_heading_lines
        ]
    return _coverage_mask(comments, len(is_heading))


def _content_region_mask(
    page: PageLineParser,
    dense_chars: np.ndarray,
    is_strong: np.ndarray,
    is_headline: np.ndarray,
) -> np.ndarray:
    """Flag lines in the content region: the core, any additional parts, and the headings above them.

    The core is the innermost container with the headline and most of the dense text, or with nearly
    all of the dense text. Sparse containers before and after that text are excluded, but an
    enclosing ``article`` is kept in full. If neither has a headline, the last preceding ``article``
    that does supplies the headline and lead. Any other ``article`` outside the core with a headline
    and at most a lead paragraph is treated as a teaser.
    """
    line_count = len(dense_chars)
    cumulative_share = _prefix_sums(dense_chars) / dense_chars.sum()
    headline_sums = _prefix_sums(is_headline)
    containers = [element for element in page.elements if element.tag in _REGION_TAGS]
    # Elements are listed innermost first.
    core = next(
        c
        for c in filter(_is_container, containers)
        if _held(cumulative_share, c) >= REGION_SHARE
        or (_held(headline_sums, c) and _held(cumulative_share, c) > 0.5)
    )
    peripheral = [
        c
        for c in containers
        if cumulative_share[c.end] == 0 or cumulative_share[c.first] == 1
    ]
    articles = [c for c in containers if c.tag == "article"]
    headlined_articles = [a for a in articles if _held(headline_sums, a)]
    kept_articles = [
        a for a in articles if a.first <= core.first and a.end >= core.end
    ][:1]
    if not any(_held(headline_sums, c) for c in [core, *kept_articles]):
        kept_articles += [a for a in headlined_articles if a.first <= core.first][-1:]
    in_region = (
        _coverage_mask([core], line_count) & ~_coverage_mask(peripheral, line_count)
    ) | _coverage_mask(kept_articles, line_count)

    is_heading = np.array([line.block in HEADING_TAGS for line in page.lines], bool)
    if (is_strong & ~in_region).any():
        paragraph_sums = _prefix_sums(is_strong & ~is_heading)
        teasers = [a for a in headlined_articles if _held(paragraph_sums, a) <= 1]
        remaining = ~in_region & ~_coverage_mask(teasers, line_count)
        in_region |= remaining & _additional_content_mask(
            page, core, remaining & (dense_chars > 0), remaining & is_strong
        )
    for line_no in np.flatnonzero(is_heading[:-1])[::-1]:
        in_region[line_no] |= in_region[line_no + 1]
    return in_region


def _additional_content_mask(
    page: PageLineParser, core: Element, is_dense: np.ndarray, is_strong: np.ndarray
) -> np.ndarray:
    """Flag the innermost container of each strong content line.

    If that container also holds the core, flag only the line's run of dense lines.
    """
    strong_sums = _prefix_sums(is_strong)
    extra_containers = []
    stack = []
    for element in page.elements:
        if _is_container(element) or element.tag == "section":
            direct_count = _held(strong_sums, element)
            while stack and stack[-1].first >= element.first:
                direct_count -= _held(strong_sums, stack.pop())
            stack.append(element)
            if direct_count and (
                element.end <= core.first or element.first >= core.end
            ):
                extra_containers.append(element)
    is_covered = _coverage_mask(extra_containers, len(is_strong))
    uncovered_content = (is_dense | is_strong) & ~is_covered
    run_ids = (~uncovered_content).cumsum()
    return is_covered | (
        uncovered_content & np.isin(run_ids, run_ids[uncovered_content & is_strong])
    )


def _is_container(element: Element) -> bool:
    """Return whether an element is a content container. A single-line div counts as a paragraph."""
    return element.tag in _REGION_TAGS and (
        element.end - element.first > 1 or element.tag != "div"
    )


def _coverage_mask(elements: list[Element], line_count: int) -> np.ndarray:
    """Flag lines covered by any of the elements."""
    depth_deltas = np.zeros(line_count + 1, int)
    for element in elements:
        depth_deltas[element.first] += 1
        depth_deltas[element.end] -= 1
    return depth_deltas.cumsum()[:-1] > 0


def _held(prefix_sums: np.ndarray, element: Element) -> float:
    """Return the sum over an element's lines, given the prefix sums over all lines."""
    return prefix_sums[element.end] - prefix_sums[element.first]


def _prefix_sums(values: np.ndarray) -> np.ndarray:
    """Return the cumulative sums of the values, with a leading zero."""
    return np.concatenate([[0], values.cumsum()])
