"""Extract the main text of web pages using text-to-tag ratios (based on Weninger, Hsu and Han, WWW 2010).

Prose has a high text-to-tag ratio and navigation has a low one. Per-line ratios are smoothed with a Gaussian kernel,
so a short line among paragraphs counts as prose and an isolated tagline among links doesn't. The smoothed ratios are
split into two clusters to select the dense lines, and the blocks enclosing those lines are the content regions.

Density alone can't distinguish an article from a long notice or a user comment, so text is also ignored if the
markup identifies it as boilerplate or if it lies outside an explicitly marked article.
"""

from collections import Counter
from itertools import accumulate, compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from popstrata.llm.documents import text_bytes
from popstrata.llm.html_lines import HEADING_TAGS, Element, Line, parse_lines
from popstrata.llm.text import iter_python_values

SIGMA_LINES = 1.0
# Marked articles are trusted if they contain the title or at least this share of the page's prose.
MIN_ARTICLE_SHARE = 0.25
# A line above this link density is navigation, unless it is a heading or lies inside the main text.
MAX_LINK_SHARE = 0.8

# Tags that group lines within prose, and so never delimit a region.
_PROSE_TAGS = (
    frozenset("blockquote dd dl figure header hgroup li ol p pre ul".split())
    | HEADING_TAGS
)
# Tags that represent the whole page.
_PAGE_ROOT_TAGS = frozenset({"", "html", "body"})


def gaussian_smooth(ratios: np.ndarray, sigma: float) -> np.ndarray:
    """Return the Gaussian-weighted mean around each line, renormalizing the kernel at the edges."""
    radius = int(np.ceil(3 * sigma))
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    crop = slice(radius, radius + len(ratios))
    return (
        np.convolve(ratios, kernel)[crop]
        / np.convolve(np.ones(len(ratios)), kernel)[crop]
    )


def cluster_threshold(values: np.ndarray) -> float:
    """Split ``values`` with exact one-dimensional k-means (k=2), and return the minimum of the upper cluster."""
    sorted_values = np.sort(values)
    if len(sorted_values) < 2:
        return sorted_values[0]
    n_lower = np.arange(1, len(sorted_values))
    lower_sums = np.cumsum(sorted_values)[:-1]
    mean_diffs = (sorted_values.sum() - lower_sums) / n_lower[
        ::-1
    ] - lower_sums / n_lower
    return sorted_values[1 + np.argmax(n_lower * n_lower[::-1] * mean_diffs**2)]


def _flag_content_candidates(
    lines: list[Line], blocks: list[Element]
) -> tuple[np.ndarray, np.ndarray]:
    """Return two line masks based on the markup: candidate article prose and candidate article links."""
    chars_before = [0, *accumulate(len(line.text) for line in lines)]
    titles_before = [0, *accumulate(line.block.tag == "h1" for line in lines)]

    def wraps_page(block: Element) -> bool:
        """Check whether a block has the title and most of the text, as a page-wide form or an unclosed menu does."""
        n_chars = chars_before[block.end_line] - chars_before[block.first_line]
        has_title = titles_before[block.end_line] > titles_before[block.first_line]
        return (
            has_title
            and 2 * n_chars > chars_before[-1]
            and (block.tag != "header" or block.end_line == len(lines))
        )

    boilerplate, articles = set(), set()
    for block in blocks:
        if block.parent in boilerplate or block.is_furniture and not wraps_page(block):
            boilerplate.add(block)
        elif block.parent in articles or block.is_article:
            articles.add(block)

    def is_link_line(line: Line) -> bool:
        return (
            line.n_link_chars > MAX_LINK_SHARE * len(line.text)
            and line.block.tag not in HEADING_TAGS
        )

    is_link = np.array([is_link_line(line) for line in lines])
    is_candidate = np.array([line.block not in boilerplate for line in lines])
    in_article = np.array([line.block in articles for line in lines])
    prose_chars = np.diff(chars_before) * (is_candidate & ~is_link)
    has_title = any(line.block.tag == "h1" and line.block in articles for line in lines)
    if (
        has_title
        or prose_chars[in_article].sum() >= MIN_ARTICLE_SHARE * prose_chars.sum()
    ):
        is_candidate &= in_article
    return is_candidate & ~is_link, is_candidate & is_link


def _flag_dense_lines(
    lines: list[Line], is_candidate: np.ndarray, sigma: float
) -> np.ndarray:
    """Flag the candidate lines in the upper cluster of smoothed ratios. At least one line is always flagged."""
    ratios = np.array(
        [
            max(len(line.text) - line.n_link_chars, 1) / max(line.n_tags, 1)
            for line in lines
        ]
    )
    # Use a log scale so that one very long paragraph doesn't form its own cluster.
    raw_density = np.log1p(ratios) * is_candidate
    density = gaussian_smooth(raw_density, sigma)
    threshold = min(cluster_threshold(density), density[is_candidate].max())
    is_dense = is_candidate & (density >= threshold)
    # Smoothing can push a row of links just after the last paragraph over the threshold.
    is_spillover = (raw_density < threshold) & [line.n_link_chars > 0 for line in lines]
    return is_dense & ~is_spillover if (is_dense & ~is_spillover).any() else is_dense


def _find_titled_blocks(
    lines: list[Line], is_candidate: np.ndarray, is_dense: np.ndarray
) -> dict[int, Element]:
    """Map each title's line index to the smallest block containing the title and the first dense line after it."""
    titled_blocks, title_index = {}, None
    for i in np.flatnonzero(is_candidate):
        if lines[i].block.tag == "h1":
            title_index = i
        elif is_dense[i] and title_index is not None:
            block = lines[title_index].block
            while block.end_line <= i or block.tag in _PROSE_TAGS:
                block = block.parent
            # A page-level heading followed by navigation is the site name, not an article title.
            if (
                block.end_line - block.first_line < len(lines)
                or is_candidate[title_index:i].all()
            ):
                titled_blocks[title_index] = block
            title_index = None
    return titled_blocks


def _assign_regions(
    blocks: list[Element], titled_blocks: set[Element]
) -> dict[Element, Element]:
    """Map each block to its region: the enclosing article or titled block, or else the nearest multiline container."""
    region_by_block = {blocks[0]: blocks[0]}
    n_sections = Counter(block.parent for block in blocks if block.tag == "section")
    for block in blocks[1:]:
        parent_region = region_by_block[block.parent]
        is_text_part = (
            block.tag in _PROSE_TAGS
            or block.tag == "section"
            and n_sections[block.parent] > 1
        )
        is_container = (
            block.end_line - block.first_line > 1
            and not is_text_part
            and parent_region not in titled_blocks
        )
        starts_region = (
            is_container or block.is_article or block in titled_blocks
        ) and not parent_region.is_article
        region_by_block[block] = (
            block if block.tag == "article" or starts_region else parent_region
        )
    return region_by_block


def _collect_content_blocks(
    regions: set[Element], blocks: list[Element]
) -> set[Element]:
    """Return ``regions`` together with their descendant blocks."""
    content_blocks = set(regions)
    for block in blocks:
        # Skip nested articles, which are separate content such as comments or teasers.
        if block.parent in content_blocks and block.tag != "article":
            content_blocks.add(block)
    return content_blocks


def _exclude_layout_blocks(
    lines: list[Line], blocks: list[Element], keep_mask: np.ndarray, is_text: np.ndarray
) -> np.ndarray:
    """Exclude layout containers around paragraphs that sit directly in an unmarked block alongside navigation.

    Sections, tables and containers with an ``is_text`` line are kept, as is anything between them and the paragraphs.
    """
    container_by_block, char_counts = {}, Counter()
    for block in blocks:
        container_by_block[block] = (
            container_by_block[block.parent] if block.tag in _PROSE_TAGS else block
        )
    for line in compress(lines, keep_mask):
        char_counts[container_by_block[line.block]] += len(line.text)
    ((main_container, n_chars),) = char_counts.most_common(1)
    main_indices = np.flatnonzero(
        keep_mask & [container_by_block[line.block] is main_container for line in lines]
    )
    ancestor = main_container
    while ancestor.parent and not ancestor.is_article:
        ancestor = ancestor.parent
    if (
        ancestor.is_article
        or 2 * n_chars <= char_counts.total()
        or keep_mask[main_container.first_line : main_indices[0]].all()
    ):
        return keep_mask

    start, end = main_indices[0], main_indices[-1] + 1
    for block in blocks[1:]:
        if (
            container_by_block[block] is not block
            or container_by_block[block.parent] is not main_container
        ):
            continue
        line_indices = block.first_line + np.flatnonzero(
            keep_mask[block.first_line : block.end_line]
        )
        if not line_indices.size:
            continue
        # Text directly under the page root has no boundary, so treat a container with one short line as a tagline.
        is_short = (
            len(line_indices) == 1
            and len(lines[line_indices[0]].text) * len(main_indices) < n_chars
        )
        is_tagline = (
            is_short
            and main_container.tag in _PAGE_ROOT_TAGS
            and lines[line_indices[0]].block.tag != "h1"
        )
        if (
            block.tag in ("section", "table")
            or is_text[line_indices].any()
            and not is_tagline
        ):
            start = min(start, block.first_line)
            end = max(end, block.end_line)
    is_layout = np.zeros(len(lines), bool)
    is_layout[main_container.first_line : start] = is_layout[
        end : main_container.end_line
    ] = True
    return keep_mask & ~is_layout


def _flag_interior_lines(
    lines: list[Line],
    region_by_block: dict[Element, Element],
    keep_mask: np.ndarray,
    is_dense: np.ndarray,
) -> np.ndarray:
    """Flag the lines between a region's kept lines, or after the first kept line of a marked article."""
    starts, ends = {}, {}
    for i in np.flatnonzero(keep_mask):
        region = region_by_block[lines[i].block]
        # A page-level region also contains navigation, so only its dense paragraphs delimit the text.
        if (
            region.tag not in _PAGE_ROOT_TAGS
            or is_dense[i]
            and lines[i].block.tag not in HEADING_TAGS
        ):
            starts.setdefault(region, i)
            ends[region] = region.end_line if region.is_article else i
    is_interior = np.zeros(len(lines), bool)
    for region, start in starts.items():
        is_interior[start : ends[region]] = True
    return is_interior


def main_text(html: str, sigma: float = SIGMA_LINES) -> str:
    """Return a page's content lines in document order, joined by newlines, or an empty string if there are none."""
    lines, blocks = parse_lines(html)
    if not lines:
        return ""
    is_candidate, is_link = _flag_content_candidates(lines, blocks)
    if not is_candidate.any():
        return ""
    is_dense = _flag_dense_lines(lines, is_candidate, sigma)
    titled_blocks = _find_titled_blocks(lines, is_candidate, is_dense)
    region_by_block = _assign_regions(blocks, set(titled_blocks.values()))
    content_blocks = _collect_content_blocks(
        {region_by_block[line.block] for line in compress(lines, is_dense)}, blocks
    )
    in_content = np.array([line.block in content_blocks for line in lines])
    is_title = [i in titled_blocks for i in range(len(lines))]
    keep_mask = _exclude_layout_blocks(
        lines, blocks, is_candidate & in_content, is_dense | is_title
    )
    keep_mask |= (
        is_link
        & in_content
        & _flag_interior_lines(lines, region_by_block, keep_mask, is_dense)
    )
    for i in reversed(range(len(lines) - 1)):
        keep_mask[i] |= (
            is_candidate[i] and keep_mask[i + 1] and lines[i].block.tag in HEADING_TAGS
        )
    return "\n".join(line.text for line, keep in zip(lines, keep_mask) if keep)


def extract_main_text(pages: DataFrame, sigma: float = SIGMA_LINES) -> DataFrame:
    """Add a ``text`` column by applying `main_text` to each row's full ``html``, without a shuffle.

    Character references are decoded, and whitespace within a line is collapsed to single spaces. Unclosed and stray
    tags are tolerated. Null, empty and boilerplate-only pages yield an empty string. Rows are processed independently,
    so duplicates are preserved and an empty input stays empty. An existing ``text`` column is overwritten; other
    columns pass through.
    """

    @arrow_udf("string")
    def extract(markup: pa.Array) -> pa.Array:
        return pa.array(
            (
                main_text(html.decode(errors="replace"), sigma)
                for html in iter_python_values(markup)
            ),
            pa.string(),
        )

    return pages.withColumn("text", extract(text_bytes("html")))
