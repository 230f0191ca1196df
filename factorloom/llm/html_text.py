"""Main content extraction from web pages, based on line-block text density.

Markup is stripped to one line per block. Elements marked as boilerplate (menus, adverts, comments
and so on) are removed, link-heavy lines are blanked, and blank lines are inserted between page
parts. Line lengths are then summed over a sliding window. Body text appears as a dense region in
which the sum reaches a threshold and which ends where it drops to zero. The result spans the
highest-scoring region and the qualifying regions in similar sibling containers.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from itertools import accumulate, groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorloom.arguments import require_at_least
from factorloom.llm.batches import with_text_fields
from factorloom.llm.html_lines import (
    CONTAINER_TAGS,
    HEADING_TAGS,
    Element,
    TextRun,
    strip_markup,
)

# Tags and class, id or role keywords that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form iframe label menu nav noscript object select svg "
    "template video".split()
)
_BOILERPLATE_NAMES = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts alert aside banner breadcrumb "
    "breadcrumbs comment commentlist comments complementary consent contentinfo cookie cookies "
    "copyright dialog disclaimer discussion disqus foot footer gdpr hidden masthead menu modal nav "
    "navbar navigation newsletter notice pager pagination paywall popup promo recommended related "
    "replies reply respond share sharing side sidebar signup social sponsor sponsored subscribe "
    "toolbar topbar widget".split()
)
_HEADER_NAMES = frozenset(["head", "header"])
# Class, id or role keywords that indicate article content.
_ARTICLE_NAMES = frozenset(
    "article body content entry main paragraph post story text".split()
)
# Headings that introduce boilerplate after the article.
_TRAILING_BOILERPLATE = re.compile(
    r"(?:\d+ |reader )?(?:comments?|responses|replies)(?: \(\d+\))?:?|leave a (?:comment|reply)"
    r"|related (?:articles|posts|stories)",
    re.IGNORECASE,
)
# Labels at the start of an advert.
_ADVERT_LABEL = re.compile(
    r"(?:ad|advert|advertisement|sponsored)\s*(?::|$)", re.IGNORECASE
)
# A line is link-heavy if more than this fraction of its alphanumeric characters is link text.
_MAX_LINK_DENSITY = 0.8
# Score multipliers for regions that have a headline and regions marked as article content.
_HEADLINE_FACTOR, _MARK_FACTOR = 5, 3


class _ElementContext(NamedTuple):
    """Context that text inherits from its enclosing elements.

    ``part`` identifies a continuous flow of text. ``family`` groups parts in sibling containers of
    the same kind, which may be sections of one article.
    """

    part: object
    family: object
    container: Element
    article: Element | None = None
    link: Element | None = None
    removed: bool = False
    in_header: bool = False
    marked: bool = False
    block_tag: str = ""


class _Line(NamedTuple):
    """A line of text and its context. ``length`` excludes link text."""

    text: str
    length: int
    setting: _ElementContext

    @property
    def is_headline(self) -> bool:
        return self.setting.block_tag == "h1"


def extract_main_text(
    pages: DataFrame, *, window: int = 3, surge: int = 80, html_col: str = "html"
) -> DataFrame:
    """Add the main content of each full page as ``text`` and its length as ``n_chars``.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with newlines in document order. Runs in a single pass with no shuffle.

    All rows are preserved, including duplicates. Null, empty and boilerplate-only pages produce an
    empty string. Ties between regions go to the earlier one. Existing ``text`` and ``n_chars``
    columns are overwritten; all other columns pass through.

    Args:
        window: sliding window size in lines. This many consecutive blank lines end a region.
        surge: minimum window sum for a region to count as body text, capped at the page's largest
            window sum.
    """
    require_at_least(1, window=window, surge=surge)

    def extract_batch(documents: pa.StringArray) -> dict[str, list[str]]:
        return {
            "text": [
                extract_page_text(page, window, surge) for page in documents.to_pylist()
            ]
        }

    extracted_df = with_text_fields(pages, html_col, "text string", extract_batch)
    return extracted_df.withColumn("n_chars", F.length("text").cast("long"))


def extract_page_text(page: str, window: int = 3, surge: int = 80) -> str:
    """Extract the main text from a single HTML page."""
    lines = list(_pad_between_parts(_iter_lines(*strip_markup(page)), window))
    regions = list(
        _find_dense_regions([line.length if line else 0 for line in lines], window)
    )
    if not regions:
        return ""
    threshold = min(surge, max(peak for _, peak in regions))

    def find_headline_before(span: slice) -> _Line | None:
        """Return the headline just before ``span`` if it is in a non-root parent or a sibling."""
        preceding = (lines[index] for index in range(span.start - 1, -1, -1))
        line = next(filter(None, preceding), None)
        container = lines[span.start].setting.container
        if line and line.is_headline and line.length:
            h1_container = line.setting.container
            if h1_container.parent and container.parent in (
                h1_container,
                h1_container.parent,
            ):
                return line
        return None

    def score_region(region: tuple[slice, int]) -> tuple[bool, bool, int]:
        span, peak = region
        nonblank = [line for line in lines[span] if line]
        context = lines[span.start].setting
        has_h1 = any(line.is_headline for line in nonblank) or bool(
            find_headline_before(span)
        )
        factor = _HEADLINE_FACTOR**has_h1 * _MARK_FACTOR**context.marked
        weighted_length = (
            sum(line.length for line in nonblank if not line.is_headline) * factor
        )
        return (
            has_h1 and context.article is not None,
            peak >= threshold,
            weighted_length,
        )

    best_span = max(regions, key=score_region)[0]
    context = lines[best_span.start].setting
    # Text directly in <body> has no container boundaries, so only the threshold can delimit it.
    min_peak = threshold if context.container.parent is None else 0
    candidates = (
        span for span, peak in regions if peak >= min_peak or span == best_span
    )
    selected = [
        span
        for span in candidates
        if lines[span.start].setting.family == context.family
    ]
    if context.container.tag != "section" and lines[best_span.start].is_headline:
        # A container that starts with the headline holds the whole article, so ignore siblings.
        selected = [
            span for span in selected if lines[span.start].setting.part == context.part
        ]
    extent = _expand_region(lines, selected[0].start, selected[-1].stop)
    content = [line for line in lines[extent] if line]
    if not any(line.is_headline for line in content) and (
        headline := find_headline_before(extent)
    ):
        content.insert(0, headline)
    return "\n".join(line.text for line in content)


def _find_dense_regions(
    lengths: Sequence[int], window: int
) -> Iterator[tuple[slice, int]]:
    """Yield the line span and peak value of each run of nonzero sliding window sums."""
    prefix_sums = [0] * window + list(accumulate([*lengths, *[0] * window]))
    window_sums = [
        after - before for before, after in zip(prefix_sums, prefix_sums[window:])
    ]
    start = 0
    for is_text, run in groupby(window_sums, key=bool):
        region_sums = list(run)
        if is_text:
            yield slice(start, start + len(region_sums) - window + 1), max(region_sums)
        start += len(region_sums)


def _expand_region(lines: Sequence[_Line | None], start: int, stop: int) -> slice:
    """Extend a region inside an article to include adjacent link-heavy headings and paragraphs."""
    if lines[start].setting.article:
        while start and lines[start - 1]:
            start -= 1
        while stop < len(lines) and lines[stop]:
            stop += 1
    return slice(start, stop)


def _pad_between_parts(
    lines: Iterator[_Line | None], window: int
) -> Iterator[_Line | None]:
    """Yield the lines, inserting ``window`` blank lines wherever the part changes."""
    current_part = None
    for line in lines:
        if line and line.setting.part != current_part:
            current_part = line.setting.part
            yield from [None] * window
        yield line


def _iter_lines(elements: list[Element], runs: list[TextRun]) -> Iterator[_Line | None]:
    """Yield the non-boilerplate lines, with None in place of link-heavy ones.

    A link-heavy paragraph or heading with a single link is kept with length 0.
    """
    contexts = _propagate_contexts(elements, runs)
    retained = [
        (run, contexts[run.element])
        for run in runs
        if not contexts[run.element].removed
    ]
    for _, group in groupby(retained, key=lambda pair: pair[0].line):
        line_runs = list(group)
        text = " ".join("".join(run.text for run, _ in line_runs).split())
        if not text:
            continue
        context = next(ctx for run, ctx in line_runs if run.text.strip())
        if context.in_header and not (
            context.marked and context.block_tag in HEADING_TAGS
        ):
            continue
        links = {ctx.link for _, ctx in line_runs} - {None}
        unlinked = (
            "".join(run.text for run, ctx in line_runs if not ctx.link)
            if links
            else text
        )
        if not links or _count_alphanumeric(unlinked) > (
            1 - _MAX_LINK_DENSITY
        ) * _count_alphanumeric(text):
            yield _Line(text, min(len(text), len(unlinked.strip())), context)
        elif len(links) == 1 and context.block_tag in ("p", *HEADING_TAGS):
            yield _Line(text, 0, context)
        else:
            yield None


def _count_alphanumeric(text: str) -> int:
    return sum(map(str.isalnum, text))


def _propagate_contexts(
    elements: list[Element], runs: list[TextRun]
) -> dict[Element, _ElementContext]:
    """Compute each element's context by propagating it from parent to child."""
    root = elements[0]
    wrappers = _find_content_wrappers(elements, runs)
    nonblank = [
        (index, text) for index, run in enumerate(runs) if (text := run.text.strip())
    ]
    contexts = {root: _ElementContext(root, root, root)}

    def continues_unclosed_div(element: Element, outer: Element) -> bool:
        """Return whether a div continues the text of an unclosed div with matching names."""
        has_same_names = (element.classes, element.names) == (
            outer.classes,
            outer.names,
        )
        if outer.ended or not (has_same_names and element.tag == outer.tag == "div"):
            return False
        position = bisect_left(nonblank, (element.first,))
        return (
            position > 0
            and contexts[runs[nonblank[position - 1][0]].element].container is outer
        )

    for element in elements[1:]:
        context = contexts[element.parent]
        tag = element.tag
        names = element.names
        is_wrapper = element in wrappers
        if context.removed:
            pass
        elif not is_wrapper and _is_boilerplate(element, runs, nonblank):
            context = context._replace(removed=True)
        elif tag == "a":
            context = context._replace(link=element)
        elif tag in CONTAINER_TAGS:
            if not is_wrapper and (tag == "header" or names & _HEADER_NAMES):
                context = context._replace(in_header=True)
            elif not continues_unclosed_div(element, context.container):
                context = _enter_container(context, element)
        elif tag in HEADING_TAGS or tag in ("p", "li"):
            context = context._replace(block_tag=tag)
        contexts[element] = context
    return contexts


def _enter_container(outer: _ElementContext, container: Element) -> _ElementContext:
    """Return a container's context, starting a new part unless it continues the outer text."""
    tag = container.tag
    has_article_name = bool(container.names & _ARTICLE_NAMES)
    inner = outer._replace(part=container, family=container, container=container)
    if tag == "article":
        return inner._replace(article=container, marked=True)
    is_inline_cell = tag == "td" and not container.blocks
    if outer.article or outer.in_header or is_inline_cell:
        return outer
    if outer.marked and (
        tag == "section" or (has_article_name and not container.blocks)
    ):
        return outer
    sibling_key = (outer.container, tag, container.classes)
    wraps_single_block = container.blocks == 1 and outer.container.parent is not None
    if has_article_name or not container.blocks:
        inner = inner._replace(part=sibling_key, family=sibling_key)
    elif container.classes or wraps_single_block or tag == "section":
        inner = inner._replace(family=sibling_key)
    return inner._replace(marked=has_article_name or tag == "main")


def _is_boilerplate(
    element: Element, runs: list[TextRun], nonblank: list[tuple[int, str]]
) -> bool:
    """Return whether an element's tag, names or leading text identify it as boilerplate.

    ``nonblank`` holds the index and stripped text of each non-blank run.
    """
    if element.tag in _BOILERPLATE_TAGS:
        return True
    if element.tag in HEADING_TAGS:
        return "hidden" in element.names
    if element.names & _BOILERPLATE_NAMES:
        return True
    if element.tag not in ("div", "section"):
        return False
    position = bisect_left(nonblank, (element.first,))
    if position == len(nonblank) or nonblank[position][0] >= element.last:
        return False
    run_index, text = nonblank[position]
    is_heading = runs[run_index].element.tag in HEADING_TAGS
    is_advert = element.blocks <= 2 and _ADVERT_LABEL.match(text)
    return bool(is_advert or (is_heading and _TRAILING_BOILERPLATE.fullmatch(text)))


def _find_content_wrappers(
    elements: list[Element], runs: list[TextRun]
) -> set[Element]:
    """Find elements exempt from boilerplate removal, such as a form around the whole page.

    A wrapper contains either the ``main`` element, or a headline and most of the page's text.
    """
    run_offsets = [0, *accumulate(len(run.text.strip()) for run in runs)]
    wrappers = set()
    visited = {"main": set(), "h1": set()}
    for inner in elements:
        element = inner if inner.tag in visited else None
        while element and element not in visited[inner.tag]:
            visited[inner.tag].add(element)
            has_most_text = (
                2 * (run_offsets[element.last] - run_offsets[element.first])
                > run_offsets[-1]
            )
            if inner.tag == "main" or (
                has_most_text and element.tag not in ("header", "nav")
            ):
                wrappers.add(element)
            element = element.parent
    return wrappers
