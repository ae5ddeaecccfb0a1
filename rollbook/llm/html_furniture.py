"""Detect boilerplate around and inside an article using markup and layout heuristics.

Path ratios locate the article but cannot distinguish it from boilerplate that is also prose, such
as notices, adverts and reader comments. These rules remove that boilerplate.
"""

from collections.abc import Iterable, Iterator
from itertools import accumulate

from rollbook.llm.html_blocks import (
    HEADING_TAGS,
    Block,
    LayoutBox,
    BoilerplateRegion,
    Page,
    TagPath,
)

# Boilerplate markers that sites may also use on an element that wraps the article.
_POSSIBLE_WRAPPER_MARKERS = {
    "form",
    "sidebar",
    "widget",
    "ad",
    "ads",
    "comments",
    "sponsored",
    "modal",
}
# Maximum lengths, in characters, of a comment byline and a call to action.
_SIGNATURE_CHARS, _APPEAL_CHARS = 60, 200


def remove_boilerplate(page: Page) -> list[Block]:
    """Remove blocks that the markup identifies as menus, adverts, comments or other boilerplate.

    Markers give false positives on elements that wrap the article, as with
    ``class="page nav-closed"`` or an unclosed ``<nav>``. If no headline remains, the regions
    enclosing the headline in ``<main>`` or ``<article>`` are therefore restored, provided that
    this more than doubles the non-link text.
    """
    regions = list(_non_wrapper_boilerplate(page))
    blocks = _blocks_outside(page, regions)
    headline_indices = (
        i
        for i, block in enumerate(page.blocks)
        if block.is_headline and block.path.in_main
    )
    headline_index = next(headline_indices, None)
    if headline_index is None or any(block.is_headline for block in blocks):
        return blocks
    fallback = _blocks_outside(
        page,
        (
            region
            for region in regions
            if not region.start <= headline_index < region.stop
        ),
    )
    return (
        fallback
        if _count_non_link_chars(fallback) > 2 * _count_non_link_chars(blocks)
        else blocks
    )


def remove_embedded_boilerplate(
    page: Page, article: list[Block], scope: TagPath
) -> list[Block]:
    """Remove embedded boilerplate boxes from ``article``, whose container is ``scope``."""
    boilerplate = [
        *_find_lookalike_boxes(page, scope),
        *_find_calls_to_action(page, article),
        *_find_comment_threads(page, article),
    ]
    allowed = set(_blocks_outside(page, boilerplate))
    blocks = [block for block in article if block in allowed]
    # Drop trailing subheadings orphaned by the removed boxes.
    parents_with_text = {
        block.path.parent for block in blocks if not _is_subheading(block)
    }
    while (
        parents_with_text
        and _is_subheading(blocks[-1])
        and blocks[-1].path.parent not in parents_with_text
    ):
        blocks.pop()
    return blocks


def find_header_headline(
    page: Page, article: list[Block], scope: TagPath
) -> list[Block]:
    """Return the headline from the container's ``<header>`` if the article does not have one."""
    if not (article and scope.parent) or article[0].path.tag in HEADING_TAGS:
        return []
    headlines = (
        block for block in page.blocks[: article[0].number] if block.is_headline
    )
    return [
        block
        for block in headlines
        if block.path.parent.tag == "header" and block.path.parent.parent is scope
    ]


def _count_non_link_chars(blocks: Iterable[Block]) -> int:
    return sum(block.unlinked for block in blocks)


def _is_subheading(block: Block) -> bool:
    return block.path.tag in HEADING_TAGS and not block.is_headline


def _blocks_outside(
    page: Page, regions: Iterable[BoilerplateRegion | LayoutBox]
) -> list[Block]:
    depth_deltas = [0] * (len(page.blocks) + 1)
    for region in regions:
        depth_deltas[region.start] += 1
        depth_deltas[region.stop] -= 1
    return [
        block
        for block, depth in zip(page.blocks, accumulate(depth_deltas))
        if not depth
    ]


def _non_wrapper_boilerplate(page: Page) -> Iterator[BoilerplateRegion]:
    """Yield boilerplate regions, skipping wrappers with the headline and most of the page's text.

    On a page without a headline, only a form can count as an article wrapper.
    """
    cumulative_chars = [0, *accumulate(block.unlinked for block in page.blocks)]
    cumulative_headlines = [0, *accumulate(block.is_headline for block in page.blocks)]
    for region in page.furniture:
        start, stop, markers = region
        has_article = (
            cumulative_headlines[stop] > cumulative_headlines[start]
            if cumulative_headlines[-1]
            else markers == {"form"}
        )
        has_most_text = (
            2 * (cumulative_chars[stop] - cumulative_chars[start])
            > cumulative_chars[-1]
        )
        if not (markers <= _POSSIBLE_WRAPPER_MARKERS and has_article and has_most_text):
            yield region


def _find_lookalike_boxes(page: Page, scope: TagPath) -> Iterator[LayoutBox]:
    """Yield unnamed boxes that share the article's path but have less text and no headline."""
    # Sibling <section> elements are parts of the same article.
    boxes = [] if scope.name or scope.tag == "section" else page.boxes.get(scope, [])
    headline_boxes = {
        box for box in boxes if any(block.is_headline for block in page.within(box))
    }
    max_chars = max(
        (_count_non_link_chars(page.within(box)) for box in headline_boxes), default=0
    )
    for box in boxes:
        direct_blocks = (
            block for block in page.within(box) if block.path.container is scope
        )
        if (
            box not in headline_boxes
            and _count_non_link_chars(direct_blocks) < max_chars
        ):
            yield box


def _find_calls_to_action(page: Page, article: list[Block]) -> Iterator[LayoutBox]:
    """Yield small divs, much shorter than the article, with a form field or a trailing link."""
    prose_chars = _count_non_link_chars(
        block for block in article if block.path.tag not in HEADING_TAGS
    )
    divs = (
        box for path, boxes in page.boxes.items() if path.tag == "div" for box in boxes
    )
    for box in divs:
        if box.stop - box.start <= 3 and (
            box.has_fields or not page.blocks[box.stop - 1].unlinked
        ):
            blocks = page.within(box)
            is_short = _count_non_link_chars(blocks) <= min(
                _APPEAL_CHARS, prose_chars / 3
            )
            if is_short and not any(block.is_headline for block in blocks):
                yield box


def _find_comment_threads(page: Page, article: list[Block]) -> Iterator[LayoutBox]:
    """Yield repeated boxes that follow the article body and each start with a byline."""
    prose_indices = [
        block.number for block in article if block.path.tag not in HEADING_TAGS
    ]
    for boxes in page.boxes.values() if prose_indices else ():
        is_trailing = (
            prose_indices[0] < boxes[0].start and prose_indices[-1] < boxes[-1].stop
        )
        if (
            is_trailing
            and len(boxes) > 1
            and all(_has_byline(page, box) for box in boxes)
        ):
            yield from boxes


def _has_byline(page: Page, box: LayoutBox) -> bool:
    """Return whether ``box`` starts with a short, non-heading line on a separate tag path."""
    first = page.blocks[box.start]
    last = page.blocks[box.stop - 1]
    is_separate = first.path is not last.path and first.path.tag not in HEADING_TAGS
    return (
        is_separate
        and len(first.text) <= _SIGNATURE_CHARS
        and not first.text.endswith(".")
    )
