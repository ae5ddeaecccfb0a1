"""Extract the main text of web pages using tag-path ratios.

The method follows Wu, Li, Hu and Wu, "Web news extraction via path ratios" (2013). The paragraphs
of an article share a tag path, which has more text and punctuation per node than the paths of
menus, teasers or comments. Pages are processed independently, so no shuffle is needed.
"""

import math
import re
from collections import defaultdict
from dataclasses import dataclass

from pyspark.sql import DataFrame

from rollbook.llm.documents import map_texts
from rollbook.llm.html_blocks import Block, TagPath, parse_page
from rollbook.llm.html_furniture import (
    find_header_headline,
    remove_boilerplate,
    remove_embedded_boilerplate,
)

THRESHOLD = 0.02

# Sentence punctuation of the Latin, Chinese, Japanese, Arabic and Devanagari scripts.
_PUNCTUATION = re.compile("[.,;:!?…。、，；：！？،؛؟।]")
# Gaussian smoothing kernel over block offsets -2 to +2.
_KERNEL = [(offset, math.exp(-(offset**2) / 2)) for offset in range(-2, 3)]
# Decay factors per step of path distance: the first for a neighbour's smoothing weight, the second
# for a container's score as its distance from the article grows.
_NEIGHBOUR_DECAY, _DISTANCE_DECAY = 0.25, 0.1
_MAX_PATH_DISTANCE = 4
# Score multiplier, applied once each for being in <main>, in <article> and next to the headline.
_MARKUP_BOOST = 8


@dataclass(slots=True)
class _PathStats:
    """Text statistics for one tag path, including the number of container elements it spans."""

    nodes: int = 0
    holders: int = 0
    last_holder: int = -1
    chars: int = 0
    unlinked: int = 0
    punctuation: int = 0

    def fused_ratios(self) -> float:
        """Score the path by the geometric mean of text per node and per container element.

        Punctuation per node boosts the score, and link density lowers it. An article has all its
        text in one container element, whereas each comment or teaser has its own.
        """
        text_density = self.unlinked / math.sqrt(self.nodes * self.holders)
        return (
            text_density
            * math.sqrt(1 + self.punctuation / self.nodes)
            * self.unlinked
            / self.chars
        )

    def is_mostly_links(self) -> bool:
        return 2 * self.unlinked < self.chars


def extract_main_text(pages: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Replace the ``html`` column with ``text`` by applying ``main_text`` to each full page.

    Null, empty and boilerplate-only pages produce an empty string. Rows are never merged or
    dropped. Other columns pass through, except that an existing ``text`` column is replaced.
    """
    return map_texts(
        pages,
        lambda batch: [[main_text(html, threshold) for html in batch.to_pylist()]],
        "text string",
        column="html",
    )


def main_text(html: str, threshold: float = THRESHOLD) -> str:
    """Return a page's article text in document order, one block per line.

    A tag path is content if its smoothed score, weighted by its distance from the best path, is
    at least ``threshold`` times the best score, and its text is not mostly links. Ties for the
    best score go to the first path.
    """
    page = parse_page(html)
    blocks = remove_boilerplate(page)
    path_stats = _compute_path_stats(blocks)
    scores = _smooth_scores(blocks, _score_paths(blocks, path_stats))
    if not any(scores.values()):
        return ""
    scope, content = _select_content_paths(blocks, scores, threshold)
    paths = {
        path
        for path in content
        if path.tag == "h1" or not path_stats[path].is_mostly_links()
    }
    article = remove_embedded_boilerplate(
        page, [block for block in blocks if block.path in paths], scope
    )
    return "\n".join(
        block.text for block in find_header_headline(page, article, scope) + article
    )


def _select_content_paths(
    blocks: list[Block], scores: dict[TagPath, float], threshold: float
) -> tuple[TagPath, set[TagPath]]:
    """Return the article's enclosing container and the paths that meet the threshold."""
    best = max(scores, key=scores.get)
    paths = {block.path for block in blocks}
    # Extend the article's scope to its headline, which may be one level above the body text.
    scope, headlines = best, set()
    for container in (best, _parent_container(best)):
        if headlines := {
            p for p in paths if p.tag == "h1" and _is_within(p, container)
        }:
            scope = container if container.parent else best
            break
    else:
        headlines = {path for path in paths if path.tag == "h1" and path.in_main}

    def get_weight(container: TagPath) -> float:
        in_article = headlines and scope.parent and _is_within(container, scope)
        return (
            _MARKUP_BOOST
            if in_article
            else _DISTANCE_DECAY ** _path_distance(container, best)
        )

    min_score = threshold * scores[best]
    containers = {
        path for path, score in scores.items() if score * get_weight(path) >= min_score
    }
    content = headlines | {path for path in paths if path.container in containers}
    return scope, content | _find_enclosed_paths(blocks, content, scope)


def _compute_path_stats(blocks: list[Block]) -> dict[TagPath, _PathStats]:
    path_stats: dict[TagPath, _PathStats] = defaultdict(_PathStats)
    for block in blocks:
        stats = path_stats[block.path]
        stats.nodes += 1
        stats.holders += stats.last_holder != block.holder
        stats.last_holder = block.holder
        stats.chars += len(block.text)
        stats.unlinked += block.unlinked
        stats.punctuation += len(_PUNCTUATION.findall(block.text))
    return path_stats


def _score_paths(
    blocks: list[Block], path_stats: dict[TagPath, _PathStats]
) -> dict[TagPath, float]:
    after_headline = {
        next_block.path.container
        for block, next_block in zip(blocks, blocks[1:])
        if block.is_headline
    }
    with_headline = after_headline | {
        block.path.container for block in blocks if block.is_headline
    }

    def count_markup_hints(path: TagPath) -> int:
        # Repeated <article> elements without the page's headline are teasers or comments.
        is_repeated = path.in_article and path_stats[path].holders > 1
        if is_repeated and with_headline and path.container not in with_headline:
            return 0
        return path.in_main + path.in_article + (path.container in after_headline)

    return {
        path: stats.fused_ratios() * _MARKUP_BOOST ** count_markup_hints(path)
        for path, stats in path_stats.items()
    }


def _smooth_scores(
    blocks: list[Block], scores: dict[TagPath, float]
) -> dict[TagPath, float]:
    """Smooth the path scores and return one score per container.

    Scores are first averaged over neighbouring blocks with similar paths. Each container then
    takes the maximum score of its paths, so that headings, lists and tables stay with the
    surrounding paragraphs.
    """
    smoothed_scores: dict[TagPath, list[float]] = defaultdict(list)
    for i, block in enumerate(blocks):
        weighted_sum = total_weight = 0.0
        for offset, weight in _KERNEL:
            if 0 <= i + offset < len(blocks):
                neighbour = blocks[i + offset].path
                weight *= _NEIGHBOUR_DECAY ** _path_distance(block.path, neighbour)
                weighted_sum += weight * scores[neighbour]
                total_weight += weight
        smoothed_scores[block.path].append(weighted_sum / total_weight)
    container_scores: dict[TagPath, float] = defaultdict(float)
    for path, values in smoothed_scores.items():
        container_scores[path.container] = max(
            container_scores[path.container], sum(values) / len(values)
        )
    return container_scores


def _path_distance(source: TagPath, target: TagPath) -> float:
    """Return the tree distance between two paths, or infinity if they share no nearby ancestor."""
    if source is target:
        return 0
    target_ancestors = _ancestor_paths(target)
    for steps, path in enumerate(_ancestor_paths(source)):
        if path in target_ancestors:
            return steps + target_ancestors.index(path)
    return math.inf


def _ancestor_paths(path: TagPath) -> list[TagPath]:
    ancestors = [path]
    while ancestors[-1].parent and len(ancestors) <= _MAX_PATH_DISTANCE:
        ancestors.append(ancestors[-1].parent)
    return ancestors


def _parent_container(container: TagPath) -> TagPath | None:
    return container.parent and container.parent.container


def _is_within(path: TagPath, container: TagPath | None) -> bool:
    """Return whether ``path`` is in ``container`` or one of its direct child containers."""
    return container is not None and container in (
        path.container,
        _parent_container(path.container),
    )


def _find_enclosed_paths(
    blocks: list[Block], content: set[TagPath], scope: TagPath
) -> set[TagPath]:
    """Return paths in ``scope`` that occur only between content blocks, such as pull quotes."""
    content_indices = [i for i, block in enumerate(blocks) if block.path in content]
    if not content_indices:
        return set()
    inner_paths = {
        block.path for block in blocks[content_indices[0] : content_indices[-1]]
    }
    outer_paths = {
        block.path
        for block in blocks[: content_indices[0]] + blocks[content_indices[-1] :]
    }
    return {
        path
        for path in inner_paths - outer_paths
        if scope in _ancestor_paths(path.container)
    }
