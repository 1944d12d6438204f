"""Main content extraction by tag-path ratios (based on Wu et al., "Web news extraction via path ratios", 2013).

Article text tends to be long, punctuated and concentrated under a few root-to-leaf tag paths. For each page:

1. Sum the text length and punctuation count per path, and divide by the path's number of parent elements.
   An article's paragraphs share one parent, while each comment or teaser has its own.
2. Smooth both ratios over the path tree, weighting each path by its proximity to the top-ranked path. This
   retains an article's short headings and lists, and penalises long text elsewhere.
3. Combine the ratios into one score, discount it by link density, and keep the paths that meet a threshold.

Blocks that the page itself marks as boilerplate, such as navigation, ads and comments, are excluded.
"""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass, field
from math import sqrt

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from feedwright.llm.corpus import sanitize_text
from feedwright.llm.html_blocks import Element, TagPath, extract_content_blocks

_PUNCTUATION = re.compile("[.,;:!?…、。，；：！？،؟।]")
# Proximity decay factors for a step out of the article, into a generic div within it, or into any other element.
_STEP_OUT = 0.3
_STEP_INTO_BOX = 0.4
_STEP_IN = 0.97
# Ranking boost for paths inside an article or under the headline, applied when selecting the best path.
_SEMANTIC_CONTENT_WEIGHT = 4


def extract_main_text(html: Column | str, threshold: float = 0.25) -> Column:
    """Apply ``extract_article`` to each page. Null is treated as an empty page. Does not trigger a shuffle."""

    @F.arrow_udf("STRING")
    def extract_article_udf(pages: pa.Array) -> pa.Array:
        return pa.array(
            [extract_article(page.as_py(), threshold) for page in pages], pa.string()
        )

    return extract_article_udf(sanitize_text(html))


def extract_article(html: str, threshold: float = 0.25) -> str:
    """Return the space-joined text of blocks whose path scores at least ``threshold``, where the best path scores 1.

    Character references are decoded and whitespace is collapsed. Ties for the best path go to the first one. A page
    with only boilerplate and links returns an empty string. Malformed markup is parsed on a best-effort basis.
    """
    blocks, paths = extract_content_blocks(html)
    stats_by_path: dict[TagPath, _PathStats] = defaultdict(_PathStats)
    for block in blocks:
        stats = stats_by_path[block.element.path]
        stats.chars += len(block.text)
        stats.link_chars += block.link_chars
        stats.punctuation += len(_PUNCTUATION.findall(block.text))
        stats.blocks += 1
        stats.breaks += block.element.breaks
        stats.parents.add(block.element.parent)
    candidate_paths = [
        path for path, stats in stats_by_path.items() if stats.unlinked > threshold
    ]
    if not candidate_paths:
        return ""

    in_semantic_content: dict[TagPath | None, bool] = {None: False}
    for path in paths:
        in_semantic_content[path] = (
            path.tag in ("article", "main") or in_semantic_content[path.parent]
        )

    def compute_ranking_score(path: TagPath) -> float:
        is_boosted = (
            in_semantic_content[path]
            or _find_container(path, stats_by_path[path]).headed
        )
        return sqrt(stats_by_path[path].text_ratio * stats_by_path[path].mark_ratio) * (
            _SEMANTIC_CONTENT_WEIGHT if is_boosted else 1
        )

    best_stats = stats_by_path[
        best_path := max(candidate_paths, key=compute_ranking_score)
    ]
    proximity = _compute_proximity_scores(
        best_path, _find_container(best_path, best_stats), paths
    )

    def compute_content_score(path: TagPath, stats: _PathStats) -> float:
        text_score = (
            proximity[path] * (1 + min(stats.text_ratio / best_stats.text_ratio, 1)) / 2
        )
        punctuation_score = (
            proximity[path] * (1 + min(stats.mark_ratio / best_stats.mark_ratio, 1)) / 2
        )
        if path.tag == "h1":
            # Headlines are naturally short and may link to their own page.
            return proximity[path] * (1 + stats.unlinked) / 2
        return sqrt(text_score * punctuation_score) * min(1, 1.5 * stats.unlinked)

    content_paths = {
        path
        for path, stats in stats_by_path.items()
        if compute_content_score(path, stats) >= threshold
    }
    return " ".join(
        block.text for block in blocks if block.element.path in content_paths
    )


@dataclass
class _PathStats:
    chars: int = 0
    link_chars: int = 0
    punctuation: int = 0
    blocks: int = 0
    breaks: int = 0
    parents: set[Element | None] = field(default_factory=set)

    @property
    def unlinked(self) -> float:
        return 1 - self.link_chars / self.chars

    @property
    def text_ratio(self) -> float:
        return (self.chars - self.link_chars) / len(self.parents)

    @property
    def mark_ratio(self) -> float:
        return (self.punctuation + 1) / len(self.parents)


def _find_container(path: TagPath, stats: _PathStats) -> TagPath:
    """Return the container of a path's paragraphs: the element itself if line breaks separate them, otherwise its
    nearest ancestor, skipping lists, blockquotes, sections and single-paragraph wrappers.
    """
    if path.tag in ("", "main", "td") or (path.tag == "div" and stats.breaks > 1):
        return path
    container = path.parent
    if container.tag == "div" and 1 < len(stats.parents) == stats.blocks:
        container = container.parent
    while (
        container.tag in ("blockquote", "dd", "dl", "li", "ol", "section", "ul")
        and not container.headed
    ):
        container = container.parent
    return container


def _compute_proximity_scores(
    best_path: TagPath, container: TagPath, paths: list[TagPath]
) -> dict[TagPath, float]:
    """Score each path's proximity to the article, decaying from 1 within it towards 0.

    The article is the nearest ``article`` element enclosing ``best_path``, falling back to ``container``.
    """
    ancestors = [best_path]
    while ancestors[-1].parent:
        ancestors.append(ancestors[-1].parent)
    article_index = ancestors.index(
        next((path for path in ancestors if path.tag == "article"), container)
    )
    proximity = {
        path: _STEP_OUT ** max(index - article_index, 0)
        for index, path in enumerate(ancestors)
    }
    ancestor_edges = {(path.parent, path.tag) for path in ancestors}
    for path in paths:
        if path not in proximity:
            is_generic_div = (
                path.tag == "div" and (path.parent, path.tag) not in ancestor_edges
            )
            proximity[path] = proximity[path.parent] * (
                _STEP_INTO_BOX if is_generic_div else _STEP_IN
            )
            if path.tag in ("figure", "pre", "table") and path.parent.tag == "div":
                # A div around one of these elements is only a wrapper, so skip its penalty.
                proximity[path] = max(
                    proximity[path], proximity[path.parent.parent] * _STEP_IN
                )
    return proximity
