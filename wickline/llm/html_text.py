"""Extract the main text of web pages using tag-path ratios.

An article's paragraphs share a tag path from the root, which has high character and punctuation counts, both in total
and per block. Menus and notices have low counts (Wu, Li, Hu and Wu, "Web News Extraction via Path Ratios", 2013).
For each page:

1. *Aggregate* block, character, punctuation and link-character counts per path.
2. *Combine* the totals and per-block ratios into one score, with penalties for link density, boilerplate markup, and
   being outside the element that contains the headline.
3. *Smooth* the scores over the path tree, so that headings, lists and tables inherit the score of nearby paragraphs.
4. *Threshold* relative to the highest-scoring path, and keep all blocks of the paths that pass.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickline.llm.frames import Corpus
from wickline.llm.html_blocks import HEADING_TAGS, parse_page
from wickline.llm.html_hints import compute_content_priors

_PUNCTUATION = re.compile("[.,;:!?،؟।、。！，？]")
_DIV_DISCOUNT = 0.25


def extract_main_text(
    pages: DataFrame,
    threshold: float = 0.3,
    id_column: str = "page_id",
    html_column: str = "html",
) -> DataFrame:
    """Add a ``text`` column with the blocks whose tag path scores at least ``threshold`` times the page's top score.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined by newlines in
    document order; ``<br>`` ends a block. Null and boilerplate-only pages produce an empty string. Pages are processed
    independently, so no shuffle is needed.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must lie in (0, 1]")
    corpus = Corpus(pages, id_column, html_column)

    @F.arrow_udf("string")
    def extract(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            [extract_page_text(html.as_py() or "", threshold) for html in html_batch],
            pa.string(),
        )

    return corpus.restore(corpus.rows, text=extract("text"))


def extract_page_text(html: str, threshold: float = 0.3) -> str:
    """Extract the main text of a single page."""
    page = parse_page(html)
    paths, path_id_by_key, path_ids = [], {}, [0] * len(page.elements)
    for index, (element, prior) in enumerate(
        zip(page.elements, compute_content_priors(page), strict=True)
    ):
        path_key = (path_ids[element.parent], element.tag, element.names, prior)
        path_ids[index] = path_id_by_key.setdefault(path_key, len(paths))
        paths += [_TagPath(*path_key)] if path_ids[index] == len(paths) else []

    block_paths = [paths[path_ids[block.element]] for block in page.blocks]
    for path, block in zip(block_paths, page.blocks, strict=True):
        path.blocks += 1
        path.chars += len(block.text)
        path.marks += len(_PUNCTUATION.findall(block.text))
        path.link_chars += block.link_chars

    for path in paths:
        path.fuse()
    max_score = max(path.score for path in paths)
    _smooth_path_scores(paths, block_paths, max_score)
    content_blocks = (
        block
        for block, path in zip(page.blocks, block_paths, strict=True)
        if path.score >= threshold * max_score > 0
    )
    return "\n".join(block.text for block in content_blocks)


@dataclass
class _TagPath:
    """The last segment of a tag path, with aggregate statistics for the path's blocks."""

    parent: int
    tag: str
    names: tuple[str, ...]
    prior: float
    blocks: int = 0
    chars: int = 0
    marks: int = 0
    link_chars: int = 0
    score: float = 0

    @property
    def weight(self) -> float:
        return self.prior * (1 - (self.link_chars / (self.chars or 1)) ** 2)

    def fuse(self) -> None:
        """Set ``score`` to ``weight`` times the geometric mean of total and per-block character and punctuation counts."""
        self.score = (
            self.weight * (self.chars * (self.marks + 1) / (self.blocks or 1)) ** 0.5
        )


def _smooth_path_scores(
    paths: list[_TagPath], block_paths: list[_TagPath], max_score: float
) -> None:
    """Propagate each path's score to all other paths under its parent, or under its enclosing article if it has one.

    Outside articles, the propagated score decays at each nested ``div``, which usually starts unrelated content.
    A heading also inherits the score of the next block, and an ``h1`` inherits ``max_score``.
    """
    article_ids = [0] * len(paths)
    propagated_scores = [0.0] * len(paths)
    for path_id, path in enumerate(paths):
        article_ids[path_id] = (
            path_id if path.tag == "article" else article_ids[path.parent]
        )
        scope_id = article_ids[path_id] or path.parent
        scope_id = (
            paths[scope_id].parent if paths[scope_id].tag == "section" else scope_id
        )
        propagated_scores[scope_id] = max(propagated_scores[scope_id], path.score)

    for path_id, path in enumerate(paths):
        is_boundary = path.tag == "article" or (
            path.tag == "div" and not article_ids[path_id]
        )
        propagated_scores[path_id] = max(
            propagated_scores[path_id],
            propagated_scores[path.parent] * (_DIV_DISCOUNT if is_boundary else 1),
        )
        path.score = max(path.score, propagated_scores[path_id] * path.weight)

    next_score = 0.0
    for path in reversed(block_paths):
        if path.tag in HEADING_TAGS:
            path.score = max(
                path.score, (max_score if path.tag == "h1" else next_score) * path.prior
            )
        next_score = path.score
