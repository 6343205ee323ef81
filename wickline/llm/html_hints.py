"""Markup-based heuristics for locating a page's main article."""

from __future__ import annotations

import re

from wickline.llm.html_blocks import HEADING_TAGS, Page

_OUTSIDE_ARTICLE_PRIOR = 0.03
# Minimum fraction of a page's prose that a headline ancestor needs to be the article: (one block, multiple blocks).
_ARTICLE_PROSE_THRESHOLDS = (0.3, 0.12)
# Headings that commonly start a comment section.
_COMMENT_WORDS_PATTERN = "comments?|kommentare?|commentaires?|comentarios?"
_COMMENTS_HEADING = re.compile(
    rf"(?:(?:reader|user)(?:s|s'|'s)? )?(?:{_COMMENT_WORDS_PATTERN})(?: \(?\d+\)?)?:?"
    rf"|\d+ (?:{_COMMENT_WORDS_PATTERN}|responses?|reply|replies)(?: (?:on|to) [\"“].*)?:?"
    r"|(?:add|leave|post) a (?:comment|reply)|join the (?:conversation|discussion)|(?:what )?readers say",
    re.IGNORECASE,
)


def compute_content_priors(page: Page) -> list[float]:
    """Return a content prior per element: 0 for boilerplate, 1 inside the article, and a small value elsewhere."""
    elements = page.elements
    content_roots = page.where(lambda element: element.tag in ("article", "main"))
    headings = {
        block.element: block.text
        for block in page.blocks
        if elements[block.element].tag in HEADING_TAGS
    }
    titles = {
        index
        for index, text in headings.items()
        if text in page.title and 2 * len(text) >= len(page.title)
    }
    headlines = titles | {index for index in headings if elements[index].tag == "h1"}

    # A form, or an element named like "sidebar-layout", is not boilerplate if it wraps the whole article.
    wrappers = page.above(headlines | page.where(lambda element: element.tag == "main"))
    wrappers &= page.above(page.where(lambda element: element.tag == "p"))
    wrappers -= page.where(
        lambda element: element.tag in ("aside", "footer", "header", "nav")
    )
    boilerplate = page.below(
        page.where(lambda element: element.role == "furniture") - wrappers
    )
    in_header = page.below(
        page.where(lambda element: element.role == "header")
        - (wrappers & page.above(content_roots))
    )
    # Headings in an article's own header count as content.
    in_content = page.below(content_roots)
    boilerplate |= (
        in_header
        - (in_content & headings.keys())
        - (titles if headlines <= in_header else set())
    )

    ranked = sorted(
        headlines - boilerplate,
        key=lambda index: (index not in in_content, index not in titles, index),
    )
    boilerplate |= (
        page.below(_find_comment_elements(page, headings, boilerplate, ranked[0]))
        if ranked
        else set()
    )
    in_article = page.below(
        {_find_article_element(page, boilerplate, ranked[0] if ranked else None)}
    )
    return [
        (
            0
            if index in boilerplate
            else 1 if index in in_article else _OUTSIDE_ARTICLE_PRIOR
        )
        for index in range(len(elements))
    ]


def _find_comment_elements(
    page: Page, headings: dict[int, str], boilerplate: set[int], headline: int
) -> set[int]:
    """Find reader comments that are not labeled as such in the markup and follow the start of the article body.

    Matches articles nested in the headline's article, and headings like "3 comments" with their following siblings.
    Such a heading is treated as article content if another section of the same level follows it.
    """
    elements = page.elements
    prose = (
        block.element
        for block in page.blocks
        if block.element not in boilerplate and block.element not in headings
    )
    body_start = next((index for index in prose if index > headline), len(elements))
    articles = page.where(lambda element: element.tag == "article")
    later_articles = {index for index in articles if index > body_start}
    comments = later_articles and later_articles & page.below(
        articles & page.above([headline])
    )

    comment_headings = {
        index
        for index, text in headings.items()
        if index > body_start and _COMMENTS_HEADING.fullmatch(text)
    }
    if not comment_headings:
        return comments
    last_sections = {
        elements[index][:2]: index
        for index in sorted(headings.keys() - comment_headings - boilerplate)
    }
    comment_parents = set()
    for index, element in enumerate(elements):
        if index in comment_headings and last_sections.get(element[:2], 0) < index:
            comment_parents.add(element.parent)
        if element.parent in comment_parents:
            comments.add(index)
    return comments


def _find_article_element(
    page: Page, boilerplate: set[int], headline: int | None
) -> int:
    """Return the article enclosing the headline, falling back to its innermost ancestor with enough prose."""
    elements = page.elements
    char_counts = [0] * len(elements)
    block_counts = [0] * len(elements)
    for index, text, link_chars in page.blocks:
        if index not in boilerplate and elements[index].tag not in HEADING_TAGS:
            char_counts[index] += len(text) - link_chars
            block_counts[index] += 1
    for index in reversed(range(1, len(elements))):
        char_counts[elements[index].parent] += char_counts[index]
        block_counts[elements[index].parent] += block_counts[index]

    def has_enough_prose(index: int) -> bool:
        return (
            char_counts[index]
            >= _ARTICLE_PROSE_THRESHOLDS[block_counts[index] > 1] * char_counts[0]
        )

    articles = {
        index
        for index in page.where(lambda element: element.tag == "article")
        if char_counts[index]
    }
    if headline is None:
        main_elements = page.where(lambda element: element.tag == "main")
        return next(
            filter(has_enough_prose, [*sorted(articles), *sorted(main_elements)]), 0
        )
    ancestors = page.above([headline])
    return max(ancestors & articles or filter(has_enough_prose, ancestors))
