"""Single-page article extraction heuristics that complement the per-host wrapper.

A wrapper separates static template text from variable text. It cannot distinguish an article from comments,
teasers and ads, which also vary, and it needs more than one page per host. Markup heuristics cover these cases.
"""

import re
from collections import Counter
from collections.abc import Collection, Iterable
from typing import NamedTuple

from cabinpulse.llm.dom import HEADINGS, Block, Element, Page

# Tags and class, id or role keywords that identify boilerplate.
_BOILERPLATE_TAGS = frozenset("nav menu header footer aside form dialog".split())
_BOILERPLATE_WORDS = frozenset("""
    nav navbar navigation menu breadcrumb breadcrumbs pagination pager toolbar search
    header masthead banner topbar footer contentinfo copyright
    sidebar aside complementary widget related recommended share sharing social byline
    notice alert cookie cookies consent popup modal dialog newsletter subscribe login
    ad ads advert adverts advertisement sponsor sponsored promo
    comment comments reply replies discussion
    """.split())
_NAME_WORD = re.compile(r"[A-Z]?[a-z0-9]+|[A-Z]+")

# Weight multipliers for text inside an article or main element, and for the container that follows the title.
_MARKED_WEIGHT = 10
_TITLED_WEIGHT = 4


class WeightedBlock(NamedTuple):
    """A block, its container, and its contribution to that container's score as the article body."""

    block: Block
    container: Element
    weight: int


def candidate_blocks(page: Page) -> list[Block]:
    """Return blocks that are neither boilerplate nor mostly links, measured across siblings with the same label."""
    n_chars, link_surplus = Counter(), Counter()
    for block in page.blocks:
        n_chars[block.element] += len(block.text)
        link_surplus[
            block.element.parent, block.element.label
        ] += 2 * block.n_link_chars - len(block.text)
    for element in reversed(page.elements[1:]):
        n_chars[element.parent] += n_chars[element]

    # The article's ancestors are not boilerplate just because of a class like "has-sidebar" or a page-wide form.
    protected = set()
    for element in page.elements:
        if element.tag == "main" or (
            element.tag == "h1" and element.parent.tag == "article"
        ):
            protected.update(element.lineage())
        elif element.tag == "h1":
            protected.update(
                node
                for node in element.lineage()
                if 2 * n_chars[node] > n_chars[page.elements[0]]
            )
    boilerplate = {}
    for element in page.elements:
        boilerplate[element] = boilerplate.get(element.parent) or (
            element if _is_boilerplate(element, protected) else None
        )

    def is_candidate(element: Element) -> bool:
        if boilerplate[element]:
            return element.tag in HEADINGS and _is_article_header(boilerplate[element])
        return (
            element.tag in HEADINGS or link_surplus[element.parent, element.label] <= 0
        )

    return [block for block in page.blocks if is_candidate(block.element)]


def weight_blocks(blocks: list[Block]) -> list[WeightedBlock]:
    n_blocks = Counter(block.element for block in blocks)
    sibling_counts = Counter((element.parent, element.label) for element in n_blocks)

    def find_container(element: Element) -> Element:
        """Return the nearest container. A single-block leaf ``div`` is a paragraph if its label is bare or repeated."""
        is_bare_or_repeated = (
            element.label == "div" or sibling_counts[element.parent, element.label] > 1
        )
        is_paragraph = (
            element.tag == "div"
            and not element.children
            and n_blocks[element] == 1
            and is_bare_or_repeated
        )
        return next(
            node
            for node in (element.parent if is_paragraph else element).lineage()
            if node.is_container
        )

    containers = [find_container(block.element) for block in blocks]
    after_titles = [
        container
        for block, container in zip(blocks, containers[1:])
        if block.element.tag == "h1"
    ]
    factors = {
        container: (
            _MARKED_WEIGHT
            if any(node.tag in ("article", "main") for node in container.lineage())
            else 1
        )
        for container in set(containers)
    }
    for container in after_titles[-1:]:
        factors[container] *= _TITLED_WEIGHT
    return [
        WeightedBlock(block, node, len(block.text) * factors[node])
        for block, node in zip(blocks, containers)
    ]


def container_weights(weighted_blocks: Iterable[WeightedBlock]) -> Counter[Element]:
    weights = Counter()
    for _, container, weight in weighted_blocks:
        weights[container] += weight
    return weights


def article_blocks(blocks: list[Block], container: Element) -> list[Block]:
    """Return the ``blocks`` that belong to the article whose body is in ``container``.

    Uses the enclosing article element if there is one, otherwise the container, its siblings with the same
    label and the headings between them. If the body has no ``h1``, the last one before it is added as the title.
    """
    articles = [element for element in container.lineage() if element.tag == "article"]
    siblings = (
        container.parent.children
        if container.parent and container.label != container.tag
        else [container]
    )
    body_roots = set(
        articles[:1]
        or [sibling for sibling in siblings if sibling.label == container.label]
    )
    indices = {
        i
        for i, block in enumerate(blocks)
        if not body_roots.isdisjoint(block.element.lineage())
    }
    indices.update(
        [
            i
            for i in range(min(indices), max(indices))
            if blocks[i].element.tag in HEADINGS
        ]
    )
    if not any(blocks[i].element.tag == "h1" for i in indices):
        indices.update(
            [i for i in range(min(indices)) if blocks[i].element.tag == "h1"][-1:]
        )
    return [blocks[i] for i in sorted(indices)]


def _is_boilerplate(element: Element, protected: Collection[Element]) -> bool:
    if element.tag in _BOILERPLATE_TAGS:
        return element.tag != "form" or element not in protected
    words = map(str.lower, _NAME_WORD.findall(element.names))
    return element not in protected and not _BOILERPLATE_WORDS.isdisjoint(words)


def _is_article_header(element: Element) -> bool:
    is_header = element.tag == "header" or "header" in element.names.lower()
    return is_header and any(
        node.tag in ("article", "main") for node in element.lineage()
    )
