"""Page layout extraction and alignment using simple tree matching (Yang, 1991)."""

import json
from functools import lru_cache
from itertools import groupby

from cabinpulse.llm.dom import Element

UNMATCHED = -1


def extract_layout(elements: list[Element]) -> tuple[str, dict[Element, int]]:
    """Return a page's layout (its DOM tree without text) and a mapping from element to layout node.

    Consecutive siblings with the same shape, such as paragraphs or menu items, collapse into one node, so pages
    from the same template have few distinct layouts. A layout is a JSON list of each node's parent and label.
    """
    shape_ids, shape_by_element = {}, {}
    for element in reversed(elements):
        child_shapes = tuple(
            shape for shape, _ in groupby(element.children, shape_by_element.get)
        )
        shape_by_element[element] = shape_ids.setdefault(
            (element.label, child_shapes), len(shape_ids)
        )

    nodes = [(UNMATCHED, elements[0].label)]
    node_ids = {}
    node_by_element = {elements[0]: 0}
    for element in elements:
        for position, (_, siblings) in enumerate(
            groupby(element.children, shape_by_element.get)
        ):
            for child in siblings:
                node_by_element[child] = node_ids.setdefault(
                    (node_by_element[element], position), len(nodes)
                )
                if node_by_element[child] == len(nodes):
                    nodes.append((node_by_element[element], child.label))
    return json.dumps(nodes, separators=(",", ":")), node_by_element


@lru_cache(maxsize=1024)
def align(layout: str, pivot: str) -> tuple[int, ...]:
    """Map each node of ``layout`` to its ``pivot`` node in a maximum matching, or to ``UNMATCHED``.

    Matched nodes have equal labels and matched parents, and sibling order is preserved.
    """
    (labels, children), (pivot_labels, pivot_children) = _parse_layout(
        layout
    ), _parse_layout(pivot)

    def match_subtrees(node: int, pivot_node: int) -> list[tuple[int, int]]:
        if labels[node] != pivot_labels[pivot_node]:
            return []
        # DP row indexed by number of pivot children: (size of the best matching so far, linked list of its pairs).
        best = [(0, None)] * (len(pivot_children[pivot_node]) + 1)
        for child in children[node]:
            row = [best[0]]
            for column, pivot_child in enumerate(pivot_children[pivot_node]):
                pairs, (size, backpointer) = (
                    match_subtrees(child, pivot_child),
                    best[column],
                )
                row.append(
                    max(
                        best[column + 1],
                        row[column],
                        (size + len(pairs), (pairs, backpointer)),
                        key=_size,
                    )
                )
            best = row
        matched = [(node, pivot_node)]
        backpointer = best[-1][1]
        while backpointer:
            pairs, backpointer = backpointer
            matched += pairs
        return matched

    slots = dict(match_subtrees(0, 0))
    return tuple(slots.get(node, UNMATCHED) for node in range(len(labels)))


def _size(matching: tuple) -> int:
    return matching[0]


def _parse_layout(layout: str) -> tuple[list[str], list[list[int]]]:
    nodes = json.loads(layout)
    children = [[] for _ in nodes]
    for node, (parent, _) in enumerate(nodes[1:], 1):
        children[parent].append(node)
    return [label for _, label in nodes], children
