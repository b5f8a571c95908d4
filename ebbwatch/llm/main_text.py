"""Extract a web page's main content by scoring its HTML tree.

Paragraphs are scored by length and comma count, and their scores propagate to their ancestors. Each container's
score is discounted by its link density. The top-scoring container is kept, along with any qualifying siblings.
"""

import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import struct

from ebbwatch.llm.batches import map_slices
from ebbwatch.llm.columns import text_or_empty, with_struct_fields
from ebbwatch.llm.html_tree import (
    HEADING_TAGS,
    PARAGRAPH_TAGS,
    TextBlock,
    Node,
    parse_html_tree,
)

# Fraction of a paragraph's score added to its container and to each successive ancestor.
ANCESTOR_WEIGHTS = (1.0, 1 / 2, 1 / 6, 1 / 9)
# A single-block container may be just one paragraph of several, so its ancestors get higher weights.
LONE_BLOCK_WEIGHTS = (1.0, 3 / 4, 1 / 2, 1 / 6)
FULL_PARAGRAPH_CHARS, PROSE_CHARS = 25, 80
CHARS_PER_POINT, MOST_LENGTH_POINTS = 100, 3
CONTENT_BONUS = 2.0
SIBLING_SHARE, SIBLING_POINTS = 0.2, 10.0
PROSE_LINK_DENSITY, MENU_LINK_DENSITY = 0.25, 0.8
ARTICLE_TAGS = ("article", "main")
# Body text elements, whose scores are credited to the enclosing container.
FLOW_TAGS = PARAGRAPH_TAGS | {"ul", "ol", "dl", "blockquote", "figure"}
_COMMA = re.compile("[,，、،]")
# Headings that introduce comments, related links or ads.
_BOILERPLATE_HEADING = re.compile(
    r"[\W\d]*+(?:(?:reader )?comments?|replies|responses|leave a (?:comment|reply)|kommentare|commentaires|comentarios"
    r"|related(?: \w+)?|most (?:read|popular)|advertisement|sponsored)[\W\d]*+",
    re.IGNORECASE,
)


def _score_text(text: str) -> float:
    base = min(len(text) / FULL_PARAGRAPH_CHARS, 1.0)
    return (
        base
        + len(_COMMA.findall(text))
        + min(len(text) / CHARS_PER_POINT, MOST_LENGTH_POINTS)
    )


def _has_content_hint(node: Node) -> bool:
    return node.named_content or node.tag in ARTICLE_TAGS


def _propagate_to_descendants(nodes: list[Node], flags: list[bool]) -> list[bool]:
    propagated = list(flags)
    for index in range(1, len(nodes)):
        propagated[index] = propagated[index] or propagated[nodes[index].parent]
    return propagated


def _subtree_totals(nodes: list[Node], node_values: list[tuple[int, int]]) -> list[int]:
    totals = [0] * len(nodes)
    for index, value in node_values:
        totals[index] += value
    for index in range(len(nodes) - 1, 0, -1):
        totals[nodes[index].parent] += totals[index]
    return totals


def _drop_boilerplate_blocks(
    nodes: list[Node], blocks: list[TextBlock]
) -> list[TextBlock]:
    """Drop blocks inside containers whose name or leading heading suggests boilerplate.

    Page wrappers are exempt: containers with most of the text and a ``main`` or ``h1`` element or, if the page has
    neither, with nearly all of the text and an article.
    """
    is_suspect = [node.suspect for node in nodes]
    seen = {-1}
    for block in blocks:
        index = block.node
        parent = nodes[block.node].parent
        if (
            nodes[index].tag in HEADING_TAGS
            and parent not in seen
            and _BOILERPLATE_HEADING.fullmatch(block.text)
        ):
            is_suspect[parent] = True
        while index not in seen:
            seen.add(index)
            index = nodes[index].parent

    non_link_chars = _subtree_totals(
        nodes, [(block.node, len(block.text) - block.link_chars) for block in blocks]
    )
    landmark_counts = _subtree_totals(
        nodes, [(i, node.tag in ("main", "h1")) for i, node in enumerate(nodes)]
    )
    article_counts = _subtree_totals(
        nodes, [(i, _has_content_hint(node)) for i, node in enumerate(nodes)]
    )

    def is_wrapper(i: int) -> bool:
        if landmark_counts[0]:
            return landmark_counts[i] > 0 and non_link_chars[i] > non_link_chars[0] / 2
        return (
            article_counts[i] > 0
            and non_link_chars[0] - non_link_chars[i] < PROSE_CHARS
        )

    is_boilerplate = _propagate_to_descendants(
        nodes, [flag and not is_wrapper(i) for i, flag in enumerate(is_suspect)]
    )
    return [block for block in blocks if not is_boilerplate[block.node]]


def _score_containers(
    nodes: list[Node],
    blocks: list[TextBlock],
    block_counts: list[int],
    link_density: list[float],
) -> list[float]:
    container = list(range(len(nodes)))
    for index, node in enumerate(nodes):
        if node.tag in FLOW_TAGS:
            container[index] = container[node.parent]
    scores = [0.0] * len(nodes)
    for block in blocks:
        score, index = _score_text(block.text), container[block.node]
        for weight in (
            ANCESTOR_WEIGHTS if block_counts[index] > 1 else LONE_BLOCK_WEIGHTS
        ):
            scores[index] += score * weight
            if (index := nodes[index].parent) < 0:
                break
    return [
        score * (1 - density) * (CONTENT_BONUS if _has_content_hint(node) else 1)
        for node, score, density in zip(nodes, scores, link_density)
    ]


def _select_best_container(
    nodes: list[Node], block_counts: list[int], scores: list[float]
) -> int:
    """Return the top-scoring node, expanded to its enclosing article or else to wrappers with no other blocks."""
    best = index = scores.index(max(scores))
    while index > 0:
        if nodes[index].tag == "article":
            return index
        index = nodes[index].parent
    while best > 0 and block_counts[nodes[best].parent] == block_counts[best]:
        best = nodes[best].parent
    return best


def main_blocks(html: str) -> list[str]:
    """Return the text blocks of a page's main content, in document order."""
    nodes, blocks = parse_html_tree(html)
    blocks = _drop_boilerplate_blocks(nodes, blocks)
    block_counts = _subtree_totals(nodes, [(block.node, 1) for block in blocks])
    char_counts = _subtree_totals(
        nodes, [(block.node, len(block.text)) for block in blocks]
    )
    link_char_counts = _subtree_totals(
        nodes, [(block.node, block.link_chars) for block in blocks]
    )
    link_density = [
        link_chars / max(total, 1)
        for link_chars, total in zip(link_char_counts, char_counts)
    ]
    scores = _score_containers(nodes, blocks, block_counts, link_density)
    best = _select_best_container(nodes, block_counts, scores)
    best_node = nodes[best]
    sibling_threshold = max(SIBLING_POINTS, SIBLING_SHARE * max(scores))

    def is_main_content(index: int, node: Node) -> bool:
        if index == best or node.parent != best_node.parent:
            return index == best
        is_continuation = (
            block_counts[best] == block_counts[index] == 1
            and char_counts[index] >= PROSE_CHARS
        )
        is_similar = (node.tag, node.classes) == (
            best_node.tag,
            best_node.classes,
        ) and (bool(best_node.classes) or is_continuation)
        # An article element delimits its own body text, so only a preceding heading counts as part of it.
        is_body_text = (
            node.tag in HEADING_TAGS
            and index < best
            or node.tag in FLOW_TAGS
            and best_node.tag not in ARTICLE_TAGS
        )
        return (
            scores[index] >= sibling_threshold
            or (is_similar or is_body_text)
            and link_density[index] < PROSE_LINK_DENSITY
        )

    in_content = _propagate_to_descendants(
        nodes, [is_main_content(index, node) for index, node in enumerate(nodes)]
    )
    is_link_list = [
        in_content[index]
        and node.tag not in PARAGRAPH_TAGS
        and link_density[index] > MENU_LINK_DENSITY
        for index, node in enumerate(nodes)
    ]
    in_link_list = _propagate_to_descendants(nodes, is_link_list)
    return [
        block.text
        for block in blocks
        if in_content[block.node] and not in_link_list[block.node]
    ]


def extract_main_text(
    pages: DataFrame, separator: str = "\n", html_col: str = "html"
) -> DataFrame:
    """Add a ``text`` column with each page's main content blocks, HTML-unescaped and joined by ``separator``.

    Null or empty HTML, or a page with no main content, gives an empty string. Score ties go to the first container.
    Pages are parsed independently, with no length or depth limit, deduplication or shuffle. An existing ``text``
    column is replaced; other columns are preserved.
    """

    def extract(htmls: pa.Array) -> pa.Array:
        return pa.array(
            [separator.join(main_blocks(html)) for html in htmls.to_pylist()],
            pa.string(),
        )

    return with_struct_fields(
        pages,
        struct(
            map_slices(text_or_empty(html_col), lambda: extract, pa.string()).alias(
                "text"
            )
        ),
    )
