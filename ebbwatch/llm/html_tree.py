"""Parse possibly malformed HTML into a tree of containers and their text blocks."""

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape

VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PARAGRAPH_TAGS = HEADING_TAGS | frozenset(
    "p pre li dt dd caption figcaption address summary".split()
)
BOILERPLATE_TAGS = frozenset("nav menu header footer aside dialog".split())
BLOCK_TAGS = (
    PARAGRAPH_TAGS
    | BOILERPLATE_TAGS
    | frozenset(
        "html body main article section div center blockquote figure details hgroup form fieldset ul ol dl "
        "table thead tbody tfoot tr td th".split()
    )
)
# Elements that contain no readable content.
SKIPPED_TAGS = frozenset(
    "noscript template iframe object svg canvas video audio select button".split()
)
# Open elements that each start tag implicitly closes. Any block tag also closes an open paragraph.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
BOILERPLATE_ROLES = frozenset(
    "navigation menu menubar banner contentinfo complementary search dialog alert".split()
)
# Class and id keywords that indicate boilerplate (menus, layout, notices, ads, comments) or main content.
BOILERPLATE_NAMES = frozenset(
    "nav navbar navigation menu breadcrumb breadcrumbs pager pagination toolbar topbar header masthead footer foot "
    "sidebar side aside widget related recommended share sharing social cookie cookies consent gdpr notice alert "
    "banner popup modal newsletter subscribe signup login copyright legal disclaimer ad ads advert adverts "
    "advertisement advertising sponsor sponsored promo comment comments reply replies disqus".split()
)
CONTENT_NAMES = frozenset("article content main post entry story body text".split())
_NAME = re.compile("[A-Z]?[a-z]+|[A-Z]+")
# Modifier classes such as "has-sidebar" or "tag-social" don't describe the element's own role.
_MODIFIER = re.compile(r"(?<!\S)(?:\S*?-)?(?:has|with|without|no|tag|category)-\S*")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Unterminated markup extends to the end of the input, as in a browser, so no text is scanned twice.
_MARKUP = re.compile(
    r"""<!-- .*? (?: --> | \Z )
    | < (?P<raw> script | style | title | textarea ) (?= [\s/>] ) .*? (?: </ (?P=raw) [^>]*+ >? | \Z )
    | < (?P<end> /? ) (?P<tag> [a-z] [^\s/>]*+ ) (?P<rest> (?: = \s*+ (?: "[^"]*+"? | '[^']*+'? ) | [^>] )*+ ) >?
    | < [!?/] [^>]*+ >?""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s/=]++)(?:\s*+=\s*+("[^"]*+"?|'[^']*+'?|\S*+))?""")
# Numeric character references with thousands of digits exceed Python's integer string conversion limit.
_OVERLONG_REFERENCE = re.compile("&#[0-9]{100,};?")


@dataclass
class Node:
    """A container element. Nodes are indexed in document order, so a parent always precedes its children."""

    tag: str
    parent: int
    classes: str = ""
    furniture: bool = False
    # Likely boilerplate (a form, or a matching class or id), though some sites wrap the whole article in one.
    suspect: bool = False
    named_content: bool = False


@dataclass
class TextBlock:
    """Whitespace-normalised text directly inside the container at index ``node``."""

    node: int
    text: str
    link_chars: int


def _build_node(tag: str, attributes: dict[str, str], parent: int) -> Node:
    if not attributes or tag in ("html", "body"):
        return Node(
            tag,
            parent,
            furniture=tag in BOILERPLATE_TAGS or tag in SKIPPED_TAGS,
            suspect=tag == "form",
        )
    classes = attributes.get("class", "")
    names = {
        name.lower()
        for name in _NAME.findall(
            _MODIFIER.sub("", f"{classes} {attributes.get('id', '')}")
        )
    }
    is_hidden = (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or bool(_INVISIBLE.search(attributes.get("style", "")))
    )
    is_boilerplate = (
        is_hidden
        or tag in BOILERPLATE_TAGS
        or tag in SKIPPED_TAGS
        or attributes.get("role") in BOILERPLATE_ROLES
    )
    is_suspect = tag == "form" or not names.isdisjoint(BOILERPLATE_NAMES)
    return Node(
        tag,
        parent,
        classes,
        is_boilerplate,
        is_suspect,
        not is_suspect and not names.isdisjoint(CONTENT_NAMES),
    )


class _TreeBuilder:
    def __init__(self) -> None:
        self.nodes = [Node("", -1)]
        self.blocks: list[TextBlock] = []
        # Stack of open elements: (tag, index of the container for its text, whether its text is skipped).
        self._open = [("", 0, False)]
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._link_chars = 0
        self._in_link = False

    def end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                self.blocks.append(
                    TextBlock(self._open[-1][1], text, min(self._link_chars, len(text)))
                )
            self._pieces, self._link_chars = [], 0

    def open(self, tag: str, attributes: dict[str, str]) -> None:
        if tag in VOID_TAGS:
            if tag in ("br", "hr"):
                self._pieces.append(" ")
            return
        if tag in BLOCK_TAGS:
            self.end_block()
            while (
                current := self.nodes[self._open[-1][1]].tag
            ) == "p" or current in IMPLIED_END_TAGS.get(tag, ()):
                self.close(current)
        _, container, is_skipped = self._open[-1]
        if tag == "a":
            self._in_link = attributes.pop("href", None) is not None
        node = _build_node(tag, attributes, container)
        if tag in BLOCK_TAGS:
            self._open.append((tag, len(self.nodes), is_skipped or node.furniture))
            self.nodes.append(node)
        else:
            # Inside a code block, a class such as "comment" is only syntax highlighting.
            is_suspect = node.suspect and not (
                self._open_tags["pre"] or self._open_tags["code"]
            )
            self._open.append(
                (tag, container, is_skipped or node.furniture or is_suspect)
            )
        self._open_tags[tag] += 1

    def close(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self.end_block()
        elif tag == "a":
            self._in_link = False
        # An inline element's end tag never closes a block that was opened inside it.
        closes_blocks = tag in BLOCK_TAGS or tag in SKIPPED_TAGS
        while self._open_tags[tag] and (
            closes_blocks or self._open[-1][0] not in BLOCK_TAGS
        ):
            closed_tag = self._open.pop()[0]
            self._open_tags[closed_tag] -= 1
            self._in_link &= closed_tag != "a"
            if closed_tag == tag:
                break

    def add_text(self, raw_text: str) -> None:
        if raw_text and not self._open[-1][2]:
            text = unescape(
                _OVERLONG_REFERENCE.sub("\N{REPLACEMENT CHARACTER}", raw_text)
            )
            self._pieces.append(text)
            if self._in_link:
                self._link_chars += len(text.strip())


def parse_html_tree(html: str) -> tuple[list[Node], list[TextBlock]]:
    """Return a page's containers and text blocks in document order, omitting text that is definitely boilerplate."""
    builder, position = _TreeBuilder(), 0
    for markup in _MARKUP.finditer(html):
        builder.add_text(html[position : markup.start()])
        position = markup.end()
        if not markup["tag"]:
            continue
        tag, raw_attrs = markup["tag"].lower(), markup["rest"]
        if not markup["end"]:
            builder.open(
                tag,
                {
                    name.lower(): value.strip("\"'")
                    for name, value in _ATTRIBUTE.findall(raw_attrs)
                },
            )
        if markup["end"] or raw_attrs.endswith("/") and tag != "a":
            builder.close(tag)
    builder.add_text(html[position:])
    builder.end_block()
    return builder.nodes, builder.blocks
