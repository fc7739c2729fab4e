"""Parse HTML into a tree of block elements with visible text blocks as leaves, and extract features for each node."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

TEXT = "#text"
FEATURES_PER_NODE = 14
MAX_DEPTH = 256

# Tag names grouped by HTML layout behavior.
_BLOCK_TAGS = frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p pre section summary table tbody td
    tfoot th thead tr ul""".split()
)
_NON_TEXT_TAGS = frozenset(
    "button canvas iframe noscript object script select style svg template textarea title".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
}
_IMPLICITLY_CLOSED_BY |= {"tr": {"tr"}, "p": _BLOCK_TAGS}

# Keywords for each hint, matched against tag names and class, id and role tokens. An element may have several hints.
HINT_WORDS = {
    "discussion": """comment comments reply replies responses discussion disqus reader readers feedback related
        recommended teaser""".split(),
    "furniture": """nav navbar navigation menu breadcrumb breadcrumbs pagination footer contentinfo copyright aside
        sidebar complementary widget ad ads advert advertisement adsense sponsor sponsored promo cookie cookies
        consent gdpr notice alert dialog modal popup form search login signup subscribe newsletter share sharing
        social tags""".split(),
    "heading": "header masthead banner topbar".split(),
    "content": "article main content post entry story text".split(),
}
BOILERPLATE_HINTS = frozenset({"discussion", "furniture"})

_HINT_BY_WORD = {word: hint for hint, words in HINT_WORDS.items() for word in words}
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_MODIFIER_CLASS_PATTERN = re.compile(r"(?<!\S)(has|with|no|is|tag|category)[-_]\S*")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_INCOMPLETE_MARKUP_PATTERN = re.compile(r"<[A-Za-z/!?]")


@dataclass(slots=True)
class Node:
    """A DOM node. ``chars`` and ``linked_chars`` count the text in its subtree. Parents precede their children."""

    tag: str
    parent: int
    depth: int
    hints: frozenset[str] = frozenset()
    text: str = ""
    chars: int = 0
    linked_chars: int = 0


class _TreeBuilder(HTMLParser):
    def __init__(self, max_depth: int) -> None:
        super().__init__()
        self._max_depth = max_depth
        self.nodes = [Node("body", -1, 0)]
        # Stack of open elements: (tag, index of the node that owns its text, visibility, inline hints).
        self._open = [("", 0, True, frozenset())]
        self._open_counts: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._inline_hints: list[frozenset[str]] = []
        self._linked_chars = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS or tag in ("br", "hr") and self._open[-1][2]:
            self.end_block()
        if tag in _VOID_TAGS:
            return
        while (
            tag
            in _IMPLICITLY_CLOSED_BY.get(
                current_tag := self.nodes[self._open[-1][1]].tag, ()
            )
            and self._open_counts[current_tag]
        ):
            self.handle_endtag(current_tag)
        _, node_index, is_visible, inline_hints = self._open[-1]
        attributes = {name: value or "" for name, value in attrs}
        is_hidden = "hidden" in attributes or _HIDDEN_STYLE_PATTERN.search(
            attributes.get("style", "")
        )
        hints = _extract_hints(tag, attributes)
        if tag in _BLOCK_TAGS:
            parent = (
                node_index
                if self.nodes[node_index].depth < self._max_depth
                else self.nodes[node_index].parent
            )
            node_index = len(self.nodes)
            self.nodes.append(Node(tag, parent, self.nodes[parent].depth + 1, hints))
        inline_hints = (
            frozenset()
            if tag in _BLOCK_TAGS or tag in ("html", "body")
            else inline_hints | hints
        )
        self._open.append(
            (
                tag,
                node_index,
                is_visible and not is_hidden and tag not in _NON_TEXT_TAGS,
                inline_hints,
            )
        )
        self._open_counts[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
        can_close_blocks = tag in _BLOCK_TAGS or tag in _NON_TEXT_TAGS or tag == "a"
        while self._open_counts[tag] and (
            can_close_blocks or self._open[-1][0] not in _BLOCK_TAGS
        ):
            if self._open[-1][0] in _BLOCK_TAGS:
                self.end_block()
            closed_tag = self._open.pop()[0]
            self._open_counts[closed_tag] -= 1
            if closed_tag == tag:
                break

    def handle_data(self, data: str) -> None:
        if self._open[-1][2]:
            self._pieces.append(data)
            self._linked_chars += len(data) if self._open_counts["a"] else 0
            if not data.isspace():
                self._inline_hints.append(self._open[-1][3])

    def end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            parent = self._open[-1][1]
            depth = self.nodes[parent].depth + 1
            linked_chars = min(self._linked_chars, len(text))
            # An inline hint applies to a block only if it covers all of the block's text.
            hints = frozenset.intersection(*self._inline_hints) & BOILERPLATE_HINTS
            self.nodes.append(
                Node(TEXT, parent, depth, hints, text, len(text), linked_chars)
            )
        self._pieces, self._inline_hints, self._linked_chars = [], [], 0


def _extract_hints(tag: str, attributes: dict[str, str]) -> frozenset[str]:
    attribute_text = (
        " ".join(attributes.get(name, "") for name in ("class", "id", "role"))
        if attributes
        else ""
    )
    words = (
        [
            tag,
            *map(
                str.lower,
                _NAME_TOKEN_PATTERN.findall(
                    _MODIFIER_CLASS_PATTERN.sub("", attribute_text)
                ),
            ),
        ]
        if attribute_text
        else [tag]
    )
    return frozenset(_HINT_BY_WORD[word] for word in words if word in _HINT_BY_WORD)


def parse_page(html: str, max_depth: int = MAX_DEPTH) -> list[Node]:
    """Parse HTML into nodes in document order, starting with the root. Accepts malformed or truncated input.

    Elements deeper than ``max_depth`` become siblings, which bounds the passes over the tree without losing text.
    """
    builder = _TreeBuilder(max_depth)
    # Browsers treat marked sections as comments, but some of them make the standard library parser raise.
    builder.feed(html.replace("<![", "<!-["))
    if not _INCOMPLETE_MARKUP_PATTERN.match(builder.rawdata):
        builder.close()
    builder.end_block()
    nodes = builder.nodes
    for node in reversed(nodes[1:]):
        nodes[node.parent].chars += node.chars
        nodes[node.parent].linked_chars += node.linked_chars
    return nodes


def get_article_relations(nodes: list[Node]) -> list[str]:
    """Label each node relative to the article elements: ``holds`` (self or ancestor), ``inside`` or ``outside``.

    Uses ``article`` elements that are not boilerplate, such as comments or teasers, falling back to ``main`` elements.
    On a page without either, all nodes are ``undeclared``.
    """
    is_boilerplate = _flag_boilerplate(nodes)
    for tag in ("article", "main"):
        if article_indices := {
            index
            for index, node in enumerate(nodes)
            if node.tag == tag and not is_boilerplate[index]
        }:
            break
    return _classify_relations(nodes, article_indices)


def _get_named_body_relations(nodes: list[Node]) -> list[str]:
    """Label each node relative to the best content-hinted element, a weaker signal than an article tag.

    Prefers elements that contain the title, then the one with the most non-link text.
    """
    is_boilerplate = _flag_boilerplate(nodes)
    candidates = [
        index
        for index, node in enumerate(nodes)
        if node.hints == {"content"} and not is_boilerplate[index]
    ]
    has_title = flag_title_containers(nodes)
    best = sorted(
        candidates,
        key=lambda index: (
            has_title[index],
            nodes[index].chars - nodes[index].linked_chars,
        ),
    )[-1:]
    return _classify_relations(nodes, set(best))


def flag_title_containers(nodes: list[Node]) -> list[bool]:
    has_title = [node.tag == "h1" for node in nodes]
    for index in range(len(nodes) - 1, 0, -1):
        has_title[nodes[index].parent] |= has_title[index]
    return has_title


def _flag_boilerplate(nodes: list[Node]) -> list[bool]:
    """Flag nodes in a sidebar, menu, footer or discussion.

    A node that contains the title, or is the leading content of an untitled page, does not count as discussion.
    """
    is_boilerplate = [False] * len(nodes)
    has_title = flag_title_containers(nodes)
    content_chars = 0
    for index, node in enumerate(nodes[1:], 1):
        is_lead_content = has_title[index] or (
            "content" in node.hints
            and node.chars > 4 * content_chars
            and not has_title[0]
        )
        is_discussion = "discussion" in node.hints and not is_lead_content
        is_boilerplate[index] = (
            is_boilerplate[node.parent]
            or is_discussion
            or node.tag in ("aside", "nav", "footer")
        )
        content_chars += (
            0
            if is_boilerplate[index] or not node.text
            else node.chars - node.linked_chars
        )
    return is_boilerplate


def _classify_relations(nodes: list[Node], target_indices: set[int]) -> list[str]:
    if not target_indices:
        return ["undeclared"] * len(nodes)
    relations = ["outside"] * len(nodes)
    for index, node in enumerate(nodes[1:], 1):
        if node.parent in target_indices or relations[node.parent] == "inside":
            relations[index] = "inside"
    for index in target_indices:
        while index >= 0 and relations[index] == "outside":
            relations[index], index = "holds", nodes[index].parent
    return relations


def extract_node_features(nodes: list[Node]) -> list[tuple[str, ...]]:
    """Return a fixed-length feature tuple per node, describing its markup, tree position and subtree text."""
    page_non_link_chars = max(1, nodes[0].chars - nodes[0].linked_chars)
    hint_labels = ["+".join(sorted(node.hints)) for node in nodes]

    def build_features(
        node: Node,
        hint_label: str,
        article_relation: str,
        body_relation: str,
        has_title: bool,
    ) -> tuple[str, ...]:
        link_density_bucket = 3 * node.linked_chars // max(1, node.chars)
        text_share_bucket = 4 * (node.chars - node.linked_chars) // page_non_link_chars
        parent = max(node.parent, 0)
        kind = hint_label or (
            "leaf"
            if node.tag == TEXT
            else "box" if node.tag in ("div", "section", "td") else "flow"
        )
        # Hints are a weak signal on an element that wraps the page's title or main content.
        wraps_content = (
            has_title
            or article_relation == "holds"
            or (article_relation, body_relation) == ("undeclared", "holds")
        )
        return (
            f"tag {node.tag} {wraps_content}",
            f"{node.tag} in {nodes[parent].tag}",
            f"kind {kind} {wraps_content}",
            *(
                f"{hint} {hint in node.hints} {wraps_content}"
                for hint in ("discussion", "furniture", "content")
            ),
            f"{kind} in {hint_labels[parent]}",
            f"relation {article_relation}",
            f"{kind} {article_relation}",
            f"{kind} {article_relation} named {body_relation}",
            f"{kind} title {has_title}",
            f"{kind} links {link_density_bucket} {article_relation}",
            f"{kind} share {text_share_bucket} {article_relation}",
            f"{kind} length {min(node.chars.bit_length() // 2, 5)} {article_relation}",
        )

    return list(
        map(
            build_features,
            nodes,
            hint_labels,
            get_article_relations(nodes),
            _get_named_body_relations(nodes),
            flag_title_containers(nodes),
        )
    )
