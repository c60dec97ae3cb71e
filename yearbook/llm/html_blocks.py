"""Parse the visible text of an HTML page into blocks annotated with markup features."""

import re
import zlib
from collections import defaultdict
from dataclasses import dataclass
from html.parser import HTMLParser
from itertools import accumulate
from typing import NamedTuple

# HTML tags grouped by role.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INVISIBLE_TAGS = set(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
_HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
_BOILERPLATE_TAGS = set("aside dialog footer header menu nav".split())
_NEVER_BOILERPLATE_TAGS = _HEADING_TAGS | {"body", "main"}
_WRAPPER_TAGS = {"div", "section"}
_BLOCK_TAGS = (
    _HEADING_TAGS
    | _BOILERPLATE_TAGS
    | set(
        """address article blockquote body br caption center dd details div dl dt fieldset figcaption figure form hr li
    main ol p pre section summary table td th tr ul""".split()
    )
)
# Maps an open element's tag to the start tags that implicitly close it.
_IMPLICITLY_CLOSED_BY = {
    "p": _BLOCK_TAGS - {"br"},
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}
# Keywords in a class, id or role that suggest an element is boilerplate rather than article content.
_BOILERPLATE_WORDS = set(
    """ad ads advert advertisement banner breadcrumb breadcrumbs comment comments complementary consent contentinfo
    cookie cookies footer header masthead menu modal nav navbar navigation newsletter notice pagination popup promo
    related replies reply share sidebar social sponsor sponsored subscribe widget""".split()
)
# Classes such as "tag-social" or "has-comments" describe an element's topic or contents, not its role.
_DESCRIPTIVE_CLASS = re.compile(r"(?<!\S)(?:category|has|no|tag|topic|with)[-_]\S*")
_COMMENTS_HEADING = re.compile(
    r"(?i)\W*(?:\d+ |readers?'? )?(?:comments?|replies|responses)[\W\d]*"
)
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
# The numeric suffix of a class such as "post-17", which varies across pages that share a template.
_NUMERIC_SUFFIX = re.compile(r"[-_][0-9]+\b")
_OVERLONG_CHAR_REFERENCE = re.compile("&#[0-9]{100,};?")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


class Block(NamedTuple):
    """A run of text between block-level tags. ``slot`` is a hash of the tags and classes on its DOM path.

    ``box_depth`` counts enclosing wrappers (div, section), and ``doubts`` counts enclosing forms and elements with
    boilerplate keywords. Within a run of matching sibling wrappers, ``list_start`` is the index of the run's first
    block; otherwise it is -1.
    """

    text: str
    slot: int
    is_title: bool
    is_heading: bool
    is_links: bool
    opens_discussion: bool
    box_depth: int
    is_furniture: bool
    doubts: int
    list_start: int


class Container(NamedTuple):
    """An element spanning blocks ``start`` to ``end`` (exclusive), and whether it is marked up as an article."""

    start: int
    end: int
    is_article: bool


@dataclass(slots=True)
class _Element:
    """An open element and its inherited state. ``block_depth`` is the depth of the nearest block-level element.

    ``row`` is the (slot, start, end) of its most recent run of matching child wrappers.
    """

    tag: str
    start: int = 0
    block_depth: int = 0
    slot: int = 0
    hidden: bool = False
    in_link: bool = False
    is_article: bool = False
    marks: frozenset[str] = frozenset()
    row: tuple[int, int, int] = (-1, -1, -1)


def read_blocks(html: str) -> tuple[list[Block], list[Container]]:
    """Parse a page into ordered text blocks and containers, decoding character references and collapsing whitespace."""
    parser = _BlockParser()
    # HTMLParser raises on "<![" and overlong references, which browsers treat as a comment and a replacement character.
    parser.feed(_OVERLONG_CHAR_REFERENCE.sub("\ufffd", html.replace("<![", "<! [")))
    parser.close()
    return parser.finish()


class _BlockParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self._open = [_Element("")]
        self._depths = defaultdict(list, {"": [0]})
        self._pieces, self._linked = [], 0
        self._blocks = []
        self._containers = []
        self._marked = []
        self._lists = {}

    def handle_starttag(self, tag, attrs):
        if tag in _BLOCK_TAGS:
            self._end_block()
            while tag in _IMPLICITLY_CLOSED_BY.get(
                self._open[self._open[-1].block_depth].tag, ()
            ):
                self._close_from(self._open[-1].block_depth)
        if tag not in _VOID_TAGS:
            self._open.append(
                self._element(tag, {name: value or "" for name, value in attrs})
            )
            self._depths[tag].append(len(self._open) - 1)

    def handle_endtag(self, tag):
        if tag in _BLOCK_TAGS:
            self._end_block()
        if depths := self._depths[tag]:
            # A misnested inline end tag must not close the block-level elements inside it.
            if (
                tag in _BLOCK_TAGS
                or tag in _INVISIBLE_TAGS
                or depths[-1] > self._open[-1].block_depth
            ):
                self._close_from(depths[-1])

    def handle_data(self, data):
        if not self._open[-1].hidden:
            self._pieces.append(data)
            self._linked += len(data.strip()) if self._open[-1].in_link else 0

    def finish(self) -> tuple[list[Block], list[Container]]:
        """Close any open elements and annotate each block with its enclosing boilerplate elements and list."""
        self._end_block()
        self._close_from(0)
        cum_chars = [
            0,
            *accumulate(
                0 if is_links else len(text)
                for text, _, _, _, is_links, *_ in self._blocks
            ),
        ]
        cum_titles = [0, *accumulate(is_title for _, _, is_title, *_ in self._blocks)]
        depth_deltas = {
            kind: [0] * len(cum_chars) for kind in ("furniture", "header", "doubt")
        }
        for start, end, kind in self._marked:
            # Skip elements that span the title and most of the page, as they may just be missing an end tag.
            if not (
                cum_titles[end] > cum_titles[start]
                and end - start > 2
                and 2 * (cum_chars[end] - cum_chars[start]) > cum_chars[-1]
            ):
                depth_deltas[kind][start] += 1
                depth_deltas[kind][end] -= 1
        blocks, list_start = [], -1
        blocks_with_depths = zip(self._blocks, *map(accumulate, depth_deltas.values()))
        for index, (block, in_boilerplate, in_header, n_hints) in enumerate(
            blocks_with_depths
        ):
            if self._lists.get(list_start, 0) <= index:
                list_start = index if index in self._lists else -1
            blocks.append(
                Block(
                    *block,
                    bool(in_boilerplate or (in_header and not block[3])),
                    n_hints,
                    list_start,
                )
            )
        return blocks, self._containers

    def _element(self, tag: str, attributes: dict[str, str]) -> _Element:
        parent = self._open[-1]
        hidden = parent.hidden or tag in _INVISIBLE_TAGS or "hidden" in attributes
        hidden = hidden or bool(_HIDDEN_STYLE.search(attributes.get("style", "")))
        in_link = parent.in_link or tag == "a"
        element = _Element(
            tag, len(self._blocks), parent.block_depth, parent.slot, hidden, in_link
        )
        if tag in _BLOCK_TAGS:
            element.block_depth = len(self._open)
            element.slot = zlib.crc32(
                f"{tag} {_NUMERIC_SUFFIX.sub('', attributes.get('class', ''))}".encode(),
                parent.slot,
            )
            element.is_article = (
                tag == "article" or attributes.get("itemprop") == "articleBody"
            )
            # By HTML convention, a nested article is a comment on the outer article.
            is_nested = tag == "article" and bool(self._depths[tag])
            tokens = (
                []
                if tag in _NEVER_BOILERPLATE_TAGS
                else _tokenize_attributes(attributes, "class", "id", "role")
            )
            element.marks = _BOILERPLATE_WORDS.intersection(
                tokens + ["comment"] * is_nested
            )
            element.marks |= (
                {tag} if tag in _BOILERPLATE_TAGS or tag == "form" else set()
            )
        return element

    def _end_block(self) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            depths = self._depths
            is_heading = any(map(depths.get, _HEADING_TAGS))
            is_comments_heading = is_heading and bool(_COMMENTS_HEADING.fullmatch(text))
            flags = (
                bool(depths["h1"]),
                is_heading,
                2 * self._linked > len(text),
                is_comments_heading,
            )
            self._blocks.append(
                (
                    text,
                    self._open[-1].slot,
                    *flags,
                    sum(len(depths[tag]) for tag in _WRAPPER_TAGS),
                )
            )
        self._pieces, self._linked = [], 0

    def _close_from(self, depth: int) -> None:
        end = len(self._blocks)
        while len(self._open) > depth:
            element = self._open.pop()
            self._depths[element.tag].pop()
            if element.marks == {"header"} and (
                self._depths["article"] or self._depths["main"]
            ):
                self._marked.append((element.start, end, "header"))
            elif element.marks:
                self._marked.append(
                    (
                        element.start,
                        end,
                        "furniture" if element.tag in _BOILERPLATE_TAGS else "doubt",
                    )
                )
            if end - element.start > 1 or element.is_article or not self._open:
                self._containers.append(
                    Container(element.start, end, element.is_article)
                )
            if element.tag in _WRAPPER_TAGS and end > element.start:
                slot, start, last_end = self._open[-1].row
                if (slot, last_end) == (element.slot, element.start):
                    self._lists[start] = end
                else:
                    start = element.start
                self._open[-1].row = element.slot, start, end


def _tokenize_attributes(attributes: dict[str, str], *names: str) -> list[str]:
    values = [
        _DESCRIPTIVE_CLASS.sub("", attributes[name])
        for name in names
        if name in attributes
    ]
    return [token.lower() for value in values for token in _NAME_WORD.findall(value)]
