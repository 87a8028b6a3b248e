"""Fault-tolerant HTML parser that builds a tree of block elements with text runs as leaves."""

import re
from collections import defaultdict
from dataclasses import dataclass
from html import unescape
from itertools import groupby
from typing import NamedTuple

from scoopflow.llm.page_names import hints_of

# Block-level tags grouped by node kind. All other tags are treated as inline.
BLOCK_TAGS = {
    "paragraph": ("p",),
    "title": ("h1",),
    "heading": ("h2", "h3", "h4", "h5", "h6"),
    "list": ("ul", "ol", "dl", "table", "thead", "tbody", "tfoot", "tr"),
    "item": ("li", "dt", "dd"),
    "cell": ("td", "th"),
    "inset": (
        "blockquote",
        "pre",
        "figure",
        "figcaption",
        "caption",
        "details",
        "summary",
    ),
    "box": ("div", "center", "hgroup"),
    "section": ("section",),
    "article": ("article",),
    "main": ("main",),
    "nav": ("nav", "menu"),
    "header": ("header",),
    "footer": ("footer", "address"),
    "aside": ("aside", "dialog"),
    "form": ("form", "fieldset"),
}
NODE_KINDS = ("page", "text", "insert", *BLOCK_TAGS)

# ARIA roles that override the node kind of a block element.
ARIA_ROLES = {
    "article": "article",
    "main": "main",
    "navigation": "nav",
    "banner": "header",
    "contentinfo": "footer",
    "complementary": "aside",
    "dialog": "aside",
    "alertdialog": "aside",
    "search": "form",
}

_TAG_TO_KIND = {tag: kind for kind, tags in BLOCK_TAGS.items() for tag in tags}
_VOID_TAGS = {
    *(
        "area",
        "base",
        "br",
        "col",
        "embed",
        "hr",
        "img",
        "input",
        "link",
        "meta",
        "param",
    ),
    *("source", "track", "wbr", "html", "head", "body"),
}
_FORM_CONTROL_TAGS = {"input", "button", "select", "label", "legend"}
_NAME_ATTRIBUTES = ("class", "role", "itemprop")
_SKIPPED_TAGS = _FORM_CONTROL_TAGS | {
    "template",
    "svg",
    "canvas",
    "object",
    "audio",
    "video",
}

# Start tag -> (open tags it implicitly closes, scope boundary tags that stop the search for them).
_IMPLIED_END_TAGS = {
    "li": (("li",), ("ul", "ol", "menu")),
    "dt": (("dt", "dd"), ("dl",)),
    "dd": (("dt", "dd"), ("dl",)),
    "td": (("td", "th"), ("table",)),
    "th": (("td", "th"), ("table",)),
    "tr": (("tr",), ("table",)),
}

_MARKUP = re.compile(
    r"""<(?:
        !(?=--) .*? (?:--!?>|\Z)
      | (script|style|title|textarea|noscript|iframe) (?=[\s/>])
            (?:[^>]*+(?<=/)> | .*? (?:</\1[^>]*+>?|\Z))
      | (/?) ([a-z][^\s/>]*+) ((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+) >?
      | [!?/] [^>]*+ >?
    )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Used to drop leading zeros and digits after the eighth from numeric character references. They
# don't affect the decoded character, and int() fails on thousands of digits.
_NUMERIC_CHAR_REF = re.compile("&#0*([0-9]{1,8})[0-9]*")


@dataclass(slots=True)
class Node:
    """A tree node: a block element, a text run, or an insert within a text run.

    ``names`` holds the element's class and similar attributes, falling back to those of an
    enclosing inline element. ``anchor`` is a block's id attribute. An insert is an inline element
    whose names mark it as an ad or another page component. Inserts are excluded from a run's
    ``text``. They follow the run as child nodes, and their text is at the odd indices of its
    ``pieces``.
    """

    parent: int
    depth: int
    kind: str
    names: str = ""
    text: str = ""
    link_chars: int = 0
    n_controls: int = 0
    anchor: str = ""
    pieces: tuple[str, ...] = ()


def parse_page(html: str) -> list[Node]:
    """Parse HTML into nodes in document order, skipping scripts, form controls and hidden text."""
    builder, position = _TreeBuilder(), 0
    html = html.removeprefix("\ufeff")
    for markup in _MARKUP.finditer(html):
        builder.add_text(html[position : markup.start()])
        position, (_, slash, tag, attributes) = markup.end(), markup.groups()
        if slash:
            builder.close(tag.lower())
        elif tag:
            builder.open(tag.lower(), attributes)
    builder.add_text(html[position:])
    builder.end_run()
    return builder.nodes


def _names(tag: str, attributes: dict[str, str]) -> str:
    """Join an element's naming attributes (class, role, etc.) and its tag, if it is a custom one.

    A link's names describe its target, so they are ignored unless they indicate an ad.
    """
    name_attrs = _NAME_ATTRIBUTES if tag in _TAG_TO_KIND else (*_NAME_ATTRIBUTES, "id")
    values = [attributes[name] for name in name_attrs if name in attributes]
    names = " ".join([tag, *values] if "-" in tag else values)
    return names if tag != "a" or "advert" in hints_of(names).groups else ""


def _pieces(run: list[tuple[str, str]]) -> tuple[str, ...]:
    """Split a run into alternating plain text and inserts, or return ``()`` if it lacks either."""
    pieces = []
    for is_insert, parts in groupby(run, lambda part: hints_of(part[1]).is_sure):
        pieces += [""] * (is_insert and not pieces) + [
            "".join(text for text, _ in parts)
        ]
    return tuple(pieces) if all("".join(pieces[n::2]).strip() for n in (0, 1)) else ()


class _OpenElement(NamedTuple):
    tag: str
    block: int
    in_link: bool
    unread: bool
    inline_names: str = ""


class _TreeBuilder:
    """Builds the tree from a stack of open elements, inferring missing end tags as browsers do."""

    def __init__(self):
        self.nodes = [Node(-1, 0, "page")]
        self._stack = [_OpenElement("", 0, False, False)]
        self._heights = defaultdict(lambda: [0])
        self._line_is_empty = True
        self._run = []
        self._run_names = set()
        self._link_chars = 0

    def add_text(self, text: str) -> None:
        if text and not self._stack[-1].unread:
            text = (
                unescape(_NUMERIC_CHAR_REF.sub(r"&#\1", text)) if "&" in text else text
            )
            self._run.append((text, self._stack[-1].inline_names))
            self._link_chars += len(text.strip()) if self._stack[-1].in_link else 0
            if not text.isspace():
                self._run_names.add(self._stack[-1].inline_names)
                self._line_is_empty = False

    def end_run(self) -> None:
        if self._run:
            pieces = _pieces(self._run) if len(self._run_names) > 1 else ()
            if text := " ".join(
                "".join(pieces[::2] or [part for part, _ in self._run]).split()
            ):
                names = self._run_names.pop() if len(self._run_names) == 1 else ""
                link_chars = min(self._link_chars, len(text))
                index = self._add_node(
                    "text", names=names, text=text, link_chars=link_chars
                )
                self.nodes[index].pieces = pieces
                self.nodes += [
                    Node(index, self.nodes[index].depth + 1, "insert")
                    for _ in pieces[1::2]
                ]
            self._run, self._run_names, self._link_chars = [], set(), 0

    def open(self, tag: str, raw_attrs: str) -> None:
        if tag in _FORM_CONTROL_TAGS:
            self.nodes[self._stack[-1].block].n_controls += 1
        if tag in _VOID_TAGS or tag in _SKIPPED_TAGS and raw_attrs.endswith("/"):
            self._separate(tag)
            return
        attrs = {name.lower(): value for name, value in _ATTRIBUTE.findall(raw_attrs)}
        if tag in _TAG_TO_KIND:
            self._close_implied(tag)
        elif tag == "a":
            self.close(tag)
        parent = self._stack[-1]
        names = _names(tag, attrs)
        # Ignore classes inside code blocks: names such as "comment" are for syntax highlighting.
        in_code = names and (self._heights["pre"][-1] or self._heights["code"][-1])
        block = parent.block
        inline_names = "" if in_code else names or parent.inline_names
        if tag in _TAG_TO_KIND:
            kind = ARIA_ROLES.get(
                attrs.get("role", "").strip("\"'").lower(), _TAG_TO_KIND[tag]
            )
            block = self._add_node(kind, names=inline_names, anchor=attrs.get("id", ""))
            inline_names = ""
        hidden = (
            "hidden" in attrs
            or "style" in attrs
            and _HIDDEN_STYLE.search(attrs["style"])
        )
        self._heights[tag].append(len(self._stack))
        skipped = parent.unread or tag in _SKIPPED_TAGS or bool(hidden)
        in_link = parent.in_link or "href" in attrs
        self._stack.append(_OpenElement(tag, block, in_link, skipped, inline_names))

    def close(self, tag: str) -> None:
        index = self._heights[tag][-1]
        if tag in _TAG_TO_KIND:
            self.end_run()
        elif (
            self._stack[index].block != self._stack[-1].block
            and not self._stack[index].unread
        ):
            return
        self._close_from(index)

    def _separate(self, tag: str) -> None:
        """Treat ``<br>`` as whitespace, and end the text run at a blank line or ``<hr>``."""
        if tag == "hr" or tag == "br" and self._line_is_empty:
            self.end_run()
        elif tag == "br":
            self.add_text(" ")
            self._line_is_empty = True

    def _close_implied(self, tag: str) -> None:
        self.end_run()
        self._close_from(self._heights["p"][-1])
        while self.nodes[self._stack[-1].block].kind in ("title", "heading"):
            self._close_from(len(self._stack) - 1)
        if tag in _IMPLIED_END_TAGS:
            sibling_index, scope_index = (
                max(self._heights[name][-1] for name in tags)
                for tags in _IMPLIED_END_TAGS[tag]
            )
            self._close_from(sibling_index if sibling_index > scope_index else 0)

    def _close_from(self, index: int) -> None:
        """Close the element at this stack index and its descendants. Index 0 is a no-op."""
        while 0 < index < len(self._stack):
            self._heights[self._stack.pop().tag].pop()

    def _add_node(self, kind: str, **fields: str | int) -> int:
        parent = self._stack[-1].block
        self.nodes.append(Node(parent, self.nodes[parent].depth + 1, kind, **fields))
        return len(self.nodes) - 1
