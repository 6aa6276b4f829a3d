"""Extract elements from a possibly malformed HTML page.

This is the only extraction step that Spark's built-in functions can't handle: ``xpath`` needs well-formed
XML, and a regular expression can't tell where an element ends. The module imports only the standard
library, because it is pickled by value and shipped to executors.
"""

import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping
from functools import cached_property, lru_cache
from html import unescape
from itertools import accumulate
from typing import NamedTuple

_WHITESPACE = " \t\n\f\r"
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# Matches the attributes after a tag name. A ">" inside a quoted value doesn't end the tag.
_TAG_ATTRIBUTES = r"""[^>=]*+(?:=\s*+(?:"[^"]*+"?|'[^']*+'?|[^\s>]*+)[^>=]*+)*+"""
# These match markup that contributes no text or elements, starting after the "<", even if it is truncated.
_COMMENT = r"!--[^-]*+(?:-(?!->)[^-]*+)*+(?:-->)?"
_DECLARATION = r"(?:[!?]|/(?![a-zA-Z]))[^>]*+>?"
_SCRIPT, _STYLE = (
    rf"{tag}(?=[\s/>]){_TAG_ATTRIBUTES}[^<]*+(?:<(?!/{tag}[\s/>])[^<]*+)*+[^>]*+>?"
    for tag in ("(?i:script)", "(?i:style)")
)
_IGNORED_MARKUP = f"{_COMMENT}|{_DECLARATION}|{_SCRIPT}|{_STYLE}"

_FLAGS = re.DOTALL | re.ASCII
_MARKUP = re.compile(rf"<(?:{_IGNORED_MARKUP}|/?[a-zA-Z]{_TAG_ATTRIBUTES}>?)", _FLAGS)
_TAG = re.compile(
    rf"<(?:{_IGNORED_MARKUP}|(/?)([a-zA-Z][^\s/>=]*+)({_TAG_ATTRIBUTES})>?)", _FLAGS
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", _FLAGS
)


def _build_well_formed_pattern(depth: int) -> str:
    """Build a regex that matches text and simple, properly nested tags up to ``depth`` levels deep."""
    if not depth:
        return "[^<]*+"
    attributes = r"""(?: [\w-]++="[^"]*+")*+"""
    element = rf"(?P<t{depth}>[a-z][a-z1-6]*+){attributes}>{_build_well_formed_pattern(depth - 1)}</(?P=t{depth})"
    return (
        rf"[^<]*+(?:<(?!/|script|style)(?:(?:img|br){attributes}|{element})>[^<]*+)*+"
    )


# Fast path: most elements have well-formed content, so their end can be found without parsing the whole page.
_WELL_FORMED_CONTENT = re.compile(
    rf"{_build_well_formed_pattern(6)}(?=</(?P<closed>\w++)>)", _FLAGS
)


class Selector(NamedTuple):
    """Matches elements by tag name and, optionally, CSS class.

    A single-word class matches any of an element's classes. A multi-word class must equal the
    element's full class list, in order.
    """

    tag: str
    css_class: str = ""

    def accepts(self, classes: list[str]) -> bool:
        return (
            not self.css_class
            or self.css_class in classes
            or self.css_class.split() == classes
        )


class Selection(NamedTuple):
    """The fields to extract from each matching element: text, attributes and nested selections.

    The result is a list of records in document order or, with ``first``, one record or None.
    ``attributes`` and ``inside`` are keyed by output field name.
    """

    selector: Selector
    first: bool = False
    text: bool = False
    attributes: Mapping[str, str] = {}
    inside: Mapping[str, "Selection"] = {}


def make_page_parser(selections: Mapping[str, Selection]) -> Callable[[str], list]:
    """Build a parser that returns one result per selection from a single scan of a page."""
    selectors_by_tag = defaultdict(list)
    for selector in set(_iter_selectors(selections)):
        selectors_by_tag[selector.tag.lower()].append(selector)
    # Skip all other markup inside the regex engine, where it is cheapest.
    tag_pattern = rf"(?i:{'|'.join(map(re.escape, selectors_by_tag))})(?=[\s/>])"
    skip_pattern = rf"[^<]*+(?:<(?:/[a-z]++>|(?!{tag_pattern})(?:{_IGNORED_MARKUP}|/?[a-zA-Z]{_TAG_ATTRIBUTES}|))[^<]*+)*+"
    start_tag_regex = re.compile(
        rf"{skip_pattern}(?:<({tag_pattern})({_TAG_ATTRIBUTES})>|.*)", _FLAGS
    )

    # A shop's pages come from a few templates, so most tags are cache hits.
    @lru_cache(maxsize=1024)
    def parse_tag(name: str, raw_attributes: str) -> tuple:
        attributes = {
            key.lower(): _decode_entities(double or single or unquoted)
            for key, double, single, unquoted in _ATTRIBUTE.findall(raw_attributes)
        }
        name, classes = name.lower(), attributes.get("class", "").split()
        selectors = [
            selector for selector in selectors_by_tag[name] if selector.accepts(classes)
        ]
        return selectors, None if _is_empty(name, raw_attributes) else name, attributes

    def parse_page(html: str) -> list:
        page = _PageIndex(html)
        for match in start_tag_regex.finditer(html):
            if match[1]:
                selectors, name, attributes = parse_tag(*match.groups())
                for selector in selectors:
                    page.elements[selector].append((match.end(), name, attributes))
        return [page.read(selection, 0, len(html)) for selection in selections.values()]

    return parse_page


class _PageIndex:
    """A page's elements indexed by selector, as (content start offset, tag name or None if empty, attributes)."""

    def __init__(self, html: str):
        self.html = html
        self.elements = defaultdict(list)

    def read(self, selection: Selection, range_start: int, range_end: int):
        """Evaluate a selection on the elements that start within the given offset range."""
        elements = self.elements[selection.selector]
        low = bisect_left(elements, (range_start + 1,))
        high = bisect_left(elements, (range_end + 1,))
        records = []
        for start, name, attributes in elements[
            low : min(high, low + 1) if selection.first else high
        ]:
            well_formed_end = (
                self._tidy_end(start, name)
                if name and (selection.text or selection.inside)
                else start
            )
            end = well_formed_end or self._ends.get(start, len(self.html))
            record = []
            if selection.text:
                record.append(
                    "".join(_text_nodes(self.html[start:end]))
                    if well_formed_end
                    else self._text_of(start, end)
                )
            for attribute in selection.attributes.values():
                record.append(attributes.get(attribute.lower()))
            for nested_selection in selection.inside.values():
                record.append(self.read(nested_selection, start, end))
            records.append(tuple(record))
        if selection.first:
            return records[0] if records else None
        return records

    def _tidy_end(self, start: int, name: str) -> int | None:
        match = _WELL_FORMED_CONTENT.match(self.html, start)
        return match.end() if match and match["closed"] == name else None

    def _text_of(self, start: int, end: int) -> str:
        """Slice the cached page text. It is shared because each malformed element can extend to the end of the page."""
        node_starts, offsets, text = self._whole_text
        return text[
            offsets[bisect_left(node_starts, start)] : offsets[
                bisect_left(node_starts, end)
            ]
        ]

    @cached_property
    def _whole_text(self) -> tuple[list[int], list[int], str]:
        """The text nodes' start offsets in the HTML, their offsets in the page text, and the page text itself."""
        nodes = _text_nodes(self.html)
        node_starts = [0, *(markup.end() for markup in _MARKUP.finditer(self.html))]
        return node_starts, [0, *accumulate(map(len, nodes))], "".join(nodes)

    @cached_property
    def _ends(self) -> dict[int, int]:
        """The content end offset of each closed element, keyed by its content start offset.

        An end tag closes the nearest open element with the same name and all its descendants, and is
        ignored if there is none. Start tags never implicitly close an element.
        """
        end_offsets = {}
        stack = []
        open_counts = defaultdict(int)
        for match in _TAG.finditer(self.html):
            is_end_tag, name, raw_attributes = match.groups("")
            name = name.lower()
            if is_end_tag:
                closed_tag = None if open_counts[name] else name
                while closed_tag != name:
                    closed_tag, start = stack.pop()
                    open_counts[closed_tag] -= 1
                    end_offsets[start] = match.start()
            elif name and not _is_empty(name, raw_attributes):
                stack.append((name, match.end()))
                open_counts[name] += 1
        return end_offsets


def _iter_selectors(selections: Mapping[str, Selection]) -> Iterator[Selector]:
    for selection in selections.values():
        yield selection.selector
        yield from _iter_selectors(selection.inside)


def _is_empty(name: str, raw_attributes: str) -> bool:
    return (
        name in _VOID_TAGS
        or raw_attributes == "/"
        or raw_attributes.endswith((" /", '"/', "'/"))
    )


def _text_nodes(content: str) -> list[str]:
    """Split content into text nodes. Whitespace-only nodes collapse to a newline if they contain one, else a space."""
    nodes = map(_decode_entities, _MARKUP.split(content))
    return [
        node if not node or node.strip(_WHITESPACE) else "\n" if "\n" in node else " "
        for node in nodes
    ]


def _decode_entities(text: str) -> str:
    # int() rejects thousands of digits, so truncate to eight significant digits, already beyond any valid code point.
    return (
        unescape(re.sub(r"&#0*([0-9]{1,8})[0-9]*", r"&#\1", text))
        if "&" in text
        else text
    )
