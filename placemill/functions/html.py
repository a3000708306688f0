"""Extract fields from HTML pages into a struct column using CSS-style selectors.

Spark cannot match nested tags, so an Arrow UDF scans each page once and returns the raw strings.
All cleaning and validation is left to Spark.

A selector has one or more steps such as ``div.row#top[role=tab][title*="About"]``, each matching a
descendant of the previous step, and may end in ``@attribute``. Without an attribute, the value is
the element's untrimmed text content, with ``<br>`` as a space. Comments, scripts and styles are
ignored.
"""

import operator
import re
import sys
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Callable, Callable, Iterator
from functools import lru_cache, partial
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

# Serialize this module with the UDF so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_MARKUP = re.compile(
    r"""(<(?: !--.*?(?:-->|\Z)
          | (?i:script)(?![\w-]).*?(?:</(?i:script)\s*>|\Z)
          | (?i:style)(?![\w-]).*?(?:</(?i:style)\s*>|\Z)
          | /?[A-Za-z](?:[^>=]++|=\s*"[^"]*"|=\s*'[^']*'|=)*+>?
          | [!?][^>]*>? ))""",
    re.DOTALL | re.VERBOSE,
)
_TAG_NAME = re.compile(r"<(/?)([A-Za-z][^\s/>]*)")
_ATTRIBUTE = re.compile(r"""([^\s/>=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]*)))?""")
# In an attribute, '&copy' in a query string such as '?a=1&copy=2' is not an HTML entity.
_NON_ENTITY_AMPERSAND = re.compile(r"&(?=[A-Za-z]\w*=)")
_VOID_TAGS = set(
    "area base br col embed hr img input link meta source track wbr".split()
)

_SELECTOR_STEP = re.compile(r"(?:\[[^\]]*\]|[^\s\[@])+|@[\w-]+")
_SELECTOR_CONDITION = re.compile(
    r"""([.#]?[\w-]+)|\[([\w-]+)(?:(\*?=)["']?(.*?)["']?)?\]"""
)
_COMPARISONS = {"=": operator.eq, "*=": operator.contains, "": operator.contains}


class Field(NamedTuple):
    pick: str
    steps: list[str]
    attribute: str | None
    containing: str | None
    parts: dict[str, "Field"]

    def including(self, **parts: "Field") -> "Field":
        return self._replace(parts=self.parts | parts)


def first(selector: str, /, containing: str | None = None, **parts: Field) -> Field:
    """Select the first match, or null. With ``parts``, extract those nested fields as a struct."""
    return _build_field("first", selector, containing, parts)


def every(selector: str, /, **parts: Field) -> Field:
    """Select all matches in document order."""
    return _build_field("every", selector, None, parts)


def present(selector: str) -> Field:
    """Define a boolean field that is true if any element matches."""
    return _build_field("present", selector, None, {})


def preceding(selector: str) -> Field:
    """Select a one-step selector's nearest match before the parent field's element, or null."""
    return _build_field("preceding", selector, None, {})


def html_fields(html: Column | str, layout: dict[str, Field]) -> Column:
    """Extract the fields in ``layout`` as a struct. Return null if the page is null."""
    result_type = _struct_type(layout)
    conditions = {
        step: _parse_conditions(step) for step in _iter_selector_steps(layout)
    }

    @arrow_udf(from_arrow_type(result_type))
    def read_html_fields(pages: pa.Array) -> pa.Array:
        parse_tag = lru_cache(maxsize=4096)(partial(_parse_tag, conditions))
        texts = (page.as_py() for page in pages)
        rows = [
            None if text is None else _ParsedPage(text, parse_tag).read(layout)
            for text in texts
        ]
        return pa.array(rows, result_type)

    return read_html_fields(html)


def make_page_parser(layout: dict[str, Field]) -> Callable[[str], dict]:
    """Build a function that extracts the layout's fields from a page, for use inside a task."""
    parse_tag = partial(
        _parse_tag,
        {step: _parse_conditions(step) for step in _iter_selector_steps(layout)},
    )
    return lambda text: dict.fromkeys(layout) | _ParsedPage(text, parse_tag).read(
        layout
    )


def _build_field(
    pick: str, selector: str, containing: str | None, parts: dict[str, Field]
) -> Field:
    steps = _SELECTOR_STEP.findall(selector)
    attribute = steps.pop()[1:] if steps and steps[-1].startswith("@") else None
    if attribute:
        steps[-1:] = ["".join(steps[-1:]) + f"[{attribute}]"]
    if not steps or any(_SELECTOR_CONDITION.sub("", step) for step in steps):
        raise ValueError(f"Unsupported selector: {selector!r}")
    return Field(pick, steps, attribute, containing, parts)


def _iter_selector_steps(layout: dict[str, Field]) -> Iterator[str]:
    for field in layout.values():
        yield from field.steps
        yield from _iter_selector_steps(field.parts)


def _parse_conditions(step: str) -> tuple[set[str], list[tuple]]:
    """Parse a step into required names, such as 'div' and '.row', and attribute predicates."""
    parts = _SELECTOR_CONDITION.findall(step)
    predicates = [
        (key, _COMPARISONS[op], expected) for _, key, op, expected in parts if key
    ]
    return {name for name, *_ in parts if name}, predicates


def _struct_type(layout: dict[str, Field]) -> pa.DataType:
    types = {}
    for name, field in layout.items():
        item_type = _struct_type(field.parts) if field.parts else pa.string()
        types[name] = {"every": pa.list_(item_type), "present": pa.bool_()}.get(
            field.pick, item_type
        )
    return pa.struct(types)


def _parse_tag(conditions: dict[str, tuple], tag: str) -> tuple:
    """Return the tag's name, change in nesting depth, attributes and matching selector steps."""
    name_match = _TAG_NAME.match(tag)
    name = name_match and name_match[2].lower()
    if name in (None, "script", "style") or not tag.endswith(">"):
        return None, 0, None, ()
    if name_match[1]:
        return name, -1, None, ()
    attributes = {}
    for key, double_quoted, single_quoted, unquoted in _ATTRIBUTE.findall(
        tag, name_match.end()
    ):
        value = double_quoted or single_quoted or unquoted
        if "&" in value:
            value = unescape(_NON_ENTITY_AMPERSAND.sub("&amp;", value))
        attributes.setdefault(key.lower(), value)
    names = {name, "#" + attributes.get("id", "")}
    names.update("." + css_class for css_class in attributes.get("class", "").split())
    steps = [
        step
        for step, (required_names, predicates) in conditions.items()
        if required_names <= names
        and all(
            key in attributes and compare(attributes[key], expected)
            for key, compare, expected in predicates
        )
    ]
    return (
        name,
        int(name not in _VOID_TAGS and not tag.endswith("/>")),
        attributes,
        steps,
    )


class _ParsedPage:
    """A page's text nodes and an index of matching elements by selector step.

    Each element is stored as ``[start, end, attributes]``; its content is ``texts[start:end]``.
    """

    def __init__(self, html: str, parse_tag: Callable[[str], tuple]):
        tokens = _MARKUP.split(html)
        self.texts = texts = [
            unescape(text) if "&" in text else text for text in tokens[::2]
        ]
        self.elements = defaultdict(list)
        self.starts = defaultdict(list)
        open_names, open_elements = [], []
        for index, (name, depth_delta, attributes, steps) in enumerate(
            map(parse_tag, tokens[1::2]), 1
        ):
            if depth_delta < 0:
                # A closing tag also closes any unclosed descendants.
                while name in open_names:
                    open_elements.pop()[1] = index
                    if open_names.pop() == name:
                        break
                continue
            element = [index, len(texts) if depth_delta else index, attributes]
            for step in steps:
                self.elements[step].append(element)
                self.starts[step].append(index)
            if depth_delta:
                open_names.append(name)
                open_elements.append(element)
            elif name == "br":
                texts[index] = " " + texts[index]

    def read(self, layout: dict[str, Field], scope: list | None = None) -> dict:
        start, end, _ = scope or (0, len(self.texts), None)
        values = {}
        for name, field in layout.items():
            pick, (step, *descendant_steps), _, containing, _ = field
            if pick == "preceding":
                matches = self._between(step, 0, start)[-1:]
            else:
                matches = self._between(step, start, end)
            for step in descendant_steps:
                descendants = (
                    node
                    for ancestor in matches
                    for node in self._between(step, *ancestor[:2])
                )
                matches = list({node[0]: node for node in descendants}.values())
            if containing:
                matches = [
                    match
                    for match in matches
                    if containing in self._value(field, match)
                ]

            if pick == "every":
                values[name] = [self._value(field, element) for element in matches]
            elif pick == "present":
                values[name] = bool(matches)
            elif matches:
                values[name] = self._value(field, matches[0])
        return values

    def _between(self, step: str, start: int, end: int) -> list:
        starts = self.starts[step]
        return self.elements[step][
            bisect_right(starts, start) : bisect_left(starts, end)
        ]

    def _value(self, field: Field, element: list) -> str | dict:
        if field.parts:
            return self.read(field.parts, element)
        start, end, attributes = element
        return (
            attributes[field.attribute]
            if field.attribute
            else "".join(self.texts[start:end])
        )
