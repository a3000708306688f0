"""A minimal DOM built on ``html.parser``, used as a reference for placemill's page scanner."""

from html.parser import HTMLParser

VOID_TAGS = {"br", "img", "input", "meta"}


class Element:
    def __init__(self, tag, attributes=()):
        self.tag = tag
        self.attributes = {name: value or "" for name, value in attributes}
        self.children = []

    @property
    def text(self) -> str:
        texts = (
            child if isinstance(child, str) else child.text for child in self.children
        )
        return " " if self.tag == "br" else "".join(texts)

    def descendants(self):
        for child in self.children:
            if isinstance(child, Element):
                yield child
                yield from child.descendants()

    def all(self, selector: str = "", where=lambda attributes: True) -> list["Element"]:
        """Return descendants matching a CSS selector such as 'div', '.row' or 'div.row'."""
        tag, _, css_class = selector.partition(".")
        return [
            element
            for element in self.descendants()
            if tag in ("", element.tag)
            and css_class in ["", *element.attributes.get("class", "").split()]
            and where(element.attributes)
        ]

    def inside(self, outer_selector: str, inner_selector: str) -> list["Element"]:
        matched_ids = {
            id(element)
            for parent in self.all(outer_selector)
            for element in parent.all(inner_selector)
        }
        return [element for element in self.descendants() if id(element) in matched_ids]

    def value(
        self, selector: str, attribute: str | None = None, where=lambda attributes: True
    ):
        """Return the text or requested attribute of the first match, or None."""
        for element in self.all(selector, where):
            if attribute is None or attribute in element.attributes:
                return element.attributes[attribute] if attribute else element.text
        return None


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.path = [Element("root")]

    def handle_starttag(self, tag, attrs):
        element = Element(tag, attrs)
        self.path[-1].children.append(element)
        if tag not in VOID_TAGS:
            self.path.append(element)

    def handle_endtag(self, tag):
        if any(element.tag == tag for element in self.path):
            while self.path.pop().tag != tag:
                pass

    def handle_data(self, data):
        if self.path[-1].tag not in ("script", "style"):
            self.path[-1].children.append(data)


def parse(html: str) -> Element:
    builder = _TreeBuilder()
    builder.feed(html)
    builder.close()
    return builder.path[0]
