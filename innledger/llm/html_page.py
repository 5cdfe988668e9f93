"""Parse a web page into text blocks within scored containers, tolerating malformed HTML."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field
from html import unescape
from itertools import chain, filterfalse

# HTML tags grouped by their role in text extraction.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = set(
    "iframe noembed noframes noscript script style textarea title".split()
)
_HEADING_TAGS = {f"h{level}" for level in range(1, 7)}
_PARAGRAPH_TAGS = _HEADING_TAGS | set(
    "address blockquote caption dd dl dt figcaption figure hgroup li ol p pre summary ul".split()
)
_CONTAINER_TAGS = set(
    """article aside center details dialog div fieldset footer form header main menu nav section
    table tbody td tfoot th thead tr""".split()
)
_BOILERPLATE_TAGS = set(
    """aside audio button canvas datalist dialog footer header menu nav object select svg template
    video""".split()
)
_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th", "tr", "tbody", "tfoot"},
    "th": {"td", "th", "tr", "tbody", "tfoot"},
    "tr": {"tr", "tbody", "tfoot"},
    "thead": {"tbody", "tfoot"},
    **dict.fromkeys(["p", *_HEADING_TAGS], _PARAGRAPH_TAGS | _CONTAINER_TAGS),
}

# Keywords in classes, ids and roles that identify boilerplate or article content.
_ADVERT_WORDS = r"ads?|ad(?:box|sense|slot|unit)|advert\w*|promo\w*|sponsor\w*|sr only"
_ADVERT_NAME = re.compile(rf"\b(?:{_ADVERT_WORDS})\b")
_BOILERPLATE_NAME = re.compile(
    rf"\b(?:{_ADVERT_WORDS}|alert|aside|banner|breadcrumbs?|comments?|commentlist|complementary"
    r"|consent|contentinfo|cookies?|copyright|dialog|discussion|disqus|foot|footer|gdpr|header"
    r"|login|masthead|menus?|modal|nav|navbar|navigation|newsletter|notices?|pager|pagination"
    r"|popup|recommended|related|replies|reply|respond|search|share|sharing|side|sidebar|signup"
    r"|social|subscribe|toolbar|topbar|trending|widgets?)\b"
)
_ARTICLE_NAME = re.compile(r"\b(?:article|content|entry|main|post|story)\b")
# Captions that introduce comments, ads and related links.
_BOILERPLATE_CAPTION = re.compile(
    r"[\d\W]*(?:(?:reader |user )?comments?|comentarios|commentaires|kommentare|replies"
    r"|leave a (?:comment|reply)|advertisement|sponsored|related (?:articles|posts))[\d\W]*",
    re.IGNORECASE,
)
_STATE_CLASS = re.compile(r"(?:author|category|has|is|no|status|tag|with|without)[-_]")
_NUMERIC_ID = re.compile(r"(?<=[-_])\d{2,}|\d{3,}")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

_MARKUP = re.compile(
    r"""<(?: !--(?:-?>|.*?(?:--!?>|\Z))
           | (/?) ([a-zA-Z][^\s/>]*) ((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*) (?:>|\Z)
           | [!?/][^>]*(?:>|\Z) )""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_LONG_CHAR_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass(eq=False, slots=True)
class Element:
    tag: str
    parent: Element | None = None
    classes: tuple[str, ...] = ()
    """The element's classes and id as CSS selectors (``.class``, ``#id``)."""
    names: str = ""
    """Lowercased words from the class, id, role and itemprop attributes."""
    is_furniture: bool = False
    may_wrap_page: bool = False
    """Whether it was flagged as boilerplate on weak evidence only: a form tag or a keyword match."""
    is_title: bool = False
    depth: int = 0
    block: Element | None = None
    """The nearest block-level ancestor, or the element itself if it is block-level."""
    children: list[Element] = field(default_factory=list)
    n_links: int = 0
    link_chars: int = 0
    chars: int = 0
    """Non-link character count: initially the element's own, later including its descendants."""
    own_chars: int = 0
    score: float = 0.0

    def step(self) -> str:
        """Return the tag and classes as a path segment, with page-specific numbers normalized."""
        return self.tag + _NUMERIC_ID.sub("0", "".join(self.classes))

    def lineage(self) -> Iterator[Element]:
        """Yield this element and its block-level ancestors, innermost first."""
        element = self
        while element:
            yield element
            element = element.parent and element.parent.block

    def path(self) -> str:
        return " ".join(reversed([element.step() for element in self.lineage()]))


class Page:
    def __init__(self, html: str) -> None:
        parser = _PageParser(html)
        self._elements = parser.elements
        self._blocks = parser.blocks
        self._mark_titles(parser.title)
        self._mark_furniture()
        self._containers = [self._elements[0]] + [
            node
            for node in self._elements
            if node.tag in _CONTAINER_TAGS and not node.is_furniture
        ]
        for element in reversed(self._elements):
            if not element.is_furniture:
                element.score += element.own_chars
                if element.parent:
                    element.parent.score += element.score / (
                        1 + (element.tag in _CONTAINER_TAGS)
                    )

    def best_container(self) -> Element | None:
        """Return the container with the highest content score, expanded to the whole article."""
        best = max(reversed(self._containers), key=_score_container)
        if not best.score:
            return None
        article = next((node for node in best.lineage() if node.tag == "article"), None)
        while (
            not article
            and best.parent
            and _is_article_fragment(best, best.parent.block)
        ):
            best = best.parent.block
        return article or best

    def main_text(self, paths: Sequence[str] = ()) -> str:
        """Extract text from the first of ``paths`` that has any, falling back to the best container.

        If a path matches a named container that is empty, the page has no article. Containers
        with the same path and classes as the selected one are included as part of the article.
        """
        path_matches = [self._at(path) for path in paths]
        with_text = ([node for node in nodes if node.score] for nodes in path_matches)
        named = (
            [node for node in nodes if node.classes or node.tag == "article"]
            for nodes in path_matches
        )
        if matches := next(filter(None, chain(with_text, named)), None):
            best = max(matches, key=_score_container)
        elif best := self.best_container():
            matches = self._at(best.path())
        else:
            return ""
        selected = {
            best,
            *(
                node
                for node in matches
                if node.classes and node.classes == best.classes
            ),
        }
        for element in self._elements:
            if element.parent in selected:
                selected.add(element)
        lines = (
            text
            for block, text in self._blocks
            if block in selected and not block.is_furniture
        )
        return "\n".join(lines)

    def _at(self, path: str) -> list[Element]:
        depth = path.count(" ")
        return [
            node
            for node in self._containers
            if node.depth == depth and node.path() == path
        ]

    def _mark_titles(self, title: str) -> None:
        """Mark headings that match most of the page title as titles, falling back to every h1."""
        headings = (
            (block, text) for block, text in self._blocks if block.tag in _HEADING_TAGS
        )
        matches = [
            block
            for block, text in headings
            if 2 * len(text) > len(title) and text in title
        ]
        for element in matches or (node for node in self._elements if node.tag == "h1"):
            element.is_title = True

    def _mark_furniture(self) -> None:
        root, *descendants = self._elements
        for element in reversed(descendants):
            element.parent.chars += element.chars
            element.parent.link_chars += element.link_chars
            element.parent.n_links += element.n_links

        with_title = _with_ancestors(
            descendants, lambda node: node.is_title or node.tag == "main"
        )
        with_heading = _with_ancestors(
            descendants, lambda node: node.tag in _HEADING_TAGS or node in with_title
        )
        for block, text in self._blocks:
            if (
                len(text) < 40
                and block is not root
                and _BOILERPLATE_CAPTION.fullmatch(text)
            ):
                container = block.parent if block.parent.children[0] is block else block
                container.is_furniture |= (
                    container.tag in ("div", "section") and container not in with_title
                )

        # A form or keyword-flagged element that contains the title and most of the text is a page
        # wrapper, not boilerplate.
        for element in descendants:
            if element.may_wrap_page and 2 * element.chars > root.chars:
                element.is_furniture = element not in (
                    with_heading if element.tag == "form" else with_title
                )
            if element not in with_title and _is_menu(element):
                element.is_furniture = True
            elif element.parent.is_furniture and not _is_headline(element):
                element.is_furniture = True


def _with_ancestors(
    elements: list[Element], predicate: Callable[[Element], bool]
) -> set[Element]:
    selected = set()
    for element in reversed(elements):
        if element in selected or predicate(element):
            selected.update((element, element.parent))
    return selected


def _is_menu(element: Element) -> bool:
    """Return whether the element has several links, little other text and no paragraph of its own."""
    if (
        element.n_links < 3
        or element.tag == "p"
        or element.link_chars < 4 * element.chars
    ):
        return False
    return element.chars < min(10 * element.n_links, 60) and not any(
        child.tag == "p" and child.chars for child in element.children
    )


def _is_headline(element: Element) -> bool:
    """Return whether the element is a heading in an article header rather than the page header."""
    header = element.parent
    if element.tag not in _HEADING_TAGS or "header" not in (
        header.tag,
        *header.names.split(),
    ):
        return False
    container = header.parent
    name_match = re.search("article|entry|post|story", header.names)
    return (
        bool(name_match or container.tag in ("article", "main", "section"))
        and not container.is_furniture
    )


def _has_headline(container: Element) -> bool:
    candidates = (
        node for child in container.children for node in (child, *child.children[:3])
    )
    return any(node.is_title and not node.is_furniture for node in candidates)


def _score_container(container: Element) -> float:
    has_content_hint = container.tag == "main" or _ARTICLE_NAME.search(container.names)
    weight = 2 if container.tag == "article" else 1.25 if has_content_hint else 1
    has_title = any(child.is_title for child in container.children)
    return container.score * weight * (2 if has_title else 1)


def _is_article_fragment(element: Element, enclosing: Element) -> bool:
    """Return whether ``element`` is only part of an article that spans its enclosing container."""
    if enclosing.parent is None:
        return False
    if (
        element.tag in ("tr", "tbody", "thead", "tfoot")
        or enclosing.tag in _PARAGRAPH_TAGS
    ):
        return True
    siblings = [
        node for node in enclosing.children if node is not element and node.score
    ]
    can_repeat = element.classes or element.tag == "section"
    if can_repeat and any(
        (node.tag, node.classes) == (element.tag, element.classes) for node in siblings
    ):
        return True
    sibling_score = sum(node.score for node in siblings if node.tag in _PARAGRAPH_TAGS)
    return not _has_headline(element) and (
        _has_headline(enclosing) or 5 * sibling_score > element.score
    )


class _PageParser:
    """Build the element tree and text blocks, closing tags implicitly as a browser would."""

    def __init__(self, html: str) -> None:
        root = Element("body")
        root.block = root
        self.elements = [root]
        self.blocks = []
        self.title = ""
        self._open, self._pending = [root], []
        self._open_by_tag: dict[str, list[Element]] = defaultdict(list)
        self._muted_by: Element | None = None

        pos = 0
        while markup := _MARKUP.search(html, pos):
            if markup.start() > pos:
                self._text(html[pos : markup.start()])
            pos, (is_end_tag, tag, attributes) = markup.end(), markup.groups("")
            tag = tag.lower()
            if tag in ("br", "hr"):
                self._end_block()
            elif is_end_tag:
                self._end_tag(tag)
            elif attributes.endswith(("'/", '"/', " /")) or attributes == "/":
                continue
            elif tag in _RAW_TEXT_TAGS:
                end_pattern = re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE)
                pos = end_pattern.search(html, pos).start()
                if tag == "title" and not self.title:
                    self.title = " ".join(
                        _decode_char_references(html[markup.end() : pos]).split()
                    )
            elif tag not in _VOID_TAGS and tag not in ("", "html", "head", "body"):
                self._start_tag(tag, attributes)
        self._text(html[pos:])
        self._end_block()

    def _text(self, text: str) -> None:
        if self._muted_by is None:
            self._pending.append(_decode_char_references(text) if "&" in text else text)
            current = self._open[-1]
            n_chars = len(text.strip())
            if any(link.n_links for link in self._open_by_tag["a"][-1:]):
                current.link_chars += n_chars
            else:
                current.chars += n_chars
                current.own_chars += n_chars

    def _start_tag(self, tag: str, attributes: str) -> None:
        is_block = tag in _PARAGRAPH_TAGS or tag in _CONTAINER_TAGS
        if is_block:
            self._end_block()
            while tag in _CLOSED_BY.get(self._open[-1].block.tag, ()):
                self._close(self._open[-1].block)
        parent = self._open[-1]
        element = Element(tag, parent, depth=parent.depth + is_block)
        element.block = element if is_block else parent.block
        element.is_furniture = tag in _BOILERPLATE_TAGS
        if attributes or tag == "form":
            _apply_attributes(element, attributes)
        if element.is_furniture and not is_block and self._muted_by is None:
            self._muted_by = element
        parent.children.append(element)
        self.elements.append(element)
        self._open.append(element)
        self._open_by_tag[tag].append(element)

    def _end_tag(self, tag: str) -> None:
        if not self._open_by_tag[tag]:
            if tag == "p":
                self._end_block()
            return
        element = self._open_by_tag[tag][-1]
        is_formatting = (
            element.block is not element and tag != "a" and not element.is_furniture
        )
        if not is_formatting or element.block is self._open[-1].block:
            self._close(element)

    def _close(self, element: Element) -> None:
        closed = None
        while closed is not element:
            if self._open[-1].block is self._open[-1]:
                self._end_block()
            closed = self._open.pop()
            self._open_by_tag[closed.tag].pop()
            if closed is self._muted_by:
                self._muted_by = None

    def _end_block(self) -> None:
        if self._pending:
            if text := " ".join("".join(self._pending).split()):
                self.blocks.append((self._open[-1].block, text))
            self._pending.clear()


def _decode_char_references(text: str) -> str:
    """Decode HTML character references.

    Long decimal references are truncated to eight digits, enough to detect an out-of-range value.
    """
    return unescape(_LONG_CHAR_REFERENCE.sub(r"&#\1", text))


def _apply_attributes(element: Element, attributes: str) -> None:
    """Parse ``attributes`` to set the element's link count, classes, names and boilerplate flags."""
    attrs = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    element.n_links = int(element.tag == "a" and "href" in attrs)
    classes = sorted(
        set(filterfalse(_STATE_CLASS.match, attrs.get("class", "").split()))
    )
    ids = attrs.get("id", "").split()
    element.classes = (*(f".{name}" for name in classes), *(f"#{name}" for name in ids))
    labels = " ".join(
        [*element.classes, attrs.get("role", ""), attrs.get("itemprop", "")]
    )
    element.names = " ".join(_NAME_WORD.findall(labels)).lower()

    is_hidden = "hidden" in attrs or attrs.get("aria-hidden") == "true"
    if is_hidden or _INVISIBLE.search(attrs.get("style", "")):
        element.is_furniture = True
    elif not element.is_furniture and element.tag not in _HEADING_TAGS:
        name_pattern = _BOILERPLATE_NAME if element.block is element else _ADVERT_NAME
        element.is_furniture = element.tag == "form" or bool(
            name_pattern.search(element.names)
        )
        element.may_wrap_page = element.is_furniture
