"""Parse a web page into text blocks and scored containers, tolerating malformed HTML."""

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape

from xxhash import xxh64_intdigest

# HTML tags grouped by how the parser handles them.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = "iframe noembed noframes noscript script style textarea title".split()
_ROOT_TAGS = frozenset("html head body".split())
_CONTAINER_TAGS = frozenset("article center div main section td".split())
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form header menu nav object select svg template "
    "video".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_LIST_TAGS = frozenset("dl ol table ul".split())
_BLOCK_TAGS = (_CONTAINER_TAGS | _HEADING_TAGS | _LIST_TAGS) | frozenset(
    "address aside blockquote br caption dd details dialog dt fieldset figcaption figure footer "
    "form header hgroup hr li menu nav p pre summary tbody tfoot th thead tr".split()
)
# Maps each start tag to the open elements it implicitly closes (optional end tags in HTML).
_IMPLIED_END_TAGS = {
    "li": {"p", "li"},
    "dd": {"p", "dd", "dt"},
    "dt": {"p", "dd", "dt"},
    "td": {"p", "td", "th"},
    "th": {"p", "td", "th"},
    "tr": {"p", "td", "th", "tr"},
}

# Keywords in a class, id or role that indicate boilerplate or main content.
_BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts alert banner breadcrumb "
    "breadcrumbs comment comments complementary consent contentinfo cookie cookies dialog disqus "
    "foot footer gdpr header masthead menu modal nav navbar navigation newsletter notice pager "
    "pagination popup promo related replies reply respond share sharing side sidebar signup social "
    "sponsor sponsored subscribe toolbar topbar widget".split()
)
_CONTENT_WORDS = frozenset("article body content entry main post story text".split())

_TAG_PATTERN = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/<>]*)((?:=\s*"[^"]*"|=\s*'[^']*'|[^>=]+|=)*)(?:>|\Z)"""
    r"|!--.*?(?:-->|\Z)|[!?][^>]*>?)",
    re.DOTALL,
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}\b[^>]*>?", re.IGNORECASE) for tag in _RAW_TEXT_TAGS
}
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Classes such as "has-sidebar" or "tag-cookies" do not describe the element's own role.
_IGNORED_CLASS_PATTERN = re.compile(r"(?<!\S)(?:category|has|no|tag|with)[-_]\S*")
_NAME_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_OVERLONG_CHARREF_PATTERN = re.compile("&#([0-9]{9,})")


@dataclass(eq=False)
class Element:
    """An HTML element with aggregated text statistics. ``is_furniture`` marks boilerplate.

    ``paths`` holds two hashes of the DOM path (tags and first classes): a positive hash of the
    exact path, and a negative hash of the path with digits, as in ``post-123``, removed.
    """

    tag: str
    parent: "Element | None"
    paths: tuple[int, int] = (0, 0)
    classes: str = ""
    is_furniture: bool = False
    is_content: bool = False
    has_title: bool = False
    chars: int = 0
    link_chars: int = 0
    links: int = 0
    prose: float = 0.0

    @property
    def score(self) -> float:
        """Non-link text length, discounted by depth and boosted by content and title signals."""
        return (
            self.prose
            * (1.5 if self.is_content else 1)
            * (1.5 if self.has_title else 1)
        )


class Page:
    """A parsed page. ``containers`` lists the main-content candidates outside boilerplate."""

    def __init__(self, html: str | None):
        self._elements = [Element("body", None)]
        self._open = list(self._elements)
        self._open_tags = Counter()
        self._blocks: list[list[tuple[Element, str]]] = [[]]
        for text, is_end_tag, tag, attributes in _tokenize_html(html or ""):
            if text:
                self._add_text(text)
            if tag in _BLOCK_TAGS and self._blocks[-1]:
                self._blocks.append([])
            if is_end_tag:
                self._close(tag)
            elif tag and tag not in _VOID_TAGS and tag not in _ROOT_TAGS:
                self._start(tag, attributes)
        self.containers = self._score()

    def text_of(self, container: Element) -> str:
        """Extract non-boilerplate text from a container and siblings with the same tag and classes."""
        key = (container.parent, container.tag, container.classes)
        included = {container}
        for element in self._elements:
            is_match = (
                container.classes
                and (element.parent, element.tag, element.classes) == key
            )
            if not element.is_furniture and (is_match or element.parent in included):
                included.add(element)
        texts = (
            "".join(
                _decode_entities(text) for element, text in block if element in included
            )
            for block in self._blocks
        )
        return "\n".join(filter(None, (" ".join(text.split()) for text in texts)))

    def _add_text(self, text: str) -> None:
        element = self._open[-1]
        length = len(text.strip())
        self._blocks[-1].append((element, text))
        element.chars += length
        if self._open_tags["a"]:
            element.link_chars += length
        else:
            element.prose += length

    def _start(self, tag: str, attributes: str) -> None:
        if tag == "a":
            self._close("a")
        elif tag in _BLOCK_TAGS:
            self._close_implied(_IMPLIED_END_TAGS.get(tag, {"p"}))
        elif attributes.endswith("/"):
            return
        parent = self._open[-1]
        element = Element(tag, parent)
        element.is_furniture = tag in _BOILERPLATE_TAGS
        element.is_content, element.has_title = tag in ("article", "main"), tag == "h1"
        name = _parse_attributes(element, attributes) if attributes else ""
        segment, (exact_hash, normalized_hash) = f"{tag}.{name}".encode(), parent.paths
        element.paths = (
            xxh64_intdigest(segment, exact_hash) >> 1,
            -(
                xxh64_intdigest(
                    segment.translate(None, b"0123456789"), -normalized_hash
                )
                >> 1
            ),
        )
        self._elements.append(element)
        self._open.append(element)
        self._open_tags[tag] += 1

    def _close_implied(self, tags_to_close: set[str]) -> None:
        while any(self._open_tags[tag] for tag in tags_to_close):
            innermost_tag = next(
                e.tag for e in reversed(self._open) if e.tag in _BLOCK_TAGS
            )
            if innermost_tag not in tags_to_close:
                break
            self._close(innermost_tag)

    def _close(self, tag: str) -> None:
        remaining = self._open_tags[tag] - 1
        while self._open_tags[tag] > remaining >= 0:
            self._open_tags[self._open.pop().tag] -= 1

    def _score(self) -> list[Element]:
        """Aggregate statistics bottom-up, detect menus and page wrappers, and return candidates."""
        body, *descendants = self._elements
        page_chars = sum(element.chars for element in self._elements)
        for element in reversed(descendants):
            parent = element.parent
            if _is_page_wrapper(element, page_chars):
                element.is_furniture = False
            if element.is_furniture or _is_menu(element):
                element.is_furniture = True
                continue
            parent.chars += element.chars
            parent.link_chars += element.link_chars
            parent.links += element.links + (element.tag == "a")
            parent.has_title |= element.has_title
            parent.prose += (
                element.prose / 2 if _is_container(element) else element.prose
            )
        included, containers = {body}, [body]
        for element in descendants:
            if element.parent in included and not element.is_furniture:
                included.add(element)
                if _is_container(element):
                    containers.append(element)
        return containers


def _tokenize_html(html: str) -> Iterator[tuple[str, bool, str, str]]:
    """Yield ``(preceding_text, is_end_tag, tag, attributes)`` for each tag."""
    pos = 0
    while match := _TAG_PATTERN.search(html, pos):
        slash, tag, attributes = match.groups("")
        text = html[pos : match.start()]
        tag = tag.lower()
        pos = match.end()
        if tag in _RAW_TEXT_END_PATTERNS and not slash and not attributes.endswith("/"):
            end_match = _RAW_TEXT_END_PATTERNS[tag].search(html, pos)
            tag = ""
            pos = end_match.end() if end_match else len(html)
        yield text, bool(slash), tag, attributes
    yield html[pos:], False, "", ""


def _parse_attributes(element: Element, source: str) -> str:
    """Set the element's classes and flags, and return its first class, falling back to its id."""
    attrs = {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE_PATTERN.findall(source)
    }
    if attrs.keys() <= {"href"}:
        return ""
    element.classes = _IGNORED_CLASS_PATTERN.sub("", attrs.get("class", "")).strip()
    names = f"{element.classes} {attrs.get('id', '')}"
    words = {
        word.lower()
        for word in _NAME_WORD_PATTERN.findall(f"{names} {attrs.get('role', '')}")
    }
    # A heading's id is usually generated from its text, so it does not indicate boilerplate.
    has_boilerplate_word = element.tag not in _HEADING_TAGS and not words.isdisjoint(
        _BOILERPLATE_WORDS
    )
    is_hidden = "hidden" in attrs or bool(
        _HIDDEN_STYLE_PATTERN.search(attrs.get("style", ""))
    )
    element.is_furniture |= (
        has_boilerplate_word or is_hidden or attrs.get("aria-hidden") == "true"
    )
    element.is_content |= not words.isdisjoint(_CONTENT_WORDS)
    return next(iter(names.split()), "")


def _is_container(element: Element) -> bool:
    """Check for a candidate container, excluding an article's own sections and classless divs."""
    is_generic = (
        element.tag == "section" or element.tag == "div" and not element.classes
    )
    is_article_part = element.parent.tag == "article" and (
        is_generic or element.is_content
    )
    is_subsection = (
        element.tag == "section" and not element.classes and not element.has_title
    )
    return element.tag in _CONTAINER_TAGS and not (
        is_article_part or is_subsection and element.parent.is_content
    )


def _is_menu(element: Element) -> bool:
    is_mostly_links = element.links >= 2 and element.link_chars > 0.7 * element.chars
    return is_mostly_links and (
        element.tag in _LIST_TAGS or element.tag in _CONTAINER_TAGS
    )


def _is_page_wrapper(element: Element, page_chars: int) -> bool:
    """Detect page-wide wrappers, such as a form or sidebar-named div, that resemble boilerplate."""
    is_wrapper = element.tag == "form" or element.tag in _CONTAINER_TAGS
    return is_wrapper and element.has_title and 2 * element.chars > page_chars


def _decode_entities(text: str) -> str:
    if "&" not in text:
        return text
    # Truncate to stay within Python's int parsing limit; eight digits already exceed any code point.
    return unescape(
        _OVERLONG_CHARREF_PATTERN.sub(lambda m: f"&#0{m[1].lstrip('0')[:8]}", text)
    )
