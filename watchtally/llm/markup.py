"""Parse possibly malformed HTML into text blocks and containers, and score the containers."""

import html
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from typing import NamedTuple

# HTML tags grouped by role.
RAW_TEXT_TAGS = {
    "script",
    "style",
    "title",
    "textarea",
    "noscript",
    "template",
    "iframe",
}
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
TEXT_BLOCK_TAGS = set(
    "address blockquote caption dd dt figcaption h1 h2 h3 h4 h5 h6 li p pre".split()
)
CONTAINER_TAGS = {"article", "body", "center", "div", "main", "section", "td"}
BOILERPLATE_TAGS = set(
    "aside button dialog footer form header menu nav select svg".split()
)
BLOCK_TAGS = (
    TEXT_BLOCK_TAGS | CONTAINER_TAGS | (BOILERPLATE_TAGS - {"button", "select", "svg"})
)
BLOCK_TAGS |= set(
    "br details dl fieldset figure hgroup hr ol summary table th tr ul".split()
)

# Class, id and role keywords that indicate non-article text, other boilerplate, or an article.
NON_ARTICLE_WORDS = set(
    "comment comments disqus recommended related replies reply teaser".split()
)
BOILERPLATE_WORDS = NON_ARTICLE_WORDS | set(
    "ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs "
    "complementary consent contentinfo cookie cookies dialog footer header masthead menu modal nav "
    "navbar navigation newsletter notice pagination popup promo share sharing sidebar social "
    "sponsor sponsored subscribe toolbar widget".split()
)
ARTICLE_WORDS = {"article", "body", "content", "entry", "main", "post", "story", "text"}
# Classes such as "has-sidebar" describe an element's state rather than its role.
STATE_WORDS = {"category", "has", "is", "no", "tag", "with"}

# Nothing inside this boilerplate can be the main content, even if it is marked up as an article.
_NON_WRAPPER_WORDS = NON_ARTICLE_WORDS | {"aside", "footer", "hidden"}
# Fraction of a child's content score propagated to its parent. The parent needs substantially
# more text than any single child to outscore it, unless the children are sections of one article.
_CHILD_SHARE = 0.65
_PART_SHARE = 0.99

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z) | <[!?][^>]*+>?
    | <(/?)([a-zA-Z][^\s/>]*+) ((?:[^>=]++ | =\s*+"[^"]*+" | =\s*+'[^']*+' | =)*+) >?""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S++)))?"""
)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_SERIAL_NUMBER = re.compile(r"(?<=[-_])\d+|\d{2,}")
# These references are far outside the Unicode range and may exceed Python's int digit limit.
_OVERLONG_CHAR_REF = re.compile(r"&#[0-9]{100,};?")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}\b[^>]*+>?|\Z", re.IGNORECASE) for tag in RAW_TEXT_TAGS
}


class ElementFeatures(NamedTuple):
    """The path segment, boilerplate markers and score multiplier derived from a start tag."""

    step: str
    furniture: frozenset[str]
    bonus: float


@dataclass(slots=True)
class Container:
    """A candidate article element covering ``blocks[first:end]``, with content score ``mass``."""

    step: str
    parent: int
    furniture_depth: int
    bonus: float
    first: int
    end: int = 0
    mass: float = 0.0


class _OpenElement(NamedTuple):
    """An open element and the parser state for the text directly inside it."""

    tag: str
    container: int
    furniture_depth: int = 0
    is_foreign: bool = False
    in_article: bool = False
    in_link: bool = False
    in_prose: bool = False


class Page:
    """The text blocks and containers of one page, parsed in a single pass without recursion."""

    def __init__(self, source: str):
        self.blocks: list[tuple[str, int]] = []
        self.containers = [Container("", -1, 0, 1.0, 0)]
        self._open = [_OpenElement("", 0)]
        self._open_tags: Counter[str] = Counter()
        self._pending: list[str] = []
        self._pending_linked = 0
        for text, closing, tag, attributes in _tokenize_html(source):
            if text:
                self._pending.append(
                    html.unescape(_OVERLONG_CHAR_REF.sub("\ufffd", text))
                )
                self._pending_linked += len(text) * self._open[-1].in_link
            if tag in BLOCK_TAGS:
                self._end_block()
            if closing:
                self._close(tag)
            elif (
                tag
                and tag not in VOID_TAGS
                and (tag in BLOCK_TAGS or not attributes.endswith("/"))
            ):
                self._start(tag, attributes)
        self._end_block()
        while self._open:
            self._pop()

    def best(self, path: str | None = None) -> int | None:
        """Return the index of the highest-scoring container, or None if no score is positive.

        If ``path`` is given, only containers with that path are considered.
        """
        indices = range(len(self.containers)) if path is None else self._find(path)
        scores = {
            i: self.containers[i].mass * self.containers[i].bonus for i in indices
        }
        return max((i for i in scores if scores[i] > 0), key=scores.get, default=None)

    def path(self, index: int) -> str:
        """Return the root-to-container path of tags, classes and ids, without serial numbers."""
        segments = []
        while index > 0:
            segments.append(self.containers[index].step)
            index = self.containers[index].parent
        return " ".join(reversed(segments))

    def parts(self, index: int) -> list[int]:
        """Return the indices of non-boilerplate containers with this one's path, in page order.

        Containers are grouped only if they have a class or id, or are ``section`` elements. Any
        other container is returned alone, since its siblings may be unrelated layout columns.
        """
        segment = self.containers[index].step
        if "." not in segment and segment != "section":
            return [index]
        return [i for i in self._find(self.path(index)) if self.containers[i].bonus]

    def text(self, index: int) -> str:
        """Return a container's text blocks, one per line, excluding nested boilerplate."""
        container = self.containers[index]
        blocks = self.blocks[container.first : container.end]
        return "\n".join(
            text for text, depth in blocks if depth == container.furniture_depth
        )

    def _find(self, path: str) -> Iterable[int]:
        segments = path.split()
        depths = {0: 0}
        for index, container in enumerate(self.containers):
            depth = depths.get(container.parent, len(segments))
            if depth < len(segments) and container.step == segments[depth]:
                depths[index] = depth + 1
        return (index for index, depth in depths.items() if depth == len(segments))

    def _start(self, tag: str, attributes: str) -> None:
        if tag in BLOCK_TAGS:
            self._close("p")
        if (
            tag == "a"
            or tag == self._open[-1].tag
            and tag in ("li", "dd", "dt", "td", "th")
        ):
            self._close(tag)
        parent = self._open[-1]
        features = _extract_element_features(tag, attributes)
        # Unlike the page header, an article header contains the title and is not boilerplate.
        is_boilerplate = bool(
            features.furniture - {"header"} if parent.in_article else features.furniture
        )
        if is_boilerplate and tag not in BLOCK_TAGS:
            self._end_block()
        depth = parent.furniture_depth + is_boilerplate
        is_excluded = parent.is_foreign or not features.furniture.isdisjoint(
            _NON_WRAPPER_WORDS
        )
        container_index = parent.container
        if tag in CONTAINER_TAGS:
            # Some pages are wrapped in a form or similar, so explicit articles there stay eligible.
            is_candidate = not depth or (
                features.bonus > 1.2 and not is_boilerplate and not is_excluded
            )
            bonus = features.bonus * is_candidate
            container_index = len(self.containers)
            first_block = len(self.blocks)
            self.containers.append(
                Container(features.step, parent.container, depth, bonus, first_block)
            )
        in_article = parent.in_article or tag == "article"
        in_link = parent.in_link or tag == "a"
        in_prose = parent.in_prose or tag in TEXT_BLOCK_TAGS
        self._open.append(
            _OpenElement(
                tag, container_index, depth, is_excluded, in_article, in_link, in_prose
            )
        )
        self._open_tags[tag] += 1

    def _close(self, tag: str) -> None:
        """Close the innermost ``tag`` element and its open descendants; ignore unmatched tags."""
        if self._open_tags.get(tag):
            while self._pop() != tag:
                pass

    def _pop(self) -> str:
        *ancestors, element = self._open[-2:]
        if (
            element.tag in BLOCK_TAGS
            or ancestors
            and element.furniture_depth > ancestors[0].furniture_depth
        ):
            self._end_block()
        self._open.pop()
        self._open_tags[element.tag] -= 1
        if element.tag in CONTAINER_TAGS or not self._open:
            container = self.containers[element.container]
            container.end = len(self.blocks)
            parent = self.containers[container.parent]
            if self._open and parent.furniture_depth == container.furniture_depth:
                is_article_part = element.tag == "section" or self._open[-1].in_article
                parent.mass += (
                    _PART_SHARE if is_article_part else _CHILD_SHARE
                ) * container.mass
        return element.tag

    def _end_block(self) -> None:
        """Flush buffered text into a block and update its container's content score.

        Text outside a text block element has half the weight, and link text is penalised.
        """
        if not self._pending:
            return
        if text := " ".join("".join(self._pending).split()):
            element = self._open[-1]
            self.blocks.append((text, element.furniture_depth))
            container = self.containers[element.container]
            if element.furniture_depth == container.furniture_depth:
                link_chars = min(self._pending_linked, len(text))
                container.mass += (len(text) - 1.5 * link_chars) * (
                    1 if element.in_prose else 0.5
                )
        self._pending, self._pending_linked = [], 0


def _tokenize_html(source: str) -> Iterator[tuple[str, str, str, str]]:
    """Yield ``(text, closing slash, tag name, attributes)`` for each text run and the next tag."""
    position = 0
    while match := _MARKUP.search(source, position):
        closing, tag, attributes = match.groups("")
        text = source[position : match.start()]
        position = match.end()
        tag = tag.lower()
        if tag in RAW_TEXT_TAGS and not closing:
            if not attributes.endswith("/"):
                position = _RAW_TEXT_END_PATTERNS[tag].search(source, position).end()
            tag = ""
        yield text, closing, tag, attributes
    yield source[position:], "", "", ""


@lru_cache(maxsize=4096)
def _extract_element_features(tag: str, attributes: str) -> ElementFeatures:
    attrs = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    names = " ".join(
        attrs.get(key, "") for key in ("class", "id", "role", "itemprop")
    ).split()
    split_names = (
        [word.lower() for word in _NAME_WORD.findall(name)] for name in names
    )
    words = {
        word
        for parts in split_names
        if STATE_WORDS.isdisjoint(parts[:1])
        for word in parts
    }

    boilerplate = BOILERPLATE_TAGS & {tag}
    if tag not in ("html", "body", "main"):
        boilerplate |= words & (
            NON_ARTICLE_WORDS if tag == "article" else BOILERPLATE_WORDS
        )
    if "hidden" in attrs or _INVISIBLE.search(attrs.get("style", "")):
        boilerplate.add("hidden")

    if tag == "article":
        bonus = 2.0
    elif tag == "main" or attrs.get("role") == "main":
        bonus = 1.3
    else:
        bonus = 1.15 if words & ARTICLE_WORDS and tag != "body" else 1.0
    selectors = f"{attrs.get('class', '')} #{attrs.get('id', '')}".lower().split()
    selectors = sorted(
        {_SERIAL_NUMBER.sub("", selector) for selector in selectors} - {"#"}
    )
    return ElementFeatures(
        tag if tag == "body" else ".".join([tag, *selectors]),
        frozenset(boilerplate),
        bonus,
    )
