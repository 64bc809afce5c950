"""Convert an HTML page to one line of text per block, and classify each line from its markup."""

import re
from collections import Counter
from dataclasses import dataclass
from typing import NamedTuple

from tillhouse.llm.markup import Tag, decode, tokenize_html

# Line classifications derived from markup: boilerplate, undetermined, or article prose.
FURNITURE, UNMARKED, PROSE = range(3)

# Block-level elements, which end a line. The first set holds prose and the second defines page layout.
PROSE_TAGS = frozenset(
    "address blockquote caption dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 hr li ol p pre summary "
    "table td th tr ul".split()
)
LAYOUT_TAGS = frozenset(
    "article aside body center details dialog div fieldset footer form header main menu nav section".split()
)
# Elements with no end tag, and elements implicitly closed by the next start tag of the same name.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
SELF_ENDING_TAGS = frozenset("dd dt li td th tr".split())
# Tags, and keywords in a class, id or role, that indicate boilerplate.
BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer menu nav object select svg template video".split()
)
BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies footer masthead menu modal nav navbar navigation newsletter notice pager "
    "pagination popup promo related replies reply share sidebar social sponsor sponsored subscribe widget".split()
)
# Classes such as "has-sidebar" or "tag-cookies", which describe the page or article rather than the element.
_DESCRIPTIVE_CLASS = re.compile(
    r"(?<!\S)(?:(?:category|has|no|tag|with)[-_]\S*|(?:article|entry|post)[-_]+header)"
)
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_BLOCK_TAGS = PROSE_TAGS | LAYOUT_TAGS
# Outside article prose, a line whose link density exceeds this threshold is treated as a menu.
_MENU_LINK_DENSITY = 0.7


class Line(NamedTuple):
    text: str
    kind: int


class _ParseCounts(NamedTuple):
    """Running counts of parsed characters, top-level headings and definite article markers."""

    characters: int = 0
    titles: int = 0
    signs: int = 0


@dataclass(eq=False)
class _Element:
    """An element and its inherited state. ``suspect`` is the nearest boilerplate candidate: itself or an ancestor."""

    name: str = ""
    is_furniture: bool = False
    in_article: bool = False
    in_link: bool = False
    block: str = ""
    container: int = 0
    suspect: "_Element | None" = None
    opened: _ParseCounts = _ParseCounts()
    closed: _ParseCounts = _ParseCounts()


class _Block(NamedTuple):
    text: str
    element: _Element
    is_furniture: bool
    is_links: bool


def text_lines(page: str | None) -> list[Line]:
    """Return a page's non-empty text blocks in order, with entities decoded and whitespace normalized.

    If the markup identifies an article, everything outside it is boilerplate. Article prose consists of the
    title and the blocks of whichever container in the article has the most text.
    """
    parser = _BlockParser()
    for token in tokenize_html(page):
        parser.read(token)
    blocks = [block for block in map(parser.judge, parser.finish()) if block.text]

    container_lengths = Counter()
    for block in blocks:
        if block.element.in_article and not block.is_furniture:
            container_lengths[block.element.container] += len(block.text)
    main_container = max(container_lengths, key=container_lengths.get, default=None)

    def classify(block: _Block) -> int:
        element = block.element
        if block.is_furniture or (container_lengths and not element.in_article):
            return FURNITURE
        if element.in_article and (
            element.container == main_container or element.block == "h1"
        ):
            return PROSE
        return FURNITURE if block.is_links and element.block != "h1" else UNMARKED

    return [Line(block.text, classify(block)) for block in blocks]


class _BlockParser:
    """Tracks the stack of open elements and collects the text fragments of each block."""

    def __init__(self) -> None:
        self._open = [_Element()]
        self._open_names = Counter()
        self._blocks: list[list[tuple[str, _Element]]] = [[]]
        self._progress = _ParseCounts()
        self._containers = 0

    def read(self, token: Tag | str) -> None:
        if isinstance(token, str):
            self._blocks[-1].append((decode(token), self._open[-1]))
            n_chars, n_titles, n_markers = self._progress
            self._progress = _ParseCounts(
                n_chars + len(token.strip()), n_titles, n_markers
            )
            return
        if token.name == "br":
            self.read(" ")
        elif token.name in _BLOCK_TAGS and self._blocks[-1]:
            self._blocks.append([])
        if token.is_end:
            self._close(token.name)
        elif token.name not in VOID_TAGS and not (
            token.name == "svg" and token.source.endswith("/")
        ):
            self._enter(token)

    def finish(self) -> list[list[tuple[str, _Element]]]:
        for element in self._open:
            element.closed = self._progress
        return [fragments for fragments in self._blocks if fragments]

    def judge(self, fragments: list[tuple[str, _Element]]) -> _Block:
        """Build a block without its boilerplate fragments, or return it whole and flagged if it has no other text."""
        content = [
            (text, element)
            for text, element in fragments
            if not self._is_furniture(element)
        ]
        has_content = any(text.strip() for text, _ in content)
        fragments = content if has_content else fragments
        link_chars = sum(len(text) for text, element in fragments if element.in_link)
        text_chars = link_chars and sum(
            len(text) for text, _ in fragments if any(map(str.isalnum, text))
        )
        text = " ".join("".join(text for text, _ in fragments).split())
        return _Block(
            text,
            fragments[0][1],
            not has_content,
            link_chars > _MENU_LINK_DENSITY * text_chars,
        )

    def _is_furniture(self, element: _Element) -> bool:
        """Check whether an element is boilerplate. Forms and other candidates are exempt if they wrap the article."""
        if element.is_furniture or not element.suspect:
            return element.is_furniture
        opened = element.suspect.opened
        closed = element.suspect.closed
        has_most_text = (
            2 * (closed.characters - opened.characters) > self._progress.characters
        )
        return not (
            closed.signs > opened.signs
            or (closed.titles > opened.titles and has_most_text)
        )

    def _enter(self, tag: Tag) -> None:
        name = tag.name
        if name in _BLOCK_TAGS and self._open[-1].block == "p":
            self._close("p")
        if name in SELF_ENDING_TAGS and self._open[-1].block == name:
            self._close(name)
        parent = self._open[-1]
        attributes = (
            tag.attributes() if tag.source and name not in ("html", "body") else {}
        )
        keywords = _name_parts(attributes)
        is_main = name == "main" or attributes.get("role") == "main"
        is_hidden = "hidden" in attributes or bool(
            "style" in attributes and _HIDDEN_STYLE.search(attributes["style"])
        )
        is_page_header = (
            name == "header" or "header" in keywords
        ) and not parent.in_article
        self._containers += name in LAYOUT_TAGS
        element = _Element(
            name=name,
            is_furniture=parent.is_furniture or name in BOILERPLATE_TAGS or is_hidden,
            in_article=parent.in_article or name == "article" or is_main,
            in_link=parent.in_link or "href" in attributes,
            block=name if name in _BLOCK_TAGS else parent.block,
            container=self._containers if name in LAYOUT_TAGS else parent.container,
            suspect=parent.suspect,
            opened=self._progress,
        )
        if (
            name == "form"
            or is_page_header
            or (keywords & BOILERPLATE_KEYWORDS and not self._open_names["pre"])
        ):
            element.suspect = element
        if (is_main or name == "h1") and not element.is_furniture:
            n_chars, n_titles, n_markers = self._progress
            self._progress = _ParseCounts(
                n_chars, n_titles + 1, n_markers + element.in_article
            )
        self._open.append(element)
        self._open_names[name] += 1

    def _close(self, name: str) -> None:
        """Close the innermost open element with this name, along with any unclosed descendants."""
        while self._open_names.get(name):
            element = self._open.pop()
            element.closed = self._progress
            self._open_names[element.name] -= 1
            if element.name == name:
                return


def _name_parts(attributes: dict[str, str]) -> set[str]:
    names = " ".join(
        attributes[name] for name in ("class", "id", "role") if name in attributes
    )
    return (
        {part.lower() for part in _NAME_PART.findall(_DESCRIPTIVE_CLASS.sub("", names))}
        if names
        else set()
    )
