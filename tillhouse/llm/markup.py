"""Tokenize real-world HTML, tolerating truncation, unbalanced tags, and markup inside scripts and comments."""

import html
import re
from collections.abc import Iterator
from typing import NamedTuple

_MARKUP = re.compile(
    r"<!--(?:-?>|.*?(?:--!?>|\Z))"
    r"|<(script|style|title|textarea|noscript|iframe)(?=[\s>])(?![^>]*/>).*?(?:</\1(?=[\s/>])[^>]*+>?|\Z)"
    r"""|<(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?"""
    r"|<[!?/][^>]*+>?",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_OVERLONG_NUMBER = re.compile(r"&#(\d{9,})")
_CLOSED_REFERENCE = re.compile(r"&#?\w+;")


class Tag(NamedTuple):
    """A start or end tag with a lowercase name."""

    name: str
    is_end: bool
    source: str

    def attributes(self) -> dict[str, str]:
        """Return attributes by lowercase name. Only semicolon-terminated references are decoded, as in URLs."""
        return {
            name.lower(): _CLOSED_REFERENCE.sub(
                lambda match: decode(match[0]), "".join(values)
            )
            for name, *values in reversed(_ATTRIBUTE.findall(self.source))
        }


def tokenize_html(page: str | None) -> Iterator[Tag | str]:
    """Yield a page's tags and the undecoded text between them, skipping comments, scripts, styles and the title."""
    page, position = page or "", 0
    for match in _MARKUP.finditer(page):
        if match.start() > position:
            yield page[position : match.start()]
        position = match.end()
        if match[3]:
            yield Tag(match[3].lower(), bool(match[2]), match[4])
    if position < len(page):
        yield page[position:]


def decode(text: str) -> str:
    """Decode character references, including numeric ones that exceed Python's integer conversion digit limit."""
    if "&" not in text:
        return text
    return html.unescape(
        _OVERLONG_NUMBER.sub(lambda match: "&#0" + match[1].lstrip("0")[:8], text)
    )
