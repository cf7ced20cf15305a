"""Tokenize possibly malformed HTML into a balanced stream of block-level tags and text blocks."""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements used for prose, for page layout, and for boilerplate that never contains the main content.
PROSE_TAGS = HEADINGS | set(
    "p ul ol li dl dt dd blockquote pre figure figcaption caption th address summary".split()
)
LAYOUT_TAGS = frozenset(
    "div section article main center details hgroup table thead tbody tfoot tr td".split()
)
BOILERPLATE_TAGS = frozenset(
    "nav menu header footer aside form dialog button select template svg object".split()
)

# Keywords in a class, id or role that mark an element as boilerplate.
BOILERPLATE_KEYWORDS = frozenset("""
    ad ads advert adverts advertisement advertising sponsor sponsored promo banner nav navbar navigation menu
    breadcrumb breadcrumbs pagination pager toolbar topbar header masthead footer contentinfo copyright sidebar
    aside complementary widget related recommended comment comments reply replies cookie cookies consent gdpr notice
    alert popup modal dialog newsletter subscribe signup login search share sharing social
    """.split())

# Elements nested deeper than this are flattened; their text is kept.
MAX_DEPTH = 60

_MARKUP = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)
        |(script|style|title|textarea|noscript|iframe)(?![\w-]).*?(?:</\1\s*>|\Z)
        |(/?)([a-z][\w:-]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)(?:>|\Z)
        |[!?/][^>]*+(?:>|\Z))""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([\w-]++)(?:\s*+=\s*+(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_RELEVANT_ATTRIBUTE = re.compile("class|hidden|style", re.IGNORECASE)
_STATE_CLASS = re.compile(r"(?<!\S)(?:has|with|no|tag|category)[-_]\S*")
_GENERATED_NAME = re.compile(r"\b[a-z]*+[0-9]++[a-z]\w*")
_LONG_CHAR_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_HIDING_STYLE = re.compile(r"display:\s*none|visibility:\s*hidden")
_BLOCK_TAGS = PROSE_TAGS | LAYOUT_TAGS | BOILERPLATE_TAGS
_WRAPPING_INLINE_TAGS = frozenset(["span", "a", "small", "ins"])
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}


class StartTag(NamedTuple):
    """A start tag. ``label`` is the tag plus its first class or id; ``furniture`` marks it as boilerplate or hidden."""

    tag: str
    label: str
    furniture: bool


class TextBlock(NamedTuple):
    """A block of decoded, whitespace-normalized text, of which about ``link_chars`` characters are link text."""

    text: str
    link_chars: int


def tokenize(html: str) -> Iterator[StartTag | TextBlock | None]:
    """Yield the page's tokens, where ``None`` closes the innermost open element.

    Inline markup, comments, scripts and styles produce no tokens. Missing end tags are inserted, and
    unmatched ones only end the current text block.
    """
    open_tags: list[str] = []
    text_parts: list[str] = []
    link_chars, in_link = 0, False
    # Each text segment is followed by the four capture groups of the next markup match.
    # A sentinel <hr> flushes the last block.
    segments = [*_MARKUP.split(html), None, "", "hr", ""]
    for text, slash, name, attributes in zip(
        segments[::5], segments[2::5], segments[3::5], segments[4::5]
    ):
        if text:
            text_parts.append(text)
            link_chars += len(text) if in_link else 0
        tag = (name or "").lower()
        if tag == "a":
            in_link = not slash and "href" in attributes.lower()
        elif tag == "br":
            text_parts.append(" ")
        if (
            tag not in _BLOCK_TAGS
            and tag != "hr"
            and not _is_inline_boilerplate(tag, slash, attributes, open_tags)
        ):
            continue
        if text_parts and (
            block := " ".join("".join(map(_decode_entities, text_parts)).split())
        ):
            yield TextBlock(block, min(link_chars, len(block)))
        text_parts, link_chars = [], 0
        if slash:
            if tag in open_tags:
                in_link = in_link and tag in HEADINGS
                yield None
                while open_tags.pop() != tag:
                    yield None
        elif tag != "hr":
            tags_to_close = (
                ("p", *_IMPLIED_END_TAGS.get(tag, ()))
                if tag in PROSE_TAGS or tag in LAYOUT_TAGS
                else ()
            )
            while open_tags and open_tags[-1] in tags_to_close:
                open_tags.pop()
                yield None
            if len(open_tags) < MAX_DEPTH and not (
                tag == "svg" and attributes.endswith("/")
            ):
                open_tags.append(tag)
                yield _parse_start_tag(tag, attributes)
    yield from [None] * len(open_tags)


def _decode_entities(text: str) -> str:
    """Decode HTML entities, truncating decimal character references to eight significant digits.

    Eight digits already exceed the Unicode range, and Python rejects integer strings with thousands of digits.
    """
    return unescape(_LONG_CHAR_REFERENCE.sub(r"&#\1", text)) if "&" in text else text


def _is_inline_boilerplate(
    tag: str, slash: str, attributes: str, open_tags: list[str]
) -> bool:
    """Return whether an inline tag opens or closes hidden content or boilerplate such as an ad.

    Attributes are ignored inside ``<pre>``, where classes are only used for syntax highlighting.
    """
    if tag not in _WRAPPING_INLINE_TAGS:
        return False
    if slash:
        return open_tags[-1:] == [tag]
    if open_tags[-1:] == [tag]:
        return True
    return (
        bool(_RELEVANT_ATTRIBUTE.search(attributes))
        and "pre" not in open_tags
        and _parse_start_tag(tag, attributes).furniture
    )


def _parse_start_tag(tag: str, attributes: str) -> StartTag:
    if not attributes:
        return StartTag(tag, tag, tag in BOILERPLATE_TAGS)
    values = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    classes = _STATE_CLASS.sub("", values.get("class", ""))
    element_id = "" if tag in HEADINGS else values.get("id", "")
    words = re.findall(
        "[A-Z]?[a-z]+|[A-Z]+",
        _GENERATED_NAME.sub("", f"{classes} {element_id} {values.get('role', '')}"),
    )
    is_boilerplate = (
        tag in BOILERPLATE_TAGS
        or not BOILERPLATE_KEYWORDS.isdisjoint(map(str.lower, words))
        or "hidden" in values
        or values.get("aria-hidden") == "true"
        or bool(_HIDING_STYLE.search(values.get("style", "")))
    )
    qualifiers = re.sub(r"[-_][0-9]{3,}", "", classes).split()[:1] or re.findall(
        r"^[^\d\s]+$", element_id
    )
    return StartTag(
        tag, ".".join([tag, *qualifiers]) + "!" * is_boilerplate, is_boilerplate
    )
