"""Lenient HTML parser that extracts lines of text and tolerates unclosed and unmatched tags."""

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

# HTML tags grouped by how they affect text extraction.
_OPAQUE_TAGS_PATTERN = "script|style|title|textarea|noscript|template|iframe|svg"
_VOID_TAGS = set(
    "area base br col embed hr img input link meta source track wbr".split()
)
_HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = _HEADING_TAGS | set(
    "article aside body center dd div dt footer form header li main nav p td th".split()
)
_LINE_BREAK_TAGS = set(
    "address blockquote br caption dl figcaption figure hr ol pre section summary table tr ul".split()
)
_IMPLICITLY_CLOSED_TAGS = set("a dd dt li td th tr".split())
_BOILERPLATE_TAGS = set(
    "aside audio button dialog footer header menu nav select video".split()
)

# Keywords in an element's class, id or role that indicate boilerplate.
_BOILERPLATE_KEYWORDS = set(
    """ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent
    contentinfo cookie cookies copyright dialog foot footer header masthead menu modal nav navbar navigation newsletter
    notice pagination popup promo related replies reply search share sidebar social sponsor sponsored subscribe
    topbar widget""".split()
)

_MARKUP_PATTERN = re.compile(
    rf"""<!--.*?(?:-->|\Z)
       | <({_OPAQUE_TAGS_PATTERN})(?=[\s>])(?![^<>]*/>).*?(?:</\1\s*>|\Z)
       | <(/?)([a-z][^\s/>]*+)((?:=\s*"[^"]*"|=\s*'[^']*'|[^>=]+|=)*+)>?
       | <[!?/][^>]*>?""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_STATE_CLASS_PATTERN = re.compile(r"\b(?:has|no|with|tag|category)[-_]\S+")

_OUTSIDE, _IN_MAIN, _IN_ARTICLE = range(3)


class Line(NamedTuple):
    """A text block. ``weight`` counts its non-link characters, and each preceding tag counts as a blank line."""

    text: str
    weight: int
    blanks_above: int
    is_link: bool
    is_headline: bool


@dataclass
class _Boilerplate:
    """State of a boilerplate element. One flagged only by a keyword or ``form`` tag may actually wrap the article."""

    certain: bool
    characters_before: int
    landmarks_before: int
    wrapped_characters: int = 0


class _Element(NamedTuple):
    name: str
    region: int
    furniture: _Boilerplate | None
    shown_before: int
    blanks_before: int


def extract_visible_lines(html: str) -> list[Line]:
    """Return the non-boilerplate lines, restricted to those inside ``article`` or ``main`` if there are any."""
    parser = _PageParser()
    fields = _MARKUP_PATTERN.split(html.removeprefix("\N{BYTE ORDER MARK}"))
    parser.add_text(fields[0])
    for closing_slash, tag, attributes, text in zip(
        fields[2::5], fields[3::5], fields[4::5], fields[5::5]
    ):
        if tag and closing_slash:
            parser.close(tag.lower())
        elif tag:
            parser.start(tag.lower(), attributes)
        parser.add_text(text)
    return parser.finish()


class _PageParser:
    def __init__(self) -> None:
        self._lines: list[tuple[Line, _Element]] = []
        self._stack = [_Element("", _OUTSIDE, None, 0, 0)]
        self._open: Counter[str] = Counter()
        self._parts: list[str] = []
        self._linked = self._blanks = self._shown = self._article_start = (
            self._characters
        ) = self._landmarks = 0
        self._under_heading = False

    def add_text(self, raw_text: str) -> None:
        if raw_text:
            self._parts.append(text := unescape(raw_text))
            self._linked += len("".join(text.split())) if self._open["a"] else 0

    def start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self.close("p")
        if tag in _IMPLICITLY_CLOSED_TAGS and self._stack[-1].name == tag:
            self.close(tag)
        parent = self._stack[-1]
        keywords, is_hidden = (
            _parse_attributes(attributes)
            if attributes and tag not in ("html", "body", "main")
            else (set(), False)
        )
        if parent.region == _IN_ARTICLE or tag in _HEADING_TAGS:
            keywords.discard("header")
        is_certain = is_hidden or (
            tag in _BOILERPLATE_TAGS and (tag, parent.region) != ("header", _IN_ARTICLE)
        )
        is_boilerplate = (
            is_certain
            or tag == "form"
            or not keywords.isdisjoint(_BOILERPLATE_KEYWORDS)
        )
        if tag in _LINE_BREAK_TAGS or is_boilerplate:
            self._end_line()
        if tag in _VOID_TAGS or (
            tag not in _BLOCK_TAGS and attributes.endswith(('"/', "'/", " /"))
        ):
            return

        boilerplate = parent.furniture
        if is_boilerplate and not (boilerplate and boilerplate.certain):
            boilerplate = _Boilerplate(is_certain, self._characters, self._landmarks)
        region = (
            _IN_ARTICLE if tag == "article" else _IN_MAIN if tag == "main" else _OUTSIDE
        )
        if region == _IN_ARTICLE > parent.region:
            self._article_start = self._shown
        self._stack.append(
            _Element(
                tag, max(region, parent.region), boilerplate, self._shown, self._blanks
            )
        )
        self._open[tag] += 1
        self._landmarks += tag in ("h1", "main")
        self._blanks += tag in _BLOCK_TAGS

    def close(self, tag: str) -> None:
        """Close the innermost open ``tag`` element, if any, along with its unclosed descendants."""
        if tag in _BLOCK_TAGS or tag in _LINE_BREAK_TAGS:
            self._end_line()
        remaining = max(self._open[tag] - 1, 0)
        while self._open[tag] > remaining:
            element, parent = self._stack[-1], self._stack[-2]
            if element.furniture is not parent.furniture:
                self._end_line()
                if (
                    not element.furniture.certain
                    and self._landmarks > element.furniture.landmarks_before
                ):
                    element.furniture.wrapped_characters = (
                        self._characters - element.furniture.characters_before
                    )
                self._shown, self._under_heading = element.shown_before, False
            self._open[self._stack.pop().name] -= 1
            # Elements without visible text add no blank lines, so an ad or image does not split an article.
            has_visible_text = self._shown > element.shown_before
            self._blanks = (
                self._blanks + (element.name in _BLOCK_TAGS)
                if has_visible_text
                else element.blanks_before
            )

    def finish(self) -> list[Line]:
        self._end_line()
        while len(self._stack) > 1:
            self.close(self._stack[-1].name)
        visible_lines = [
            (line, element.region)
            for line, element in self._lines
            if not element.furniture
            or 2 * element.furniture.wrapped_characters > self._characters
        ]
        innermost_region = max(
            (region for line, region in visible_lines if not line.is_link),
            default=_OUTSIDE,
        )
        return [line for line, region in visible_lines if region == innermost_region]

    def _end_line(self) -> None:
        words = "".join(self._parts).split()
        link_chars = self._linked
        self._parts, self._linked = [], 0
        if not words:
            return
        text, element = " ".join(words), self._stack[-1]
        visible_chars = len(text) - len(words) + 1
        is_headline = self._open["h1"] > 0 and (
            not link_chars or element.region != _OUTSIDE
        )
        is_link = link_chars >= 0.8 * visible_chars and not is_headline
        # Omit blank lines after a heading and between consecutive blocks of an <article> element.
        is_continuation = self._under_heading or (
            element.region == _IN_ARTICLE and self._shown > self._article_start
        )
        line = Line(
            text,
            max(visible_chars - link_chars, 1),
            0 if is_continuation else self._blanks,
            is_link,
            is_headline,
        )
        self._lines.append((line, element))
        self._under_heading = any(map(self._open.get, _HEADING_TAGS))
        self._characters += visible_chars
        self._shown, self._blanks = self._shown + 1, 0


def _parse_attributes(attributes: str) -> tuple[set[str], bool]:
    """Return the keywords in an element's class, id and role, and whether the element is hidden."""
    values = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    names = _STATE_CLASS_PATTERN.sub(
        "", " ".join(values.get(name, "") for name in ("class", "id", "role"))
    )
    has_display_none = (
        "display:none" in values.get("style", "").replace(" ", "").lower()
    )
    is_hidden = (
        "hidden" in values or values.get("aria-hidden") == "true" or has_display_none
    )
    return {
        word.lower() for word in re.findall(r"[A-Z]?[a-z0-9]+|[A-Z]+", names)
    }, is_hidden
