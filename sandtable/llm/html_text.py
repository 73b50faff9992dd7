"""Extract the visible text and links from an HTML page, tolerating malformed markup."""

import html
import re
from dataclasses import dataclass, field

# Elements that start a new line of text.
_BLOCK_TAGS = frozenset(
    """address article aside blockquote body br caption dd details div dl dt fieldset figcaption
    figure footer form h1 h2 h3 h4 h5 h6 header hr li main nav ol option p pre section summary
    table td th tr ul""".split()
)

# Every alternative matches to the end of the page if unclosed, so the scan takes linear time.
_MARKUP = re.compile(
    r"""<(?:
        !--.*?(?:-->|\Z)
      | (?!(?:style|title)[^>]*/>)
        (?P<raw>script|style|title|template|noscript)(?=[\s/>])[^>]*+>?
        (?P<content>.*?)(?:</(?P=raw)\s*>|\Z)
      | (?P<close>/?)(?P<name>[a-z][^\s/>]*+)
        (?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+)>?
      | [!?/][^>]*+>?
    )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"?|'([^']*+)'?|(\S*+)))?"""
)


@dataclass
class Page:
    """The visible text, metadata and links of a parsed page."""

    text: str = ""
    title: str | None = None
    language: str | None = None
    metas: list[dict[str, str]] = field(default_factory=list)
    links: list[str] = field(default_factory=list)


def parse_page(markup: str) -> Page:
    """Parse a page. The text has one line per block and excludes scripts, styles and comments."""
    page, lines, position = Page(), [[]], 0
    for match in _MARKUP.finditer(markup):
        lines[-1].append(markup[position : match.start()])
        position = match.end()
        tag = (match["name"] or match["raw"] or "").lower()
        if tag in _BLOCK_TAGS:
            lines.append([])
        elif tag == "title" and match["raw"] and page.title is None:
            page.title = _normalize_text(match["content"])
        elif tag in ("a", "meta", "html") and not match["close"]:
            _record_tag_metadata(page, tag, match["attributes"])
    lines[-1].append(markup[position:])
    page.text = "\n".join(
        filter(None, map(_normalize_text, filter(None, map("".join, lines))))
    )
    return page


def _record_tag_metadata(page: Page, tag: str, raw_attrs: str) -> None:
    attrs = {
        key.lower(): _unescape("".join(groups))
        for key, *groups in _ATTRIBUTE.findall(raw_attrs)
    }
    if tag == "meta":
        page.metas.append(attrs)
    elif tag == "html":
        page.language = page.language or attrs.get("lang")
    elif "href" in attrs:
        page.links.append(attrs["href"])


def _unescape(text: str) -> str:
    try:
        return html.unescape(text)
    except ValueError:
        # A numeric character reference with thousands of digits exceeds the int conversion limit.
        return text


def _normalize_text(text: str) -> str:
    return " ".join(_unescape(text).split())
