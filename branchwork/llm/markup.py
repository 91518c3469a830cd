"""Tokenize HTML into a balanced stream of block-element start tokens, end tokens and text blocks.

Inline markup is only used to identify link text. Omitted optional end tags are inferred, and unmatched ones are ignored.
"""

import html
import re
from collections import Counter
from collections.abc import Callable
from typing import NamedTuple

# Marks classify an element. FURNITURE is boilerplate; SUSPECT is boilerplate unless it contains the article.
ARTICLE = "article"
MAIN = "main"
HEADER = "header"
FURNITURE = "furniture"
SUSPECT = "suspect"
UNMARKED = ""

# Nesting depth is capped, as in browsers. The text of deeper elements is always preserved.
MAX_DEPTH = 64

# HTML tags, grouped by how they are handled.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADING_TAGS | frozenset(
    "p pre blockquote address ul ol li dl dt dd figure figcaption hgroup table caption thead tbody tfoot tr".split()
)
CONTAINER_TAGS = frozenset("div section center td th details summary fieldset".split())
_TAG_MARKS = {
    "article": ARTICLE,
    "main": MAIN,
    "header": HEADER,
    "form": SUSPECT,
    **dict.fromkeys(
        "nav menu aside footer dialog noscript template".split(), FURNITURE
    ),
}
_BLOCK_TAGS = PROSE_TAGS | CONTAINER_TAGS | frozenset(_TAG_MARKS)
_BREAK_TAGS = frozenset("br hr body html".split())
_WIDGET_TAGS = frozenset("button select svg canvas object iframe audio video".split())
_IMPLIED_END_TAGS = {
    "li": ("li",),
    **dict.fromkeys(("dt", "dd"), ("dt", "dd")),
    **dict.fromkeys(("td", "th"), ("td", "th")),
    "tr": ("td", "th", "tr"),
    **dict.fromkeys(("thead", "tbody", "tfoot"), ("td", "th", "tr", "thead", "tbody")),
    **dict.fromkeys(HEADING_TAGS, HEADING_TAGS),
}

# Keywords matched against class names, ids and ARIA roles, in order of precedence.
_ADVERT_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo".split()
)
_MARK_KEYWORDS = {
    FURNITURE: frozenset(
        "comment comments replies related complementary contentinfo navigation dialog".split()
    ),
    HEADER: frozenset("header masthead banner".split()),
    SUSPECT: _ADVERT_WORDS
    | frozenset(
        """nav navbar menu breadcrumb breadcrumbs pagination pager toolbar sidebar aside widget footer copyright notice
        alert cookie cookies consent popup modal newsletter subscribe signup login share sharing social""".split()
    ),
}

# No alternative can fail once it starts matching, so splitting takes linear time on any input.
_MARKUP_PATTERN = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)
          |(script|style|title|textarea|noframes)(?=[\s/>])[^>]*>?(.*?)(?:</\1[^>]*>?|\Z)
          |(/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"?|=\s*'[^']*'?|=)*)>?
          |[!?/][^>]*>?)""",
    re.VERBOSE | re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"?|'([^']*)'?|(\S*)))?"""
)
_OVERLONG_CHARREF_PATTERN = re.compile(r"(?<=&#)0*(\d{1,8})\d*")


class Label(NamedTuple):
    """An element's start token: its tag, its name (first class or else id, without serial numbers) and its mark."""

    tag: str
    name: str = ""
    mark: str = UNMARKED


class Block(NamedTuple):
    """A text block with entities decoded and whitespace collapsed, and its number of link text characters."""

    text: str
    linked: int


# None represents an element's end token.
Token = Label | Block | None


def tokenize(
    source: str, label_fn: Callable[[str, str], Label]
) -> tuple[list[Token], str]:
    """Return a page's tokens and its raw title. ``label_fn`` is :func:`label_of` or a cached version of it."""
    tokens = []
    title = ""
    open_tags = []
    open_counts = Counter()
    text_parts = []
    link_chars = 0
    in_link = False
    skipped_tag = None
    peak_depth = 0
    parts = iter([*_MARKUP_PATTERN.split(source), None, None, "/", "html", ""])
    for text, raw_tag, raw_text, is_end, tag, attributes in zip(*[parts] * 6):
        if text and not skipped_tag:
            text_parts.append(text := _decode_entities(text) if "&" in text else text)
            link_chars += len(text.strip()) if in_link else 0
        if not tag:
            title = title or (
                raw_text if raw_tag and raw_tag.lower() == "title" else ""
            )
            continue
        tag = tag.lower()
        if tag not in _BLOCK_TAGS and tag not in _BREAK_TAGS:
            if tag == "a":
                in_link = not is_end
            elif is_end:
                skipped_tag = None if skipped_tag == tag else skipped_tag
            elif (
                not skipped_tag
                and (tag in _WIDGET_TAGS or tag == "span")
                and _should_skip_element(tag, attributes)
            ):
                skipped_tag = tag
            continue

        if text_parts and (block := " ".join("".join(text_parts).split())):
            tokens.append(Block(block, min(link_chars, len(block))))
        text_parts, link_chars, skipped_tag = [], 0, None
        if is_end:
            remaining, in_link = open_counts[tag] - 1, False
            while 0 <= remaining < open_counts[tag]:
                open_counts[open_tags.pop()] -= 1
                tokens.append(None)
        elif tag in _BLOCK_TAGS:
            while open_tags and (
                open_tags[-1] == "p" or open_tags[-1] in _IMPLIED_END_TAGS.get(tag, ())
            ):
                open_counts[open_tags.pop()] -= 1
                tokens.append(None)
            open_tags.append(tag)
            open_counts[tag] += 1
            peak_depth = max(peak_depth, len(open_tags))
            tokens.append(label_fn(tag, attributes))
    tokens += [None] * len(open_tags)
    return _limit_depth(tokens) if peak_depth > MAX_DEPTH else tokens, title


def label_of(tag: str, attributes: str) -> Label:
    attrs = _parse_attributes(attributes)
    words, mark = _extract_name_words(attrs), _TAG_MARKS.get(tag, UNMARKED)
    if _is_hidden(attrs) or words & _MARK_KEYWORDS[FURNITURE]:
        mark = FURNITURE
    elif attrs.get("role") in (ARTICLE, MAIN):
        mark = attrs["role"]
    elif attrs.get("itemprop") == "articleBody":
        mark = MAIN
    elif not mark:
        mark = next(
            (mark for mark, keywords in _MARK_KEYWORDS.items() if words & keywords),
            UNMARKED,
        )
    names = attrs.get("class", "").split() or [
        attrs.get("id", "") if tag not in PROSE_TAGS else ""
    ]
    return Label(tag, re.sub(r"(?<![a-zA-Z\d])\d+|\d{3,}", "", names[0]), mark)


def _limit_depth(tokens: list[Token]) -> list[Token]:
    """Flatten elements nested beyond ``MAX_DEPTH``, keeping all text but only the outermost element with each mark."""
    result, keep_stack, deep_marks = [], [], []
    for token in tokens:
        if type(token) is Label:
            is_too_deep = len(keep_stack) >= MAX_DEPTH
            keep_stack.append(not is_too_deep or token.mark not in deep_marks)
            deep_marks += [token.mark] * (is_too_deep and keep_stack[-1])
            result += [token] * keep_stack[-1]
        elif token is not None:
            result.append(token)
        elif keep_stack.pop():
            result.append(None)
            del deep_marks[-1:]
    return result


def _decode_entities(text: str) -> str:
    return html.unescape(
        _OVERLONG_CHARREF_PATTERN.sub(r"\1", text) if "&#" in text else text
    )


def _parse_attributes(source: str) -> dict[str, str]:
    return {
        name.lower(): "".join(values)
        for name, *values in reversed(_ATTRIBUTE_PATTERN.findall(source))
    }


def _extract_name_words(attrs: dict[str, str]) -> set[str]:
    """Return the words in an element's class, id and role, excluding state modifiers such as ``has-comments``."""
    names = " ".join(attrs.get(name, "") for name in ("class", "id", "role")).split()
    word_lists = (
        re.findall(r"[a-z\d]+", re.sub(r"(?<=[a-z])(?=[A-Z])", "-", name).lower())
        for name in names
    )
    return {
        word
        for words in word_lists
        if {"has", "with", "no"}.isdisjoint(words)
        for word in words
    }


def _is_hidden(attrs: dict[str, str]) -> bool:
    style = attrs.get("style", "").replace(" ", "")
    return (
        "hidden" in attrs
        or attrs.get("aria-hidden") == "true"
        or "display:none" in style
    )


def _should_skip_element(tag: str, attributes: str) -> bool:
    if attributes.endswith("/"):
        return False
    return (
        tag in _WIDGET_TAGS
        or _is_hidden(attrs := _parse_attributes(attributes))
        or bool(_extract_name_words(attrs) & _ADVERT_WORDS)
    )
