"""Wrapper-based article extraction.

Each page is aligned with its host's wrapper, which holds per-node statistics from all of the host's pages. Recurring
text is treated as boilerplate and link-dense nodes as navigation. Among the rest, the main container is the element
whose text slots hold the most text on average, so that a short article still outranks long comments. Repeated records
after it are treated as comments or teasers. Semantic markup is also taken into account. Parts of the page with no
match in the wrapper are scored on this page's content alone.
"""

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

from branchwork.llm.markup import (
    ARTICLE,
    FURNITURE,
    HEADER,
    HEADING_TAGS,
    MAIN,
    PROSE_TAGS,
    SUSPECT,
)
from branchwork.llm.wrappers import TEXT, Node, align, collect_nodes

# Score multipliers for marked main content, for replies or teasers, and for content that follows a headline.
_MARKED, _MINOR, _UNDER_HEADLINE = 20, 1 / 4, 4


@dataclass(eq=False, slots=True)
class _Place:
    """A page node, its matching wrapper node (``known``), and its enclosing container (``box``), article and record."""

    node: Node
    known: Node
    parent: "_Place | None" = None
    box: "_Place | None" = None
    article: "_Place | None" = None
    in_main: bool = False
    in_header: bool = False
    record: "_Place | None" = None

    def lies_in(self, region: set["_Place"]) -> bool:
        return self in region or (
            self.parent is not None and self.parent.lies_in(region)
        )


@dataclass
class Template:
    """Article extractor that applies a host's wrapper to its pages."""

    wrapper: Node

    def article_blocks(self, page: Node) -> list[int]:
        """Return the indices of the text blocks that make up the page's article, in document order."""
        slots, headlines = self._slots(page)
        if not slots:
            return []
        body = _find_main_container(slots, headlines)
        if body.article:
            return _select_content_blocks(
                [slot for slot in slots if slot.article is body.article], body
            )
        if not body.in_main and self._lacks_article(slots, body.known):
            return []
        return _select_content_blocks(
            _prepend_headline_and_lead(
                _select_body_slots(body, slots), slots, headlines, body
            ),
            body,
        )

    def _slots(self, page: Node) -> tuple[list[_Place], list[_Place]]:
        """Return the page's candidate content slots and the headlines among them."""
        root = _Place(page, self.wrapper)
        root.box = root
        slots = [slot for slot in _iter_text_slots(root) if _may_be_content(slot)]
        return slots, [slot for slot in slots if slot.parent.node.label.tag == "h1"]

    def _lacks_article(self, slots: list[_Place], best_node: Node) -> bool:
        """Check whether the article container of nearly all pages is empty and another common one scored highest."""
        num_pages = self.wrapper.count
        usual_body = self._usual_body
        if usual_body is None or any(slot.box.known is usual_body for slot in slots):
            return False
        return 2 * best_node.count > num_pages and 5 * usual_body.count >= 4 * num_pages

    @cached_property
    def _usual_body(self) -> Node | None:
        slots, headlines = self._slots(self.wrapper)
        return _find_main_container(slots, headlines).known if slots else None


def _select_content_blocks(slots: list[_Place], body: _Place) -> list[int]:
    """Return the slots' block indices, dropping records after the body and boilerplate headings with no content."""
    body_end = max(
        (max(slot.node.blocks) for slot in slots if slot.box.known is body.known),
        default=0,
    )
    slot_by_block = {block: slot for slot in slots for block in slot.node.blocks}
    content_blocks = []
    for block in sorted(slot_by_block, reverse=True):
        record = slot_by_block[block].record
        is_trailing_record = block > body_end and record and not body.lies_in({record})
        if not is_trailing_record and (
            not _is_boilerplate(slot_by_block[block])
            or content_blocks[-1:] == [block + 1]
        ):
            content_blocks.append(block)
    return content_blocks[::-1]


def _iter_text_slots(parent: _Place) -> Iterator[_Place]:
    """Yield the text slots under an element, skipping subtrees marked as boilerplate."""
    matches = align(parent.known.factors, parent.node.factors)
    for index, factor in enumerate(parent.node.factors):
        wrapper_factor = (
            parent.known.factors[matches[index]] if index in matches else factor
        )
        for label, node in factor.nodes.items():
            if label.mark == FURNITURE or (
                label.mark == SUSPECT and not _contains_article(node)
            ):
                continue
            in_main = parent.in_main or label.mark in (MAIN, ARTICLE)
            in_header = parent.in_header or label.mark == HEADER
            child = _Place(
                node,
                wrapper_factor.nodes.get(label, node),
                parent,
                parent.box,
                parent.article,
                in_main,
                in_header,
            )
            child.record = parent.record or (
                child if wrapper_factor.repeated and _is_record(child) else None
            )
            if label == TEXT:
                yield child
                continue
            if label.mark == ARTICLE:
                child.box = child.article = child
            elif not (
                label.tag in PROSE_TAGS
                or in_header
                or _is_paragraph(child, wrapper_factor.repeated)
            ):
                child.box = child
            yield from _iter_text_slots(child)


def _contains_article(root: Node) -> bool:
    return any(
        node.label.mark in (ARTICLE, MAIN) or node.label.tag == "h1"
        for node in collect_nodes(root)
    )


def _is_record(element: _Place) -> bool:
    """Check whether an element is structured like a comment: a div with several children, none of them h1 to h3."""
    tags = (
        [child.label.tag for child in element.known.children()]
        if element.node.label.tag == "div"
        else []
    )
    return len(tags) > 1 and {"h1", "h2", "h3"}.isdisjoint(tags)


def _is_boilerplate(slot: _Place) -> bool:
    """Check for template text. Article cells and list items may have low cardinality, so only constant ones count."""
    tag, name, _ = slot.parent.node.label
    return slot.known.is_stock and (
        slot.known.is_constant or bool(name) or tag in ("div", "p")
    )


def _is_paragraph(element: _Place, is_repeated: bool) -> bool:
    """Check whether an element acts as a paragraph or table cell: text-only, and repeated or anonymous and nested."""
    if any(child.label != TEXT for child in element.known.children()):
        return False
    return is_repeated or (
        not element.node.label.name
        and not element.node.label.mark
        and element.parent.parent is not None
    )


def _may_be_content(slot: _Place) -> bool:
    tag, name, _ = slot.parent.node.label
    if tag in HEADING_TAGS:
        return tag != "h1" or slot.article is not None or not _is_boilerplate(slot)
    if slot.in_header or _is_boilerplate(slot):
        return False
    return not slot.known.is_links or (tag == "p" and not name)


def _find_main_container(slots: list[_Place], headlines: list[_Place]) -> _Place:
    scores = Counter()
    for slot in slots:
        scores[slot.box] += (
            slot.known.characters - slot.known.linked
        ) / slot.box.known.count
    after_headline = (
        slot
        for prev, slot in zip(slots, slots[1:])
        if prev in headlines and not prev.in_header
    )
    headline_containers = {
        slot.box for slot in (*after_headline, *(h for h in headlines if h.in_main))
    }
    for container in scores:
        weight = (
            _MINOR
            if container.article and _is_secondary_article(container.article)
            else _MARKED if container.in_main else 1
        )
        scores[container] *= weight * (
            _UNDER_HEADLINE if container in headline_containers else 1
        )
    return max(scores, key=scores.get)


def _is_secondary_article(article: _Place) -> bool:
    """Check whether an article element is a reply nested in another article or an item in a teaser list."""
    return (
        article.parent.article is not None
        or 2 * article.known.count > 3 * article.parent.known.count
    )


def _select_body_slots(body: _Place, slots: list[_Place]) -> list[_Place]:
    """Return the slots in the body, in containers matching the same wrapper node, and in same-named siblings."""
    if body.parent is None:
        return [slot for slot in slots if slot.box is body and not slot.in_header]
    label = body.node.label
    region = {
        container
        for container in {slot.box for slot in slots}
        if container.known is body.known
        or (
            container.parent is body.parent
            and label.name
            and container.node.label == label
        )
    }
    return [slot for slot in slots if slot.lies_in(region)]


def _prepend_headline_and_lead(
    body_slots: list[_Place], slots: list[_Place], headlines: list[_Place], body: _Place
) -> list[_Place]:
    """Prepend the preceding headline if the body has none, plus the lead text if the body's parent contains both.

    A lower-level heading is accepted if it is inside that parent and immediately precedes the body.
    """
    if not body_slots or any(headline in body_slots for headline in headlines):
        return body_slots
    preceding = slots[: slots.index(body_slots[0])]
    preceding_in_parent = [
        slot
        for slot in preceding
        if body.parent and body.parent.parent and slot.lies_in({body.parent})
    ]
    if headline_indices := [
        index for index, slot in enumerate(preceding_in_parent) if slot in headlines
    ]:
        return preceding_in_parent[headline_indices[-1] :] + body_slots
    subheadings = [
        slot
        for slot in preceding_in_parent[-1:]
        if slot.parent.node.label.tag in HEADING_TAGS
    ]
    outer_headlines = [
        slot
        for slot in preceding
        if slot in headlines and (slot.in_main or not slot.in_header)
    ]
    return (subheadings or outer_headlines[-1:]) + body_slots
