"""Wrapper induction: infer union-free regular expressions over page tokens by alignment.

Based on Crescenzi, Mecca and Merialdo, "RoadRunner: Towards Automatic Data Extraction from Large Web Sites" (2001).
Each page starts as a wrapper that matches itself. Aligning two wrappers generalises them at every mismatch: differing
texts become a data field, a segment that repeats its neighbour becomes a repeated group, and any other segment present
in only one wrapper becomes optional. The result matches everything either input did, so partial wrappers for a site
can be merged in any grouping.
"""

import json
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from operator import itemgetter

from branchwork.llm.markup import CONTAINER_TAGS, Block, Label, Token

TEXT, PAGE = Label("#text"), Label("#page")

# Thresholds for treating a text node as boilerplate, such as a notice or rotating adverts: the maximum number of
# distinct texts, and the minimum number of distinct articles per distinct text.
_MOST_STOCK_TEXTS, _ARTICLES_PER_TEXT = 16, 3

# An element with more factors than this has them collapsed into one repeated group, to bound the cost of alignment.
_MAX_FACTORS = 48

# Unnamed layout elements. Two of them are treated as the same page region only if their content is similar.
_LAYOUT_LABELS = frozenset(
    Label(tag) for tag in (*CONTAINER_TAGS, "table", "tbody", "tr")
)
_SIMILARITY_THRESHOLD = 0.5


@dataclass(eq=False, slots=True)
class Node:
    """An element node, whose ``factors`` match its content, or a text node.

    ``count`` is the number of occurrences. A text node also tracks its total ``characters``, how many are ``linked``,
    and, while it has few distinct texts, the digests of those ``texts`` and of some ``articles`` they appeared with.
    In a single-page wrapper, ``blocks`` holds the indices of the text blocks at this node.
    """

    label: Label
    factors: list["Factor"] = field(default_factory=list)
    count: int = 1
    characters: int = 0
    linked: int = 0
    texts: frozenset[int] = frozenset()
    articles: frozenset[int] = frozenset()
    blocks: list[int] = field(default_factory=list)

    @property
    def is_constant(self) -> bool:
        return len(self.texts) == 1

    @property
    def is_stock(self) -> bool:
        return 0 < _ARTICLES_PER_TEXT * len(self.texts) <= len(self.articles)

    @property
    def is_links(self) -> bool:
        return 3 * self.linked > 2 * self.characters

    def children(self) -> Iterator["Node"]:
        return (node for factor in self.factors for node in factor.nodes.values())


@dataclass(eq=False, slots=True)
class Factor:
    """A single node ``a`` or a ``repeated`` group ``(a? b? ...)+``. Either may be ``optional``."""

    nodes: dict[Label, Node]
    repeated: bool = False
    optional: bool = False


def build_page_wrapper(tokens: list[Token], title: str) -> tuple[Node, list[str]]:
    """Return a page's wrapper, with consecutive matching siblings collapsed into repeats, and the page's texts."""
    texts = [token.text for token in tokens if type(token) is Block]
    # Identify an article by its title and longest text, so that duplicates aren't mistaken for a template.
    article_digest = _digest(title + max(texts, key=len, default=""))
    stack, block_index = [Node(PAGE)], 0
    for token in tokens:
        if type(token) is Label:
            stack.append(Node(token))
            continue
        if token is None:
            node = stack.pop()
            node.factors = _limit_factors(node.factors)
        else:
            node = Node(
                TEXT,
                [],
                1,
                len(token.text),
                token.linked,
                _digest(token.text),
                article_digest,
                [block_index],
            )
            block_index += 1
        siblings = stack[-1].factors
        if (
            siblings
            and node.label in siblings[-1].nodes
            and node.label not in _LAYOUT_LABELS
        ):
            generalise(siblings[-1].nodes[node.label], node)
            siblings[-1].repeated = True
        else:
            siblings.append(Factor({node.label: node}))
    stack[0].factors = _limit_factors(stack[0].factors)
    return stack[0], texts


def generalise(target: Node, source: Node) -> None:
    """Extend ``target`` in place to match everything ``source`` does, taking ownership of the source's nodes."""
    target.count += source.count
    if target.label == TEXT:
        target.characters += source.characters
        target.linked += source.linked
        target.blocks += source.blocks
        if (
            target.texts
            and source.texts
            and len(texts := target.texts | source.texts) <= _MOST_STOCK_TEXTS
        ):
            has_enough_articles = (
                len(target.articles) >= _ARTICLES_PER_TEXT * _MOST_STOCK_TEXTS
            )
            target.texts, target.articles = texts, (
                target.articles
                if has_enough_articles
                else target.articles | source.articles
            )
        else:
            target.texts = target.articles = frozenset()
    elif _run_parallel(target.factors, source.factors):
        for target_factor, source_factor in zip(target.factors, source.factors):
            _merge_factor(target_factor, source_factor)
    else:
        target.factors = _limit_factors(
            _resolve_mismatches(*_interleave(target.factors, source.factors))
        )


def align(target: list[Factor], source: list[Factor]) -> dict[int, int]:
    """Map matched source indices to target indices, preserving order. A repeated target factor can match several."""
    if _run_parallel(target, source):
        return {index: index for index in range(len(target))}
    prev_row = [(0.0, ())] * (len(target) + 1)
    for source_index, source_factor in enumerate(source):
        row = prev_row[:1]
        for target_index, target_factor in enumerate(target):
            candidates = [prev_row[target_index + 1], row[-1]]
            if similarity := _factor_similarity(target_factor, source_factor):
                score, pairs = prev_row[target_index + target_factor.repeated]
                candidates.append(
                    (
                        score + similarity - target_factor.optional / 100,
                        (*pairs, (source_index, target_index)),
                    )
                )
            row.append(max(candidates, key=itemgetter(0)))
        prev_row = row
    return dict(prev_row[-1][1])


def collect_nodes(wrapper: Node) -> list[Node]:
    nodes = [wrapper]
    for node in nodes:
        nodes.extend(node.children())
    return nodes


def prune_rare_nodes(wrapper: Node, most_nodes: int) -> None:
    """Prune a wrapper in place to at most ``most_nodes`` nodes, keeping the most frequent."""
    if len(nodes := collect_nodes(wrapper)) > most_nodes:
        top_nodes = set(sorted(nodes, key=lambda node: -node.count)[:most_nodes])
        for node in nodes:
            for factor in node.factors:
                factor.nodes = {
                    label: child
                    for label, child in factor.nodes.items()
                    if child in top_nodes
                }
            node.factors = [factor for factor in node.factors if factor.nodes]


def format_wrapper(node: Node) -> str:
    """Render a wrapper in human-readable form, such as ``<nav>#constant</nav><article>(<p>#text</p>)+</article>``."""
    if node.label == TEXT:
        return "#constant" if node.is_constant else "#text"
    content = ""
    for factor in node.factors:
        members = [format_wrapper(member) for member in factor.nodes.values()]
        group = (
            members[0]
            if len(members) == 1
            else "".join(f"({member})?" for member in members)
        )
        quantifier = ("", "?", "+", "*")[2 * factor.repeated + factor.optional]
        content += f"({group}){quantifier}" if quantifier else group
    tag, name, _ = node.label
    return (
        content
        if node.label == PAGE
        else f"<{tag}{'.' * bool(name)}{name}>{content}</{tag}>"
    )


def to_json(wrapper: Node) -> str:
    def encode_node(node: Node) -> list:
        factors = [
            [f.repeated, f.optional, *map(encode_node, f.nodes.values())]
            for f in node.factors
        ]
        return [
            node.label,
            factors,
            node.count,
            node.characters,
            node.linked,
            [*node.texts],
            [*node.articles],
        ]

    return json.dumps(encode_node(wrapper), separators=(",", ":"))


def from_json(text: str) -> Node:
    def decode_node(label: list, factors: list, *stats: object) -> Node:
        return Node(
            Label(*label),
            [decode_factor(*parts) for parts in factors],
            *stats[:3],
            *map(frozenset, stats[3:]),
        )

    def decode_factor(repeated: bool, optional: bool, *members: list) -> Factor:
        return Factor(
            {Label(*member[0]): decode_node(*member) for member in members},
            repeated,
            optional,
        )

    return decode_node(*json.loads(text))


def _digest(text: str) -> frozenset[int]:
    return frozenset([zlib.crc32(text.encode())])


def _run_parallel(target: list[Factor], source: list[Factor]) -> bool:
    if len(target) != len(source):
        return False
    for target_factor, source_factor in zip(target, source):
        for label in source_factor.nodes:
            if label not in target_factor.nodes or (
                label in _LAYOUT_LABELS
                and len(target) > 1
                and _factor_similarity(target_factor, source_factor)
                < _SIMILARITY_THRESHOLD
            ):
                return False
    return True


def _interleave(
    target: list[Factor], source: list[Factor]
) -> tuple[list[Factor], set[Factor]]:
    """Interleave two factor lists, merging aligned factors. Return the combined list and the set of matched factors."""
    alignment = align(target, source)
    merged = []
    num_consumed = 0
    for source_index, source_factor in enumerate(source):
        if (target_index := alignment.get(source_index)) is None:
            merged.append(source_factor)
            continue
        merged += target[num_consumed : target_index + 1]
        num_consumed = target_index + 1
        while merged[-1] is not target[target_index]:
            _merge_factor(target[target_index], merged.pop())
        _merge_factor(target[target_index], source_factor)
    return merged + target[num_consumed:], {
        target[target_index] for target_index in alignment.values()
    }


def _resolve_mismatches(factors: list[Factor], matched: set[Factor]) -> list[Factor]:
    """Resolve each mismatch as a repetition of the adjacent segment, or otherwise mark it optional.

    A run of ``n`` unmatched factors can repeat at most ``n`` of its neighbours, so the search radius is ``n``.
    """
    search_radii, start = {}, 0
    for end in range(len(factors) + 1):
        if end == len(factors) or factors[end] in matched:
            search_radii.update(dict.fromkeys(range(start, end), end - start))
            start = end + 1
    merge_with_next = [
        (left.repeated or right.repeated)
        and _factor_similarity(left, right) >= _SIMILARITY_THRESHOLD
        for left, right in zip(factors, factors[1:])
    ]
    for index, radius in search_radii.items():
        factors[index].optional = True
        for other_index in range(
            max(index - radius, 0), min(index + radius + 1, len(factors))
        ):
            if (
                other_index != index
                and _factor_similarity(factors[index], factors[other_index])
                >= _SIMILARITY_THRESHOLD
            ):
                merge_with_next[min(index, other_index) : max(index, other_index)] = [
                    True
                ] * abs(index - other_index)
    segments = []
    for factor, merge_with_prev in zip(factors, [False, *merge_with_next]):
        if not merge_with_prev:
            segments.append([])
        segments[-1].append(factor)
    return [
        segment[0] if len(segment) == 1 else _make_repeat_factor(segment)
        for segment in segments
    ]


def _limit_factors(factors: list[Factor]) -> list[Factor]:
    return factors if len(factors) <= _MAX_FACTORS else [_make_repeat_factor(factors)]


def _make_repeat_factor(factors: list[Factor]) -> Factor:
    group = Factor({}, repeated=True)
    for factor in factors:
        _merge_factor(group, factor)
    group.optional = all(factor.optional for factor in factors)
    return group


def _merge_factor(target: Factor, source: Factor) -> None:
    for label, node in source.nodes.items():
        if label in target.nodes:
            generalise(target.nodes[label], node)
        else:
            target.nodes[label] = node
    target.repeated |= source.repeated
    target.optional |= source.optional


def _factor_similarity(left: Factor, right: Factor) -> float:
    """Return a similarity score between 0 (no shared label) and 1."""
    best_score = 0.0
    for label in left.nodes.keys() & right.nodes.keys():
        if label not in _LAYOUT_LABELS:
            return 1.0
        left_paths = _text_paths(left.nodes[label])
        right_paths = _text_paths(right.nodes[label])
        best_score = max(
            best_score,
            (len(left_paths & right_paths) + 0.1)
            / (min(len(left_paths), len(right_paths)) + 0.1),
        )
    return best_score


def _text_paths(node: Node, depth: int = 3) -> set[tuple]:
    """Return the label paths from a node to its text nodes, up to ``depth``, each ending in an ``is_links`` flag."""
    if node.label == TEXT or not depth or not node.factors:
        return {(node.is_links,)}
    return {
        (child.label, *path)
        for child in node.children()
        for path in _text_paths(child, depth - 1)
    }
