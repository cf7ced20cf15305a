"""Wrapper induction using union-free regular expressions over the tokens of a host's pages.

An expression is a sequence of elements and text slots, any of which may be optional or repeated, alone or
in a group. A page is converted to an expression by collapsing its repeats. Two expressions are generalised
by alignment: unmatched terms become optional, recurring terms become a repeated group, and differing texts
become a slot (based on Crescenzi, Mecca and Merialdo, "RoadRunner", 2001). Since expressions merge with
each other just as they do with pages, any partition of a host's pages can be learned independently.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Collection, Hashable, Iterable, Iterator
from dataclasses import dataclass, field, fields
from difflib import SequenceMatcher
from hashlib import blake2b

from yardmark.llm.html_tokens import LAYOUT_TAGS, StartTag, TextBlock

SLOT = "#text"

# Size of the k-minimum-values (KMV) sketches. Distinct text and article counts below this are exact. Larger
# counts are estimated, with a standard error of 3% at any cardinality, independent of input order.
SKETCH_SIZE = 1024
_HASH_BYTES = 6
# Text is part of the template if at least this many distinct articles share it.
MIN_ARTICLES = 4
# A slot is content if most of its texts are unique to one article, and at least this fraction of articles have such a text.
MIN_UNIQUE_SHARE = 0.1
_MULTIPLE_ARTICLES = -1


@dataclass(eq=False)
class Term:
    """An expression tree node: an element with child ``items``, or a text slot with its statistics.

    ``joined`` puts a term in the same repeated group as the previous term. ``pages`` counts pages containing it;
    ``chars`` and ``link_chars`` total its text length. A slot stores sketches of its ``texts`` and of the ``articles``
    it appeared with, and hashes of its ``literals``, the texts it had on every page. In a single-page expression
    it also stores its indexed ``blocks``. ``texts`` maps each text hash to its article, or to ``_MULTIPLE_ARTICLES``.
    """

    tag: str
    label: str
    furniture: bool = False
    optional: bool = False
    repeated: bool = False
    joined: bool = False
    template: bool = False
    pages: int = 0
    chars: int = 0
    link_chars: int = 0
    texts: dict[int, int] = field(default_factory=dict)
    articles: set[int] = field(default_factory=set)
    literals: set[int] = field(default_factory=set)
    items: list[Term] = field(default_factory=list)
    blocks: list[tuple[int, str]] = field(default_factory=list)

    def walk(self) -> list[Term]:
        """Return this term and its descendants in breadth-first order."""
        terms = [self]
        for term in terms:
            terms.extend(term.items)
        return terms

    @property
    def is_links(self) -> bool:
        return 3 * self.link_chars > 2 * self.chars

    @property
    def is_anonymous(self) -> bool:
        """Whether this is a bare layout element, distinguishable from its siblings only by position and content."""
        return self.label in LAYOUT_TAGS

    def __str__(self) -> str:
        """Format the expression in regex notation, such as ``<h1>#text</h1>(<p>#text</p>)+``."""
        groups: list[list[Term]] = []
        for item in self.items:
            groups += [] if item.joined and groups else [[]]
            groups[-1].append(item)
        inner = "".join(map(_format_group, groups))
        return (
            SLOT
            if self.tag == SLOT
            else f"<{self.label}>{inner}</{self.tag}>" if self.tag else inner
        )


def text_hash(text: str) -> int:
    return int.from_bytes(blake2b(text.encode(), digest_size=_HASH_BYTES).digest())


def estimate_distinct_count(sketch: Collection[int]) -> float:
    """Estimate the number of distinct hashes added to a KMV sketch."""
    if len(sketch) < SKETCH_SIZE:
        return len(sketch)
    return (SKETCH_SIZE - 1) * 256**_HASH_BYTES / sorted(sketch)[SKETCH_SIZE - 1]


def build_page_expression(tokens: Iterable[StartTag | TextBlock | None]) -> Term:
    """Build the expression for one page. Its longest block identifies the article, so duplicates count as one."""
    tokens = list(tokens)
    texts = [token.text for token in tokens if isinstance(token, TextBlock)]
    article_hash = text_hash(max(texts, key=len, default=""))
    page_chars = sum(map(len, texts))
    stack = [Term("", "")]
    for index, token in enumerate(tokens):
        if isinstance(token, StartTag):
            stack.append(Term(*token))
        elif token is None:
            element = _finalize_element(stack.pop(), page_chars)
            stack[-1].items += [element] if element.items else []
        else:
            slot = Term(SLOT, SLOT, chars=len(token.text), link_chars=token.link_chars)
            block_hash = text_hash(token.text)
            slot.texts, slot.articles, slot.literals = (
                {block_hash: article_hash},
                {article_hash},
                {block_hash},
            )
            slot.blocks.append((index, token.text))
            stack[-1].items.append(slot)
    page = _finalize_element(stack[0], page_chars)
    for term in page.walk():
        term.pages = 1
    return page


def generalise(wrapper: Term, other: Term, same_pages: bool = False) -> Term:
    """Generalise ``wrapper`` in place to also match ``other``, and return it. ``other`` must not be reused.

    With ``same_pages``, the two are occurrences of a repeated term rather than expressions for different pages.
    """
    wrapper.optional |= other.optional
    wrapper.repeated |= other.repeated
    wrapper.pages += other.pages
    wrapper.chars += other.chars
    wrapper.link_chars += other.link_chars
    if wrapper.tag == SLOT:
        _merge_sketches(wrapper, other)
        if same_pages:
            wrapper.literals |= other.literals
            wrapper.blocks += other.blocks
        else:
            wrapper.literals &= other.literals
        return wrapper

    merged = []
    in_left_group = False
    in_right_group = False
    for left, right in reversed(align(wrapper.items, other.items)):
        in_left_group = left.joined if left else in_left_group
        in_right_group = right.joined if right else in_right_group
        item = generalise(left, right, same_pages) if left and right else left or right
        item.optional |= not (left and right)
        item.joined = in_left_group or in_right_group
        merged.append(item)
    merged.reverse()
    wrapper.items = (
        _merge_repeated_terms(merged, same_pages)
        if len(merged) > len(wrapper.items)
        else merged
    )
    return wrapper


def align(left: list[Term], right: list[Term]) -> list[tuple[Term | None, Term | None]]:
    """Align two term sequences by outline, then by label within the gaps. Unmatched terms are paired with None."""
    if len(left) == len(right) == 1 and left[0].label == right[0].label:
        return [(left[0], right[0])]
    return list(_align_by_keys(left, right, [_outline_key, lambda term: term.label]))


def finalize_wrapper(wrapper: Term) -> Term:
    """Classify a host's slots and clear their sketches. A slot is ``template`` if many articles share few texts."""
    for term in wrapper.walk():
        n_articles = estimate_distinct_count(term.articles)
        term.template = n_articles >= max(
            MIN_ARTICLES, 2 * estimate_distinct_count(term.texts)
        ) and not _is_content(term)
        term.literals = term.literals if n_articles >= MIN_ARTICLES else set()
        term.texts, term.articles = {}, set()
    return wrapper


def prune(wrapper: Term, labels: set[str]) -> Term:
    """Remove elements with the given labels, along with their descendants."""
    for term in wrapper.walk() if labels else ():
        term.items = [item for item in term.items if item.label not in labels]
    return wrapper


def trim(wrapper: Term, max_terms: int) -> Term:
    """Drop text blocks and keep the ``max_terms`` most frequent terms. Pages use their own data for dropped terms."""
    terms = sorted(wrapper.walk(), key=lambda term: -term.pages)
    rare_terms = set(terms[max_terms:])
    for term in terms[:max_terms]:
        term.items, term.blocks = [
            item for item in term.items if item not in rare_terms
        ], []
    return wrapper


def to_json(wrapper: Term) -> str:
    field_names = [
        term_field.name for term_field in fields(Term) if term_field.name != "blocks"
    ]

    def to_serializable(value: Term | set[int]) -> dict | list:
        if isinstance(value, set):
            return sorted(value)
        values = {name: getattr(value, name) for name in field_names} | {
            "texts": sorted(value.texts.items())
        }
        return {
            name: field_value for name, field_value in values.items() if field_value
        }

    return json.dumps(wrapper, default=to_serializable, separators=(",", ":"))


def from_json(text: str) -> Term:
    def decode_term(values: dict) -> Term:
        set_fields = {
            name: set(values.get(name, ())) for name in ("articles", "literals")
        }
        return Term(
            **{
                "tag": "",
                "label": "",
                **values,
                **set_fields,
                "texts": dict(values.get("texts", ())),
            }
        )

    return json.loads(text, object_hook=decode_term)


def _merge_sketches(slot: Term, other: Term) -> None:
    """Merge ``other``'s sketches into ``slot``. Only the lowest hashes matter; the rest are evicted in bulk to sort less often."""
    slot.articles |= other.articles
    for block_hash, article_hash in other.texts.items():
        if slot.texts.setdefault(block_hash, article_hash) != article_hash:
            slot.texts[block_hash] = _MULTIPLE_ARTICLES
    if len(slot.articles) > 2 * SKETCH_SIZE:
        slot.articles = set(sorted(slot.articles)[:SKETCH_SIZE])
    if len(slot.texts) > 2 * SKETCH_SIZE:
        slot.texts = dict(sorted(slot.texts.items())[:SKETCH_SIZE])


def _is_content(slot: Term) -> bool:
    """Check if the slot's texts are mostly unique to one article, as titles are even when many near-duplicates share one."""
    sample = sorted(slot.texts)[:SKETCH_SIZE]
    unique_share = sum(
        slot.texts[block_hash] != _MULTIPLE_ARTICLES for block_hash in sample
    ) / len(sample)
    min_unique_texts = max(
        MIN_ARTICLES, MIN_UNIQUE_SHARE * estimate_distinct_count(slot.articles)
    )
    return (
        unique_share > 0.5
        and unique_share * estimate_distinct_count(slot.texts) >= min_unique_texts
    )


def _finalize_element(element: Term, page_chars: int) -> Term:
    """Total a closed element's text and collapse its repeats. Clear its boilerplate flag if it contains the main article."""
    element.chars = sum(item.chars for item in element.items)
    element.link_chars = sum(item.link_chars for item in element.items)
    if element.tag in ("ul", "ol") and element.is_links:
        element.label += " of links"
    if len(element.items) > 1:
        element.items = _merge_repeated_terms(element.items, same_pages=True)
    if element.furniture and element.tag in (
        "article",
        "main",
        "div",
        "section",
        "form",
    ):
        subtree_tags = {term.tag for term in element.walk()}
        is_large = element.tag in ("article", "main") or 2 * element.chars > page_chars
        element.furniture = not (
            is_large and ("main" in subtree_tags or {"h1", "p"} <= subtree_tags)
        )
    return element


def _merge_repeated_terms(items: list[Term], same_pages: bool) -> list[Term]:
    """Merge each term into an earlier one with the same label; terms from that one onward form a repeated group.

    Anonymous elements are merged only if they are adjacent and have the same structure.
    """
    merged: list[Term] = []
    index_by_label: dict[str, int] = {}
    for item in items:
        index = index_by_label.get(item.label)
        if index is None or (
            item.is_anonymous
            and (
                index < len(merged) - 1
                or _structure_key(item) != _structure_key(merged[index])
            )
        ):
            index_by_label[item.label] = len(merged)
            merged.append(item)
        else:
            generalise(merged[index], item, same_pages).repeated = True
            for member in merged[index + 1 :]:
                member.joined = True
    return merged


def _structure_key(element: Term) -> Hashable:
    return element.is_links, [
        (item.label, item.repeated and len(element.items) == 1)
        for item in element.items
    ]


def _outline_key(term: Term) -> Hashable:
    return (
        (term.label, term.is_links, *(item.label for item in term.items[:1]))
        if term.is_anonymous
        else term.label
    )


def _align_by_keys(
    left: list[Term], right: list[Term], key_funcs: list[Callable]
) -> Iterator[tuple[Term | None, Term | None]]:
    if not (key_funcs and left and right):
        yield from [*((term, None) for term in left), *((None, term) for term in right)]
        return
    left_keys = list(map(key_funcs[0], left))
    right_keys = list(map(key_funcs[0], right))
    if left_keys == right_keys:
        yield from zip(left, right)
        return
    for opcode, left_start, left_end, right_start, right_end in SequenceMatcher(
        None, left_keys, right_keys
    ).get_opcodes():
        segments = left[left_start:left_end], right[right_start:right_end]
        yield from (
            zip(*segments)
            if opcode == "equal"
            else _align_by_keys(*segments, key_funcs[1:])
        )


def _format_group(group: list[Term]) -> str:
    if len(group) > 1:
        return "(" + "".join(f"({member})?" for member in group) + ")+"
    (term,) = group
    quantifier = ["", "?", "+", "*"][term.optional + 2 * term.repeated]
    return f"({term}){quantifier}" if quantifier else str(term)
