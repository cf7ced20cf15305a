"""Extract article text from web pages using wrappers inferred from all pages of each host.

Each task generalises its pages into one partial wrapper per host. Only those wrappers are shuffled, and
they are merged in two stages to handle heavily skewed hosts. A second pass aligns each page with its
host's wrapper, which identifies template text, links, and the usual location of most of the variable
text. Elements whose markup labels them as a menu, an advert or similar are treated as boilerplate.

A wrapper covers every layout of its host. It omits only elements whose class or id appears on a single
page of the host, counted across all tasks, since that page already holds all the information about them.

Input pages have ``page_id``, ``url`` and ``html``; other columns are ignored. Every row produces one output
row, regardless of its id, and duplicate pages do not cause their article to be classified as template text.
Null html is treated as empty. If a page has no host, or has a part missing from the wrapper, extraction falls
back to the page's own content. Pages are never truncated. Empty input produces an empty result.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache, reduce
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yardmark.llm.html_tokens import HEADINGS, LAYOUT_TAGS, tokenize
from yardmark.llm.tasks import (
    map_texts,
    split_batches,
    build_output_schema,
    sanitize_text,
)
from yardmark.llm.urls import extract_host
from yardmark.llm.wrappers import (
    SLOT,
    Term,
    align,
    from_json,
    generalise,
    build_page_expression,
    prune,
    finalize_wrapper,
    text_hash,
    to_json,
    trim,
)
from yardmark.operators.joins import lookup, checkpoint_and_broadcast_if_small
from yardmark.session import materialize

# Pages a task reads before flushing its wrappers, and the number of salt buckets per host in the first merge stage.
_MAX_BUFFERED_PAGES = 2000
_MERGE_FAN_IN = 32
# A partial wrapper covers a subset of a host's pages. ``names`` maps each label to the hash of the only page
# that contains it, or to -1 if several pages do.
_PARTIAL_WRAPPER_SCHEMA = (
    "host string, wrapper string, names array<struct<label: string, page: long>>"
)
_LABEL_PAGES_TYPE = pa.list_(pa.struct({"label": pa.string(), "page": pa.int64()}))
_MULTIPLE_PAGES = -1

# Scores are multiplied by this for elements marked up as the article, and divided by it for repeated records.
_EMPHASIS_FACTOR = 5
# The article search descends into an element only if its score exceeds this multiple of the sibling text weight.
_DOMINANCE_RATIO = 4
# A paragraph with a class and at most this many characters may be a date or a byline.
_BYLINE_CHARS = 80
# Within an article, these tags may have identical text on every page (e.g. recipe headings).
_CAPTION_TAGS = (HEADINGS - {"h1"}) | {"th", "td", "dt", "caption"}


def extract_main_text(pages: DataFrame, wrappers: DataFrame | None = None) -> DataFrame:
    """Return ``page_id``, ``url``, the article ``text`` and its ``n_chars`` for each row.

    Character references are decoded, and whitespace within and between blocks is collapsed to one space.
    Pass ``wrappers`` from ``infer_wrappers`` to reuse wrappers inferred from an earlier crawl.
    """
    host_wrappers = checkpoint_and_broadcast_if_small(
        (infer_wrappers(pages) if wrappers is None else wrappers).select(
            "host", "wrapper"
        )
    )
    host_pages = pages.select(
        "page_id",
        "url",
        sanitize_text("html"),
        extract_host(sanitize_text("url")).alias("host"),
    )
    schema = build_output_schema(pages, "page_id", "url string, text string")
    extracted = map_texts(
        lookup(host_pages, host_wrappers, "host", "left"), _extract_batches, schema
    )
    return extracted.withColumn("n_chars", F.length("text").cast("long"))


def infer_wrappers(pages: DataFrame, max_terms: int | None = None) -> DataFrame:
    """Infer a ``wrapper`` and its ``expression`` for each ``host`` with multiple pages.

    If ``max_terms`` is set, each wrapper is trimmed to that many terms, keeping those found on the most pages.
    """

    def build_partials(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = _iter_rows(batches, "html")
        while partials := _build_partial_wrappers(islice(rows, _MAX_BUFFERED_PAGES)):
            yield partials

    def reduce_by_host(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, Term]]:
        for host, rows in groupby(
            _iter_rows(batches, "wrapper"), key=lambda row: row["host"]
        ):
            partials = (
                prune(from_json(row["wrapper"]), set(row.get("one_offs") or ()))
                for row in rows
            )
            yield host, reduce(generalise, partials)

    def merge_partials(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _batches(
            {"host": host, "wrapper": to_json(wrapper)}
            for host, wrapper in reduce_by_host(batches)
        )

    def merge_and_finalize(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        host_wrappers = (
            (host, merged if max_terms is None else trim(merged, max_terms))
            for host, merged in reduce_by_host(batches)
        )
        return _batches(
            {
                "host": host,
                "wrapper": to_json(finalize_wrapper(wrapper)),
                "expression": str(wrapper),
            }
            for host, wrapper in host_wrappers
            if wrapper.pages > 1
        )

    schema = "host string, wrapper string"
    host_pages = pages.select(
        extract_host(sanitize_text("url")).alias("host"), sanitize_text("html")
    ).filter("host <> ''")
    partials = materialize(
        map_texts(host_pages, build_partials, _PARTIAL_WRAPPER_SCHEMA).withColumn(
            "draft", F.xxhash64("wrapper")
        )
    )
    return (
        lookup(
            partials.drop("names"),
            _find_single_page_labels(partials),
            ["host", "draft"],
            "left",
        )
        .repartition("host", F.pmod(F.hash("wrapper"), F.lit(_MERGE_FAN_IN)))
        .sortWithinPartitions("host", "wrapper")
        .mapInArrow(merge_partials, schema)
        .repartition("host")
        .sortWithinPartitions("host", "wrapper")
        .mapInArrow(merge_and_finalize, f"{schema}, expression string")
    )


def extract_article_text(html: str, wrapper: Term | None = None) -> str:
    """Extract the article text from a single page, using the same logic as ``extract_main_text``."""
    page = build_page_expression(tokenize(html))
    alignment = _PageAlignment(page, wrapper or page)
    blocks = sorted(
        block for part in alignment.region(page) for block in alignment.blocks(part)
    )
    return " ".join(text for _, text in blocks)


class _PageAlignment:
    """A page aligned with a wrapper.

    For each page term, ``_known`` holds the matching wrapper term, ``_weight`` the average length of variable
    non-link text there across the host's pages, and ``_pull`` its score: the weight scaled by emphasis factors.
    """

    def __init__(self, page: Term, wrapper: Term):
        self._known: dict[Term, Term] = {}
        self._weight: dict[Term, float] = {}
        self._pull: dict[Term, float] = {}
        self._match(page, wrapper)

    def region(self, element: Term) -> list[Term]:
        """Return the innermost elements that dominate the text of ``element``, preceded by any skipped title."""
        children = [child for child in element.items if self._weight[child]]
        containers = [child for child in children if child.tag in LAYOUT_TAGS]
        best = max(containers, key=self._pull.get, default=None)
        # Treat text-only containers as paragraphs if the top-scoring container is also text-only.
        text_only = [
            child
            for child in containers
            if all(grandchild.tag == SLOT for grandchild in child.items)
        ]
        siblings = [child for child in children if child.tag not in LAYOUT_TAGS] + (
            text_only if best in text_only else []
        )
        sibling_weight = sum(
            self._weight[sibling] for sibling in siblings if sibling is not best
        )
        has_title = any(child.tag == "h1" for child in children)
        has_prose = any(
            child.tag == "p"
            and (child.label == "p" or self._weight[child] > _BYLINE_CHARS)
            for child in children
        )
        if (
            not best
            or element.tag == "article"
            or (has_title and has_prose)
            or self._pull[best] <= _DOMINANCE_RATIO * sibling_weight
        ):
            return [element]
        parts = [
            child
            for child in containers
            if child is best or self._continues(child, best, has_title)
        ]
        subregion = [term for part in parts for term in self.region(part)]
        if best.repeated and subregion == [best]:
            return [element]
        preceding = [
            term
            for child in children[: children.index(parts[0])]
            for term in self._weighty(child)
        ]
        subregion_has_title = any(
            term.tag == "h1" for part in subregion for term in part.walk()
        )
        return (
            subregion
            if subregion_has_title
            else [term for term in preceding if term.tag == "h1"][-1:] + subregion
        )

    def blocks(self, element: Term) -> Iterator[tuple[int, str]]:
        """Yield an article element's text blocks, excluding boilerplate, template text, link lists and comments."""
        for child in element.items:
            wrapper_term = self._known[child]
            if child.tag == SLOT and element.tag in _CAPTION_TAGS:
                yield from child.blocks
            elif child.tag == SLOT:
                yield from self._changing_blocks(child)
            elif child.furniture and "header" in child.label:
                yield from (
                    block
                    for term in child.walk()
                    if term.tag in HEADINGS
                    for block in self.blocks(term)
                )
            elif child.furniture or self._is_appendix(child, element):
                continue
            elif (
                child.tag == "p"
                or child.tag in HEADINGS | _CAPTION_TAGS
                or child.tag in ("thead", "tr")
            ):
                yield from self.blocks(child)
            elif self._weight[child] and not wrapper_term.is_links:
                yield from self.blocks(child)

    def _match(self, term: Term, wrapper_term: Term) -> None:
        self._known[term] = wrapper_term
        if term.tag == SLOT:
            avg_chars = (
                wrapper_term.chars - wrapper_term.link_chars
            ) / wrapper_term.pages
            self._weight[term] = self._pull[term] = (
                avg_chars if self._changing_blocks(term) else 0
            )
            return
        for child, match in align(term.items, wrapper_term.items):
            if child:
                label_matches = (
                    other
                    for other in wrapper_term.items
                    if other.label == child.label and not child.is_anonymous
                )
                self._match(child, match or next(label_matches, child))
        content_items = [] if term.furniture else term.items
        has_article_markup = term.tag in ("article", "main") or any(
            item.tag == "h1" and self._weight[item] for item in content_items
        )
        emphasis = (
            1 / _EMPHASIS_FACTOR
            if self._is_record(term)
            else _EMPHASIS_FACTOR if has_article_markup else 1
        )
        self._weight[term] = sum(map(self._weight.get, content_items))
        self._pull[term] = sum(map(self._pull.get, content_items)) * emphasis

    def _weighty(self, term: Term) -> list[Term]:
        """Return ``term`` and its descendants that contain variable text outside boilerplate elements."""
        return [
            term,
            *(
                descendant
                for child in term.items
                if self._weight[child]
                for descendant in self._weighty(child)
            ),
        ]

    def _continues(self, sibling: Term, best: Term, parent_has_title: bool) -> bool:
        """Return whether a sibling of the article's main element continues the article, e.g. after an advert."""
        is_related = parent_has_title or sibling.label == best.label
        is_prose = any(child.tag == "p" for child in sibling.items) and not any(
            map(self._is_record, sibling.walk())
        )
        return (
            is_related
            and is_prose
            and _DOMINANCE_RATIO * self._weight[sibling] >= self._weight[best]
        )

    def _changing_blocks(self, slot: Term) -> list[tuple[int, str]]:
        wrapper_term = self._known[slot]
        if wrapper_term is slot or not (wrapper_term.template or wrapper_term.literals):
            return slot.blocks
        return (
            []
            if wrapper_term.template
            else [
                block
                for block in slot.blocks
                if text_hash(block[1]) not in wrapper_term.literals
            ]
        )

    def _is_record(self, term: Term) -> bool:
        """Return whether the element is a repeated record with multiple fields, such as a comment or teaser."""
        wrapper_term = self._known[term]
        if not (wrapper_term.repeated and term.tag in ("div", "li", "article")):
            return False
        unmatched = (
            []
            if wrapper_term is term
            else [child for child in term.items if self._known[child] is child]
        )
        fields = [
            child for child in wrapper_term.items + unmatched if not child.furniture
        ]
        is_section = any(
            field.tag in ("h1", "h2", "h3") and not field.is_links for field in fields
        )
        return (
            len(fields) > 1
            and not is_section
            and not any(field.joined for field in fields)
        )

    def _is_appendix(self, child: Term, parent: Term) -> bool:
        """Return whether ``child`` is a list of records that follows the last paragraph of ``parent``."""
        if child.tag not in ("div", "section") or not any(
            map(self._is_record, child.walk())
        ):
            return False
        slots = [
            slot
            for sibling in parent.items
            if sibling.tag == "p"
            for slot in sibling.items
        ]
        paragraph_indices = [
            index for slot in slots for index, _ in self._changing_blocks(slot)
        ]
        return bool(paragraph_indices) and max(paragraph_indices) < min(
            index for term in child.walk() for index, _ in term.blocks
        )


def _extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parse_wrapper = lru_cache(maxsize=16)(from_json)
    for batch in split_batches(batches, "html"):
        encoded = batch["wrapper"].dictionary_encode()
        wrappers = {
            None: None,
            **dict(enumerate(map(parse_wrapper, encoded.dictionary.to_pylist()))),
        }
        pages = zip(batch["html"].to_pylist(), encoded.indices.to_pylist())
        texts = pa.array(
            [extract_article_text(html, wrappers[index]) for html, index in pages],
            pa.string(),
        )
        yield batch.select(["page_id", "url"]).append_column("text", texts)


def _build_partial_wrappers(pages: Iterable[dict[str, str]]) -> pa.RecordBatch:
    """Build one ``_PARTIAL_WRAPPER_SCHEMA`` row for each host in ``pages``."""
    wrappers: dict[str, Term] = {}
    label_pages_by_host: dict[str, dict[str, int]] = {}
    for row in pages:
        host, page, page_hash = (
            row["host"],
            build_page_expression(tokenize(row["html"])),
            text_hash(row["html"]),
        )
        label_pages = label_pages_by_host.setdefault(host, {})
        for term in page.walk():
            term.blocks = []
            if (
                "." in term.label
                and label_pages.setdefault(term.label, page_hash) != page_hash
            ):
                label_pages[term.label] = _MULTIPLE_PAGES
        wrappers[host] = generalise(wrappers[host], page) if host in wrappers else page
    labels = pa.array(
        [list(label_pages_by_host[host].items()) for host in wrappers],
        _LABEL_PAGES_TYPE,
    )
    return pa.record_batch(
        {
            "host": list(wrappers),
            "wrapper": list(map(to_json, wrappers.values())),
            "names": labels,
        }
    )


def _find_single_page_labels(partials: DataFrame) -> DataFrame:
    """Return ``one_offs`` per ``host`` and ``draft``: its labels that appear on only one distinct page of the host."""
    labels = partials.select("host", "draft", F.inline("names"))
    label_stats = labels.groupBy("host", "label").agg(
        F.min("page").alias("lowest"), F.max("page").alias("highest")
    )
    single_page_labels = label_stats.filter(
        (F.col("lowest") == F.col("highest")) & (F.col("lowest") != _MULTIPLE_PAGES)
    )
    matched = lookup(
        labels.filter(F.col("page") != _MULTIPLE_PAGES),
        single_page_labels,
        ["host", "label"],
        "left_semi",
    )
    return matched.groupBy("host", "draft").agg(
        F.collect_set("label").alias("one_offs")
    )


def _iter_rows(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[dict]:
    for batch in split_batches(batches, column):
        yield from batch.to_pylist()


def _batches(
    rows: Iterator[dict[str, str]], size: int = 256
) -> Iterator[pa.RecordBatch]:
    while batch := list(islice(rows, size)):
        yield pa.RecordBatch.from_pylist(batch)
