"""Main-text extraction from web pages using site template detection.

Each element's subtree is hashed, and Spark counts how many of a host's pages contain each hash.
Recurring subtrees form the site template and are removed. Boilerplate that varies between pages,
such as comments and ads, cannot be found this way and is detected by its markup and position.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate, compress, groupby

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.dataframes import (
    MAX_BROADCAST_ROWS,
    with_columns,
    salted_left_join,
    aggregate_by,
)
from tickloom.llm.frames import Arrays, map_chunks, settle
from tickloom.llm.html_tree import PARAGRAPH_TAGS, Element, Page

_CHUNK_BYTES = 1 << 20
_MAX_LINK_DENSITY = 0.6
_WRAPPER_SHARE = 2 / 3
_PROSE_TAGS = PARAGRAPH_TAGS - {"li", "td"}
# These tags group blocks within an article and are never the article container.
_LIST_TAGS = frozenset("ul ol li dl tr tbody table blockquote p pre".split())


@dataclass(frozen=True)
class RecurrenceThreshold:
    """Minimum count and fraction of a host's distinct pages that must contain a subtree for it to be widespread."""

    pages: int
    share: float

    def holds(self) -> str:
        return f"(n_pages >= {self.pages} AND n_pages >= {self.share} * host_pages)"


def extract_host(url: Column) -> Column:
    """Return the lowercased hostname of a URL, or null if it has none."""
    host = F.regexp_extract(
        url,
        r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#]*@)?(\[[^\]]{1,45}\]|[^/?#:\s]{1,253})",
        1,
    )
    return F.nullif(F.lower(host), F.lit(""))


def detect_site_templates(
    pages: DataFrame,
    container_threshold: RecurrenceThreshold = RecurrenceThreshold(pages=3, share=0.25),
    paragraph_threshold: RecurrenceThreshold = RecurrenceThreshold(pages=5, share=0.6),
    min_section_pages: int = 10,
) -> DataFrame:
    """Return one row per ``host`` and template ``subtree`` hash, with a ``widespread`` flag.

    Paragraphs have a stricter threshold than other elements because articles sometimes quote the
    same sentence. Pages are deduplicated by content so that copies of an article are not mistaken
    for a template. Section-specific containers may appear on a tiny fraction of a large host's
    pages, so they only need to reach ``min_section_pages``. A template can therefore grow with its host.
    """
    pages_with_host = pages.select(
        extract_host(F.col("url")).alias("host"), "html"
    ).filter("host IS NOT NULL")
    outlines = map_chunks(
        pages_with_host,
        _extract_outlines,
        "host string, content long, subtrees array<long>",
        _CHUNK_BYTES,
        "html",
    )
    outlines = settle(
        aggregate_by(outlines, ["host", "content"], subtrees="max(subtrees)")
    )
    counts = aggregate_by(
        outlines.selectExpr("host", "explode(subtrees) AS subtree"),
        ["host", "subtree"],
        n_pages="count(*)",
    )
    counts = counts.filter(
        F.col("n_pages")
        >= min(container_threshold.pages, paragraph_threshold.pages, min_section_pages)
    )
    counts = salted_left_join(
        counts,
        aggregate_by(outlines, ["host"], host_pages="count(*)"),
        ["host"],
        "subtree",
    )
    flagged = with_columns(
        counts,
        widespread=f"if(subtree < 0, {paragraph_threshold.holds()}, {container_threshold.holds()})",
    )
    recurring = flagged.filter(
        f"widespread OR subtree > 0 AND n_pages >= {min_section_pages}"
    )
    return recurring.select("host", "subtree", "widespread")


def extract_main_text(
    pages: DataFrame,
    templates: DataFrame | None = None,
    max_broadcast: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Extract each page's article text, excluding menus, sidebars, notices, ads, forms and comments.

    ``templates`` defaults to :func:`detect_site_templates` on these pages. Templates are broadcast if
    they contain at most ``max_broadcast`` hashes; otherwise they are joined to the pages. Character
    references are decoded, whitespace is collapsed, and blocks are space-joined in document order.

    Returns ``page_id``, ``url`` and ``text``, with one row per input row, including duplicates and
    rows with a null id. Null or empty HTML yields empty text, malformed markup is parsed best-effort,
    and long pages are never truncated. A page without a host has no template. Ties between equally
    dense regions go to the first. Other columns are ignored. Empty input returns no rows.
    """
    templates = settle(detect_site_templates(pages) if templates is None else templates)
    pages_with_host = pages.select(
        "page_id", "url", "html", extract_host(F.col("url")).alias("host")
    )
    templates_by_host = defaultdict(dict)
    if templates.count() <= max_broadcast:
        for host, subtree, widespread in templates.select(
            "host", "subtree", "widespread"
        ).collect():
            templates_by_host[host][subtree] = widespread
        pages_with_host = pages_with_host.withColumn(
            "template", F.lit(None).cast("map<long, boolean>")
        )
    else:
        pages_with_host = _with_page_template(pages_with_host, templates)
    broadcast = pages.sparkSession.sparkContext.broadcast(templates_by_host)

    def extract_chunk(chunk: pa.RecordBatch) -> Arrays:
        rows = zip(*(chunk[name].to_pylist() for name in ("html", "host", "template")))
        texts = [
            extract_page_text(
                html or "", dict(template) if template else broadcast.value.get(host)
            )
            for html, host, template in rows
        ]
        return {"page_id": chunk["page_id"], "url": chunk["url"], "text": texts}

    return map_chunks(
        pages_with_host,
        extract_chunk,
        "page_id long, url string, text string",
        _CHUNK_BYTES,
        "html",
    )


def _with_page_template(pages: DataFrame, templates: DataFrame) -> DataFrame:
    """Add a ``template`` column with only the subtrees found on each page, so no row holds a host's full template."""
    pages = pages.withColumn("page", F.xxhash64("host", "html"))
    parsed = pages.filter("host IS NOT NULL").select("host", "page", "html")
    parsed = map_chunks(
        parsed,
        _extract_subtrees,
        "host string, page long, subtrees array<long>",
        _CHUNK_BYTES,
        "html",
    )
    parsed = settle(aggregate_by(parsed, ["host", "page"], subtrees="max(subtrees)"))
    subtrees = parsed.selectExpr("host", "page", "explode(subtrees) AS subtree")
    matched = salted_left_join(subtrees, templates, ["host", "subtree"], "page").filter(
        "widespread IS NOT NULL"
    )
    page_templates = settle(
        aggregate_by(
            matched,
            ["page"],
            template="map_from_entries(collect_list((subtree, widespread)))",
        )
    )
    return salted_left_join(pages, page_templates, ["page"], "page_id")


def _subtree_key(element: Element) -> int:
    """Return the subtree hash, negated for paragraph-level elements."""
    return -element.digest if element.tag in PARAGRAPH_TAGS else element.digest


def _extract_outlines(chunk: pa.RecordBatch) -> Arrays:
    content_hashes, subtrees = [], []
    for html in chunk["html"].to_pylist():
        page = Page(html or "")
        keep_mask = _outside_mask(page, _find_boilerplate(page))
        articles = _find_landmarks(page, keep_mask)
        keep_mask = _within_mask(page, articles, keep_mask) if articles else keep_mask
        content_hashes.append(
            xxhash.xxh3_64_intdigest(_join_text(page, keep_mask).encode()) >> 1
        )
        subtrees.append(sorted({_subtree_key(element) for element in page.elements}))
    return {"host": chunk["host"], "content": content_hashes, "subtrees": subtrees}


def _extract_subtrees(chunk: pa.RecordBatch) -> Arrays:
    subtrees = [
        sorted(set(map(_subtree_key, Page(html or "").elements)))
        for html in chunk["html"].to_pylist()
    ]
    return {"host": chunk["host"], "page": chunk["page"], "subtrees": subtrees}


def extract_page_text(html: str, template: Mapping[int, bool] | None = None) -> str:
    """Extract one page's article text. ``template`` maps its host's template subtrees to their widespread flag."""
    page = Page(html)
    boilerplate = _find_boilerplate(page)
    recurring = [
        element
        for element in page.elements
        if _subtree_key(element) in (template or ())
    ]
    if recurring:
        recurring = _exclude_reprinted_content(page, recurring, template, boilerplate)
    return _join_text(page, _article_mask(page, recurring + boilerplate))


def _article_mask(page: Page, excluded: Iterable[Element]) -> list[bool]:
    keep_mask = _outside_mask(page, excluded)
    articles = _find_landmarks(page, keep_mask)
    keep_mask = _drop_link_lists(page, keep_mask, _PROSE_TAGS if articles else {"h1"})
    return _within_mask(
        page, articles or [_find_densest_region(page, keep_mask)], keep_mask
    )


def _exclude_reprinted_content(
    page: Page,
    recurring: list[Element],
    template: Mapping[int, bool],
    boilerplate: list[Element],
) -> list[Element]:
    """Return ``recurring`` without the elements that recur because the article itself appears on several pages.

    Recurring content is treated as a reprint if it makes up most of the article text. Section-level
    subtrees are checked together. Widespread subtrees are checked individually, and only if at least
    one of them is, or is inside, an article or main landmark.
    """
    widespread = [element for element in recurring if template[_subtree_key(element)]]
    if any(
        element.in_article or element.tag == "article" or element.is_main
        for element in widespread
    ):
        offsets = _cumulative_char_counts(page, _article_mask(page, boilerplate))
        for article in [
            element
            for element in widespread
            if 2 * (offsets[element.end] - offsets[element.start]) > offsets[-1]
        ]:
            widespread = [
                element for element in widespread if not article.holds(element)
            ]
    section_level = [
        element for element in recurring if not template[_subtree_key(element)]
    ]
    article = _article_mask(page, widespread + boilerplate)
    is_reprint = (
        2
        * _cumulative_char_counts(page, _within_mask(page, section_level, article))[-1]
        > _cumulative_char_counts(page, article)[-1]
    )
    return widespread if is_reprint else widespread + section_level


def _join_text(page: Page, keep_mask: Sequence[bool]) -> str:
    blocks = groupby(compress(page.runs, keep_mask), lambda run: run.block)
    return " ".join(
        " ".join("".join(run.text for run in runs) for _, runs in blocks).split()
    )


def _outside_mask(page: Page, elements: Iterable[Element]) -> list[bool]:
    """Return a mask that is true for each text run outside all of ``elements``."""
    depth_deltas = [0] * (len(page.runs) + 1)
    for element in elements:
        depth_deltas[element.start] += 1
        depth_deltas[element.end] -= 1
    return [depth == 0 for depth in accumulate(depth_deltas[:-1])]


def _within_mask(
    page: Page, elements: Iterable[Element], keep_mask: Sequence[bool]
) -> list[bool]:
    return [
        keep and not outside
        for keep, outside in zip(keep_mask, _outside_mask(page, elements))
    ]


def _cumulative_char_counts(page: Page, keep_mask: Sequence[bool]) -> list[int]:
    return list(
        accumulate(
            (len(run.text.strip()) * keep for run, keep in zip(page.runs, keep_mask)),
            initial=0,
        )
    )


def _find_boilerplate(page: Page) -> list[Element]:
    """Return the elements flagged as boilerplate, except those that wrap the main content, as some forms do."""
    offsets = _cumulative_char_counts(page, [True] * len(page.runs))
    main = next((element for element in page.elements if element.is_main), None)
    title = next((element for element in page.elements if element.tag == "h1"), None)

    def is_page_wrapper(element: Element) -> bool:
        has_most_text = (
            offsets[element.end] - offsets[element.start]
            >= _WRAPPER_SHARE * offsets[-1]
            and element.tag != "header"
        )
        has_title = (
            title
            and element.holds(title)
            and (has_most_text or element.tag == "article" or element.in_article)
        )
        return bool(has_title or main and element.holds(main))

    candidates = (element for element in page.elements if element.is_furniture)
    return [element for element in candidates if not is_page_wrapper(element)]


def _find_landmarks(page: Page, keep_mask: Sequence[bool]) -> list[Element]:
    """Return the ``<article>`` elements that still contain text, falling back to main landmarks.

    Teasers and comments often use ``<article>`` too, so articles containing the headline take precedence.
    """
    offsets = _cumulative_char_counts(page, keep_mask)
    non_empty = [
        element
        for element in page.elements
        if offsets[element.end] > offsets[element.start]
    ]
    articles = [element for element in non_empty if element.tag == "article"]
    headline = next((element for element in non_empty if element.tag == "h1"), None)
    headline_articles = [
        article for article in articles if headline and article.holds(headline)
    ]
    return (
        headline_articles
        or articles
        or [element for element in non_empty if element.is_main]
    )


def _drop_link_lists(
    page: Page, keep_mask: Sequence[bool], exempt_tags: Collection[str]
) -> list[bool]:
    """Drop blocks with a high link density. Links in ``exempt_tags`` elements count as plain text."""
    excess_link_chars: Counter[int] = Counter()
    for run in compress(page.runs, keep_mask):
        is_link = run.in_link and run.element.tag not in exempt_tags
        excess_link_chars[run.block] += len(run.text.strip()) * (
            is_link - _MAX_LINK_DENSITY
        )
    return [
        keep and excess_link_chars[run.block] <= 0
        for run, keep in zip(page.runs, keep_mask)
    ]


def _find_densest_region(page: Page, keep_mask: Sequence[bool]) -> Element:
    """Return the lowest common ancestor of the headline, the container with the most text, and similar containers.

    A block's *container* is the nearest enclosing element that also holds other blocks, skipping
    ``_LIST_TAGS``. Containers are similar if they have the same tag and classes.
    """
    blocks = [
        list(runs)
        for _, runs in groupby(
            _non_blank_run_indices(page, keep_mask), lambda i: page.runs[i].block
        )
    ]
    block_starts = [block[0] for block in blocks]
    char_counts = Counter({page.root: 0})
    for block in blocks:
        container = page.runs[block[0]].element
        while container.parent and (
            bisect_left(block_starts, container.end)
            - bisect_left(block_starts, container.start)
            < 2
            or container.tag in _LIST_TAGS
        ):
            container = container.parent
        char_counts[container] += sum(len(page.runs[i].text) for i in block)

    region = densest = char_counts.most_common(1)[0][0]
    is_identifiable = densest.classes or densest.tag == "section"
    similar = [
        container
        for container in char_counts
        if is_identifiable
        and (container.tag, container.classes) == (densest.tag, densest.classes)
    ]
    text_elements = dict.fromkeys(page.runs[i].element for i in block_starts)
    for target in (
        similar + [element for element in text_elements if element.tag == "h1"][:1]
    ):
        while not region.holds(target):
            region = region.parent
    # When end tags are missing, each paragraph is nested inside the previous one.
    while region.parent in text_elements and region.parent.tag == region.tag:
        region = region.parent
    return region


def _non_blank_run_indices(page: Page, keep_mask: Sequence[bool]) -> list[int]:
    return [
        i for i, run in enumerate(page.runs) if keep_mask[i] and not run.text.isspace()
    ]
