"""Extract the main text of web pages by removing template content shared across a host's pages."""

import re
from collections.abc import Collection, Iterable, Iterator, Mapping
from itertools import accumulate, groupby
from math import isclose

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickhouse.functions.columns import evaluate_once
from tickhouse.llm.documents import (
    apply_text_udf,
    on_all_cores,
    spread_join,
    stored,
    text_or_empty,
)
from tickhouse.llm.html_tree import BLOCKS, Element, Page
from tickhouse.llm.sparse_joins import bloom_prefilter, sparse_join

# In an unmarked article, a block resembling the body text is kept if on at most this many pages.
REFRAIN_PAGES = 10

_CONTENT_TAGS = frozenset(
    "blockquote caption dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 li ol p pre table tbody td "
    "tfoot th thead tr ul".split()
)
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer label menu nav object select svg video".split()
)
# Words in a class, id or role attribute that indicate boilerplate.
_BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts banner breadcrumb breadcrumbs "
    "complementary consent contentinfo cookie cookies dialog footer masthead menu modal nav navbar "
    "navigation newsletter notice pager pagination popup promo related share sharing sidebar "
    "social sponsor sponsored subscribe toolbar widget".split()
)
_COMMENT_WORDS = frozenset("comment comments commentlist replies respond".split())
_ATTRIBUTE = re.compile(r"""([^\s=]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


def site_templates(
    pages: DataFrame, min_share: float = 0.35, min_pages: int = 2
) -> DataFrame:
    """Find the subtrees that recur across the pages of each host.

    Returns ``host``, ``fingerprint``, ``pages``, ``share`` and ``is_wide``. ``share`` is the number
    of pages containing the subtree, minus one, divided by the host's page count, so a single-page
    host has no templates. A template is site-wide if its share is at least ``min_share``. Below
    that, a subtree on at least ``min_pages`` pages is a section template (specific to a section,
    language or layout), regardless of host size.

    Pages with identical text are deduplicated, and pages whose ``url`` has no host are dropped.
    Counts are partially aggregated before the shuffle, so a large host does not cause skew.
    """
    host_pages = on_all_cores(pages.select(_host(), "html")).filter(F.col("host") != "")
    subtrees = _subtree_fingerprints().alias("subtrees")
    page_subtrees = stored(
        host_pages.select("host", subtrees).distinct(), "page-outlines"
    )

    occurrences = page_subtrees.select(
        "host", F.explode("subtrees").alias("fingerprint")
    )
    recurring = occurrences.groupBy("host", "fingerprint").count().filter("count > 1")
    page_counts = page_subtrees.groupBy("host").agg(F.count("*").alias("pages"))
    share = ((F.col("count") - 1) / F.col("pages")).alias("share")
    return (
        spread_join(recurring, page_counts, "host")
        .select("host", "fingerprint", F.col("count").alias("pages"), share)
        .withColumn("is_wide", F.col("share") >= min_share)
        .filter(F.col("is_wide") | (F.col("pages") >= min_pages))
    )


def extract_main_text(
    pages: DataFrame, templates: DataFrame, article_share: float = 0.8
) -> DataFrame:
    """Return each page's main text: ``page_id``, ``url``, ``text`` and ``n_chars`` (code points).

    Subtrees matching the host's ``templates`` are removed. Inside an element marked up as the
    article, removal requires a ``share`` of at least ``article_share``, since article content can
    repeat too. Page-specific boilerplate such as ads and comments, and boilerplate on hosts with
    too few pages, is detected by tag, class, id, role or link density.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    by two newlines. A null or textless page yields an empty string. Pages are shuffled only if the
    templates are too large to broadcast, in which case large hosts are salted.
    """
    templates = stored(templates, "recurring-subtrees")
    frequent = F.when(F.col("share") >= article_share, F.col("fingerprint"))
    per_host = (
        templates.filter("is_wide")
        .groupBy("host")
        .agg(
            F.collect_list("fingerprint").alias("recurring"),
            F.collect_list(frequent).alias("firm"),
        )
    )

    def extract(
        sources: pa.Array, recurring: pa.Array, frequent: pa.Array, sections: pa.Array
    ) -> pa.Array:
        rows = (
            [value.as_py() for value in row]
            for row in zip(sources, recurring, frequent, sections)
        )
        texts = (
            main_text(
                source,
                set(recurring_hashes or ()),
                set(frequent_hashes or ()),
                dict(section_counts or ()),
            )
            for source, recurring_hashes, frequent_hashes, section_counts in rows
        )
        return pa.array(texts, pa.string())

    page_key = F.concat_ws(":", _host(), F.hex(F.xxhash64(text_or_empty("html"))))
    keyed_pages = on_all_cores(pages.select("page_id", "url", "html")).select(
        "*", _host(), evaluate_once(key=page_key)
    )
    per_page = _section_templates(keyed_pages, templates.filter(~F.col("is_wide")))
    with_templates = spread_join(
        keyed_pages, stored(per_host, "site-templates"), "host", "left"
    )
    text = F.arrow_udf(extract, "string")(
        text_or_empty("html"), "recurring", "firm", "sectional"
    )
    return (
        sparse_join(with_templates, per_page, "key", "left")
        .select("page_id", "url", text.alias("text"))
        .withColumn("n_chars", F.length("text").cast("long"))
    )


def main_text(
    source: str,
    recurring_hashes: Collection[int] = (),
    frequent_hashes: Collection[int] = (),
    section_counts: Mapping[int, int] | None = None,
) -> str:
    """Return the text of one page with templates and other boilerplate removed.

    ``recurring_hashes`` holds the fingerprints of site-wide templates, and ``frequent_hashes``
    those common enough to be removed inside the article too. ``section_counts`` maps the
    fingerprint of each section template to its page count.
    """
    page = Page(source.removeprefix("\ufeff"))
    hints = {element: _markup_hints(element) for element in page.elements}
    headlines = [e for e in page.elements if e.tag == "h1"]
    candidates = [e for e in page.elements if hints[e] & {"<article>", "<main>"}]
    boilerplate = list(_find_boilerplate(page, hints, headlines, candidates))

    cleaned = _remove_element_text(page.pieces, boilerplate)
    chars = _Tally(map(_count_chars, cleaned))
    h1_chars = _Tally.of(headlines, cleaned)
    article = max(
        (
            e
            for e in candidates
            if h1_chars.within(e) or 2 * chars.within(e) > chars.total
        ),
        key=lambda e: (
            h1_chars.within(e) > 0,
            "<article>" in hints[e],
            chars.within(e),
        ),
        default=None,
    )

    def is_outside_article(element: Element) -> bool:
        return article is None or not (article.holds(element) or element.holds(article))

    def is_template(element: Element) -> bool:
        if is_outside_article(element):
            return element.fingerprint in recurring_hashes
        # An article that recurs in full is a republished copy, so keep it intact.
        is_removable = (
            not element.holds(article) and article.fingerprint not in recurring_hashes
        )
        return is_removable and element.fingerprint in frequent_hashes

    pieces = _remove_element_text(cleaned, filter(is_template, page.elements))
    if section_counts:
        outside = filter(is_outside_article, page.elements)
        page_counts = {
            e: section_counts[e.fingerprint]
            for e in outside
            if e.fingerprint in section_counts
        }
        if article is None:
            pieces = _remove_element_text(
                pieces,
                _find_section_template_elements(page, pieces, page_counts, h1_chars),
            )
        else:
            n_copies = section_counts.get(article.fingerprint, 1)
            without_h1 = (e for e in page_counts if not h1_chars.within(e))
            pieces = _remove_element_text(
                pieces, (e for e in without_h1 if page_counts[e] > n_copies)
            )
    if article is None:
        pieces = _remove_element_text(pieces, _find_link_lists(page, pieces))
    else:
        peers = [
            e for e in candidates if hints[e] & hints[article] & {"<article>", "<main>"}
        ]
        depths = _nesting_depths(
            peers if h1_chars.within(article) else peers + headlines, len(pieces)
        )
        pieces = [piece if depth else None for piece, depth in zip(pieces, depths)]

    blocks = (
        "".join(run)
        for is_text, run in groupby(pieces, lambda p: p is not None)
        if is_text
    )
    return "\n\n".join(filter(None, (" ".join(block.split()) for block in blocks)))


def _subtree_fingerprints() -> Column:
    def compute_fingerprints(sources: pa.Array) -> pa.Array:
        per_page = (
            {e.fingerprint for e in Page(source).elements}
            for source in sources.to_pylist()
        )
        return pa.array(
            [sorted(hashes - {None}) for hashes in per_page], pa.list_(pa.int64())
        )

    return apply_text_udf(compute_fingerprints, "array<long>", "html")


def _section_templates(keyed_pages: DataFrame, templates: DataFrame) -> DataFrame:
    """Return, per page ``key``, a ``sectional`` map of matching fingerprints to page counts.

    Unlike site-wide templates, the number of section templates grows with host size, so each page
    receives only those it contains.
    """
    subtree = F.xxhash64("host", "fingerprint").alias("subtree")
    lookup = templates.select(subtree, "fingerprint", "pages")
    page_subtrees = (
        bloom_prefilter(keyed_pages, templates, "host")
        .select("key", "host", F.explode(_subtree_fingerprints()).alias("fingerprint"))
        .select("key", subtree)
    )
    candidates = stored(
        bloom_prefilter(page_subtrees, lookup, "subtree"), "page-subtrees"
    )
    counts = F.map_from_entries(F.collect_set(F.struct("fingerprint", "pages"))).alias(
        "sectional"
    )
    per_page = spread_join(candidates, lookup, "subtree").groupBy("key").agg(counts)
    return stored(per_page, "section-templates")


def _find_section_template_elements(
    page: Page,
    pieces: list[str | None],
    page_counts: dict[Element, int],
    h1_chars: "_Tally",
) -> Iterator[Element]:
    """Yield the elements in ``page_counts`` that are templates, for a page without article markup.

    The article is inferred as the innermost group of blocks containing most of the page-specific
    text, or the headline and most of all text. Anything that recurs outside it is a template.
    Inside it, blocks resembling the body text must appear on more than ``REFRAIN_PAGES`` pages.
    Prose is removed only from the start or end of the article, and only if there is no text outside
    the article or an outside template has a similar page count.
    """
    prose = _remove_element_text(pieces, _find_link_lists(page, pieces))
    n_copies = _count_article_copies(prose, page_counts)
    repeated = [e for e in page_counts if page_counts[e] > n_copies]
    chars = _Tally(map(_count_chars, prose))
    unique_text = _Tally(map(_count_chars, _remove_element_text(prose, repeated)))
    boundaries = _Tally(piece is None for piece in pieces)

    def is_body(element: Element) -> bool:
        is_titled_body = (
            h1_chars.within(element) > 0 and 2 * chars.within(element) > chars.total
        )
        return boundaries.within(element) > 2 and (
            is_titled_body or 2 * unique_text.within(element) > unique_text.total
        )

    body = next(filter(is_body, page.elements), page.elements[-1])
    leaves = (e for e in page.elements if body.holds(e) and boundaries.within(e) == 2)
    body_tags = {e.tag for e in leaves if unique_text.within(e)}
    section_sizes = {
        page_counts[e]
        for e in repeated
        if not body.holds(e) and page_counts[e] > REFRAIN_PAGES
    }
    is_body_only = chars.within(body) == chars.total
    for element in repeated:
        if not body.holds(element):
            is_template = not element.holds(body)
        elif page_counts[element] <= page_counts.get(body, 1):
            is_template = False
        elif element.tag in _CONTENT_TAGS:
            is_mid_body = (
                0
                < unique_text.before(element) - unique_text.before(body)
                < unique_text.within(body)
            )
            fits_layout = is_body_only or any(
                isclose(n, page_counts[element], rel_tol=0.2) for n in section_sizes
            )
            is_template = (
                page_counts[element] > REFRAIN_PAGES and fits_layout and not is_mid_body
            )
        else:
            is_template = (
                page_counts[element] > REFRAIN_PAGES or element.tag not in body_tags
            )
        if is_template:
            yield element


def _count_article_copies(
    prose: list[str | None], page_counts: dict[Element, int]
) -> int:
    """Return the number of pages on which an unmarked article appears.

    A page with no unique text is treated as a republished copy, and its least frequent content as
    the article.
    """
    for count in sorted({1, *page_counts.values()}):
        if any(
            map(
                _count_chars,
                _remove_element_text(
                    prose, (e for e in page_counts if page_counts[e] > count)
                ),
            )
        ):
            return count
    return 1


def _host() -> Column:
    authority = (
        r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:\s]*)"
    )
    return F.lower(F.regexp_extract(text_or_empty("url"), authority, 1)).alias("host")


def _markup_hints(element: Element) -> set[str]:
    """Return an element's hints: ``<tag>``, ``<role>``, ``<hidden>`` and class/id/role words."""
    hints = {f"<{element.tag}>"}
    for name, value in _ATTRIBUTE.findall(element.attributes):
        name, value = name.lower(), value.strip("\"'")
        if name in ("class", "id", "role"):
            hints.update(
                word.lower() for word in re.findall(r"[A-Z]?[a-z0-9]+|[A-Z]+", value)
            )
        if name == "role":
            hints.add(f"<{value}>")
        if name == "hidden" or (name == "style" and _HIDDEN_STYLE.search(value)):
            hints.add("<hidden>")
    return hints


def _find_boilerplate(
    page: Page,
    hints: dict[Element, set[str]],
    headlines: list[Element],
    articles: list[Element],
) -> Iterator[Element]:
    chars = _Tally(map(_count_chars, page.pieces))
    h1_chars = _Tally.of(headlines, page.pieces)
    article_chars = _Tally.of(articles, page.pieces)
    depths = _nesting_depths(articles, len(page.pieces) + 1)
    for element, element_hints in hints.items():
        is_nested = (
            element.start > 0
            and depths[element.start - 1] > 0
            and depths[element.end] > 0
        )
        if element.tag in _BOILERPLATE_TAGS or "<hidden>" in element_hints:
            yield element
        elif (
            element_hints & _BOILERPLATE_WORDS
            or element_hints & _COMMENT_WORDS
            or element.tag == "form"
        ):
            # Some layouts wrap the whole article in a form or an element with a boilerplate name.
            has_most_text = 2 * chars.within(element) > chars.total
            has_article = article_chars.within(element) > 0 and not is_nested
            if h1_chars.within(element):
                wraps_article = has_most_text or article_chars.within(element) > 0
            else:
                wraps_article = (
                    has_most_text and has_article and not element_hints & _COMMENT_WORDS
                )
            if not wraps_article:
                yield element
        elif element_hints & {"<header>", "header"} and not article_chars.within(
            element
        ):
            yield element


def _find_link_lists(page: Page, pieces: list[str | None]) -> list[Element]:
    """Return blocks that contain multiple links and almost no other text."""
    links = [element for element in page.elements if element.tag == "a"]
    starts = {link.start for link in links}
    link_counts = _Tally(index in starts for index in range(len(pieces)))
    chars = _Tally(map(_count_chars, pieces))
    link_chars = _Tally.of(links, pieces)
    blocks = (e for e in page.elements if e.tag in BLOCKS and link_counts.within(e) > 1)
    return [
        e
        for e in blocks
        if chars.within(e) - link_chars.within(e) <= 2 * link_counts.within(e)
    ]


class _Tally:
    """Prefix sums of per-piece values, for constant-time range sums over any element."""

    def __init__(self, values: Iterable[int]):
        self._before = [0, *accumulate(values)]
        self.total = self._before[-1]

    @classmethod
    def of(cls, elements: list[Element], pieces: list[str | None]) -> "_Tally":
        """Build prefix sums that count only the characters inside any of ``elements``."""
        depths = _nesting_depths(elements, len(pieces))
        return cls(
            _count_chars(piece) if depth else 0 for piece, depth in zip(pieces, depths)
        )

    def before(self, element: Element) -> int:
        return self._before[element.start]

    def within(self, element: Element) -> int:
        return self._before[element.end] - self._before[element.start]


def _count_chars(piece: str | None) -> int:
    return len(piece.strip()) if piece else 0


def _nesting_depths(elements: Iterable[Element], n_pieces: int) -> list[int]:
    """Return the number of ``elements`` that enclose each piece."""
    deltas = [0] * (n_pieces + 1)
    for element in elements:
        deltas[element.start] += 1
        deltas[element.end] -= 1
    return list(accumulate(deltas[:n_pieces]))


def _remove_element_text(
    pieces: list[str | None], elements: Iterable[Element]
) -> list[str | None]:
    depths = _nesting_depths(elements, len(pieces))
    return [piece and "" if depth else piece for piece, depth in zip(pieces, depths)]
