"""Tests that articles embedded in synthetic HTML pages are extracted exactly."""

import html
from random import Random

import pytest

from tests.helpers import make_frame, rows
from tests.llm.corpus import collect_sorted_by_id, random_text
from tickhouse.llm.html_extraction import extract_main_text, main_text, site_templates

PAGES_SCHEMA = "page_id long, url string, html string"


@pytest.fixture
def extract(spark):
    """Return a function that extracts the main text from each (url, html) record."""

    def run(records: list[tuple]) -> list[str]:
        pages = make_frame(
            spark, PAGES_SCHEMA, [(n, *record) for n, record in enumerate(records)]
        )
        actual = collect_sorted_by_id(
            extract_main_text(pages, site_templates(pages)), "page_id"
        )
        assert [row["n_chars"] for row in actual] == [
            len(row["text"]) for row in actual
        ]
        return [row["text"] for row in actual]

    return run


def _page_without_semantic_markup(blocks: list[str], page_number: int) -> str:
    """Build a page whose markup does not distinguish the template from the article."""
    article = "".join(f"<div>{html.escape(block)}</div>" for block in blocks)
    return (
        f'<div class="x{page_number}"><div>Home</div>{" " * page_number}<div>About <b>us</b></div></div>'
        f"<div>{article}<div>Tell a friend</div></div><div>Made by nobody</div>"
    )


@pytest.mark.parametrize(
    "source, expected",
    [
        ("", ""),
        ("plain\n text", "plain text"),
        (
            "<p>a<b>b</b> &amp;lt; &#x1F600;&eacute; 1 < 2<br>c<P>d",
            "ab &lt; 😀é 1 < 2 c\n\nd",
        ),
        (
            "<p>a</p>b<hr>c<ul><li>d<li>e</ul><table><tr><td>f<td>g",
            "a\n\nb\n\nc\n\nd\n\ne\n\nf\n\ng",
        ),
        ('<title>t</title><script>"</p>"</script><style>p{}</style>x', "x"),
        ('<!-- <p>c --><p title="a>b">x', "x"),
        ("<p>x<script>never closed <p>y", "x"),
        ("<b><p>x</b>y</p></div></span>z", "xy\n\nz"),
        (
            "<header>h</header><nav>n</nav><p>x</p><aside>a</aside><form>f</form><footer>f",
            "x",
        ),
        (
            '<p>x<span class="top-ad">buy</span></p><div id=cookieNotice>c</div><p hidden>h',
            "x",
        ),
        ('<p class="lead reader">x</p><div class="address-book">y</div>', "x\n\ny"),
        (
            "<p>o</p><article><header><h1>T</h1></header>x<footer>f</footer></article>",
            "T\n\nx",
        ),
        (
            '<article><h1>T</h1></article><div id="comments"><article>a long reply</article></div>',
            "T",
        ),
        (
            '<form><div class="with-sidebar"><h1>T</h1>text<div class="sidebar">s</div>',
            "T\n\ntext",
        ),
        (
            "<main><h1>T</h1><article>the text</article></main><div>o</div>",
            "T\n\nthe text",
        ),
        (
            "<div><a>A</a> | <a>B</a></div><p>See <a>this</a> or even <a>that</a>",
            "See this or even that",
        ),
        ("<p>&#" + "9" * 5_000 + ";", "\ufffd"),
        ("<div>" * 20_000 + "deep" + "</span>" * 20_000, "deep"),
    ],
    ids=lambda value: value[:30],
)
def test_extracts_main_text_from_single_page(source, expected):
    assert main_text(source) == expected


@pytest.mark.parametrize("broadcast", ["10m", "-1"])
def test_removes_recurring_subtrees_only_within_same_host(extract, settings, broadcast):
    settings({"spark.sql.autoBroadcastJoinThreshold": broadcast})
    rng = Random(12)
    articles = [
        [random_text(rng, 20), f"<{n}> & more"] + ["A refrain"] * (n % 4 == 0)
        for n in range(40)
    ]
    articles[0].append(random_text(rng, 100_000))
    urls = [
        "https://a.example/x?y",
        "http://A.Example:8080/#z",
        "//kim@a.example",
        "a.example/p",
    ]
    records = [
        (urls[n % 4], _page_without_semantic_markup(blocks, n))
        for n, blocks in enumerate(articles)
    ]
    records += [
        (url, "<div>Tell a friend</div>") for url in ("https://b.example/", None, "")
    ]
    assert (
        extract(records)
        == ["\n\n".join(blocks) for blocks in articles] + ["Tell a friend"] * 3
    )


def test_article_on_duplicate_pages_is_not_treated_as_template(extract):
    articles = [["often mirrored"]] * 20 + [["second"], ["third"]]
    records = [
        (f"http://a.example/{n}", _page_without_semantic_markup(a, n))
        for n, a in enumerate(articles)
    ]
    assert extract([*records, ("http://a.example/", None)]) == [
        a[0] for a in articles
    ] + [""]


def test_removes_blocks_inside_article_tag_only_if_on_nearly_all_pages(extract):
    def make_page(page_number: int) -> str:
        shared_block = "<p>A refrain" if page_number < 6 else ""
        return f"<article><h1>Title {page_number}</h1>{shared_block}<p>Tell a friend</article>"

    actual = extract(
        [("http://a.example/", make_page(page_number)) for page_number in range(10)]
    )
    assert actual == [f"Title {n}" + "\n\nA refrain" * (n < 6) for n in range(10)]


def test_preserves_article_republished_with_different_ads(extract):
    pages = [
        f'<div class="ad">{n}</div><article><h1>T</h1><p>x</article>' for n in range(10)
    ]
    assert extract([("http://a.example/", page) for page in pages]) == ["T\n\nx"] * 10


def test_counts_each_subtree_once_per_page(spark):
    sources = ["<p>a<p>a<p>a<p>b", "<p>b<p>c", "<p>d", "<p>b<p>e"]
    pages = make_frame(
        spark, PAGES_SCHEMA, [(0, "http://a.example", source) for source in sources]
    )
    assert rows(site_templates(pages, min_share=0), "host", "share") == [
        ("a.example", 0.5)
    ]


def _section_page(section: int, article: str) -> str:
    return f"<div>Menu {section}</div><div>{article}<div>Notice {section}</div></div>"


@pytest.mark.parametrize("broadcast", ["10m", "-1"])
def test_removes_template_from_every_section_of_large_host(
    extract, settings, broadcast
):
    settings({"spark.sql.autoBroadcastJoinThreshold": broadcast})
    pages = [_section_page(n % 20, f"<div>Story {n}</div>") for n in range(300)]
    pages += [f"<article><h1>Title {n}</h1><p>A refrain</article>" for n in range(20)]
    records = [("http://a.example/", page) for page in pages] + [
        ("http://b.example/", pages[0])
    ]
    expected = [f"Story {n}" for n in range(300)] + [
        f"Title {n}\n\nA refrain" for n in range(20)
    ]
    actual = extract(records)
    assert sum("Menu" in text for text in actual[:300]) == 0
    assert actual == [*expected, "Menu 0\n\nStory 0\n\nNotice 0"]


def test_preserves_article_republished_within_section(extract):
    articles = [f"<div>Story {n}</div>" for n in range(100)]
    articles += [f'<div class="ad">{n}</div><div>Often told</div>' for n in range(15)]
    articles += [
        f'<div class="ad">{n}</div><h1>T</h1><main>{"x" * 50}</main>' for n in range(15)
    ]
    actual = extract(
        [("a.example", _section_page(n % 5, a)) for n, a in enumerate(articles)]
    )
    assert actual[99:] == ["Story 99"] + ["Often told"] * 15 + ["T\n\n" + "x" * 50] * 15


def test_removes_template_from_small_sections(extract):
    sections = [size for size in range(2, 11) for _ in range(size)]
    pages = [
        _section_page(size, f"<p>Story {n}</p>") for n, size in enumerate(sections)
    ]
    actual = extract([("a.example", page) for page in pages])
    assert actual == [f"Story {n}" for n in range(len(pages))]


def test_keeps_shared_lines_and_removes_section_notice_without_semantic_markup(extract):
    articles = [[f"Opening {n}", f"Ending {n}"] for n in range(200)]
    for n, blocks in enumerate(articles[:15]):
        blocks.insert(n % 3, "A much quoted line")
    pages = [
        f"<div>Menu {n % 4}</div><div><p>{'<p>'.join(blocks)}<p>Notice {n % 4}</div>"
        for n, blocks in enumerate(articles)
    ]
    actual = extract([("a.example", page) for page in pages])
    assert actual == ["\n\n".join(blocks) for blocks in articles]


def test_preserves_headline_and_shared_text_across_article_revisions(extract):
    story = "A story that was corrected twice"
    pages = [
        f"<div>Seen {n}</div><div><h1>T</h1><p>{story}<p>Note {n}</div>"
        for n in range(3)
    ]
    pages += [f"<h1>T</h1><main><p>{story}<p>Note {n}</main>" for n in range(3, 6)]
    pages += [f"<p>Other {n}" for n in range(30)]
    actual = extract([("a.example", page) for page in pages])
    assert all(actual[n].endswith(f"T\n\n{story}\n\nNote {n}") for n in range(6))
