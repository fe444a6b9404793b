import random
from collections import Counter

import pytest

from stationlake.llm.extraction import extract_text, find_site_templates
from stationlake.llm.markup import Page
from stationlake.operators.frames import create_local_dataframe
from tests.llm.corpus import in_order, prose, rows_of

# All test pages are synthetic.
FULL_PAGE = """<!DOCTYPE html><html><head><title>A <b> title</title><style>p{}</style>
<script>var end = "</p>"; if (a < b) {}</script></head><body class="has-sidebar">
<header><h1>Site name</h1></header><nav><ul><li><a href="/">Home</a><li>About</ul></nav>
<div id="cookieNotice">We use cookies.</div><div class="page with-sidebar">
<article><header><h1>Fish &amp; chips</h1><p>By somebody</p></header>
<p title="a > b">First   <b>bold
text</b>&nbsp;&#233;&#x41;<br>more<!-- <p>no</p> --><p>Second <a href=x>link</a>.
<div class="ad-slot">Buy now</div><ul><li>One<li>Two</ul><form><label>Mail</label></form>
<p hidden>Hidden</p><section class="comments"><article><p>Nice!</p></article></section></article>
<aside><article><h2>Teaser</h2></article></aside></div><footer>&copy; Site</footer>"""


@pytest.mark.parametrize(
    ("source", "text"),
    [
        (
            FULL_PAGE,
            "Fish & chips\n\nFirst bold text éA more\n\nSecond link.\n\nOne\n\nTwo",
        ),
        (
            "<div>Menu</div><div role=main><h2>Head</h2>a < b</div><div>Other</div>",
            "Head\n\na < b",
        ),
        (
            "<div><a href=a>Home</a> <a href=b>News</a></div><p>Plain <a>text</a></p>",
            "Plain text",
        ),
        (
            "<div><h1>Title</h1><p>Most of it</div><div>A remark</div>",
            "Title\n\nMost of it",
        ),
        (
            "<div><h1>A</h1><p>Lead</div><div>Most of it</div>",
            "A\n\nLead\n\nMost of it",
        ),
        (
            "<article><h1>Title</h1>Text<div><article>A reply</article></div>",
            "Title\n\nText",
        ),
        (
            "<form><main><p>Inside a form</main><footer>no</footer></form>",
            "Inside a form",
        ),
        (
            "<table><tr><td>a<td>b<tr><td>c</table>after</p>last",
            "a\n\nb\n\nc\n\nafter\n\nlast",
        ),
        ("<p>Cut <i>off<a href='x", "Cut off"),
        ("<p>Open<!-- comment", "Open"),
        ("<![if odd]><p>&#" + "9" * 5000 + ";&bogus; &lt;p&gt;", "\ufffd&bogus; <p>"),
        ("<div>" * 20_000 + "deep" + "</span>" * 20_000, "deep"),
        ("<nav>only a menu</nav>", ""),
        (
            '<p>Keep <span class="search-highlight">these words</span> too.',
            "Keep these words too.",
        ),
        (
            '<main><h1>T</h1><div class="entry-content has-share-buttons">Body',
            "T\n\nBody",
        ),
        (
            '<main><h1>T</h1><article class="post comments-open">Body</article>',
            "T\n\nBody",
        ),
        ('<div class="layout has-sidebar"><h1>T</h1><p>Short', "T\n\nShort"),
        (
            '<div class="sidebar-layout"><h1>T</h1><p>Short<div class="ad">Buy it',
            "T\n\nShort",
        ),
        (
            "<form><nav>Menu</nav><div><p>All of the page</div></form>",
            "All of the page",
        ),
        ('<div class="header"><h1>Site</h1></div><form><label>Mail</label></form>', ""),
        (
            "<article><h1>T</h1><p>Start</article><article>End</article>",
            "T\n\nStart\n\nEnd",
        ),
        (
            "<article><h1>T</h1>Text</article><article><h2><a>Other</a></h2>Lead",
            "T\n\nText",
        ),
        ("<b><div>" + "<i>" * 100_000 + "stray" + "</b>" * 100_000, "stray"),
    ],
    ids=lambda value: value[:12],
)
def test_extracts_text_from_single_page(source, text):
    assert Page(source).text() == text


def run_extraction(spark, rows: list[tuple]) -> list[tuple]:
    pages_df = create_local_dataframe(
        spark, rows, "page_id bigint, url string, html string"
    )
    pages_df = pages_df.selectExpr("*", "1 AS host", "2 AS templates", "3 AS text")
    return rows_of(extract_text(pages_df, find_site_templates(pages_df)))


def row(page_id, url, text) -> tuple:
    return page_id, url, text, len(text)


def test_removes_boilerplate_only_on_host_where_it_repeats(spark):
    def make_html(n: int) -> str:
        greeting = f"<div data-n={n}><p>Welcome,\n{' ' * n}reader!</p></div>"
        return f"{greeting}<p>{prose(n)}</p><div>Bye</div>"

    site_rows = [(n, f"https://A.example/{n}", make_html(n)) for n in range(5)]
    other_host_row = (9, "https://b.example/", make_html(9))
    expected = [row(n, url, prose(n)) for n, url, _ in site_rows]
    expected.append(row(9, other_host_row[1], f"Welcome, reader!\n\n{prose(9)}\n\nBye"))
    assert run_extraction(spark, [*site_rows, other_host_row]) == in_order(expected)


def test_boilerplate_removal_without_semantic_tags_matches_reference_counts(spark):
    rng, sites = random.Random(2), {}
    block_probabilities = {
        prose(n, 8): probability
        for n, probability in enumerate([1, 0.8, 0.65, 0.55, 0.4, 0.1])
    }
    for host, n_pages in {"a": 3, "b": 4, "c": 5, "d": 10, "e": 40}.items():
        pages = [
            [b for b in block_probabilities if rng.random() < block_probabilities[b]]
            for _ in range(n_pages)
        ]
        for n, blocks in enumerate(pages):
            blocks.insert(rng.randint(0, len(blocks)), prose(100 + n))
        sites[f"https://{host}.example/"] = [*map(tuple, pages + pages[:1] * 9)]

    rows, expected = [], []
    for url, pages in sites.items():
        counts = Counter(block for blocks in set(pages) for block in blocks)
        for blocks in pages:
            content_blocks = (
                block
                for block in blocks
                if counts[block] < max(4, 0.6 * len(set(pages)))
            )
            expected.append(row(len(rows), url, "\n\n".join(content_blocks)))
            rows.append(
                (len(rows), url, "".join(f"<div><p>{b}</p></div>" for b in blocks))
            )
    assert run_extraction(spark, rows) == in_order(expected)


def test_preserves_duplicate_pages_shared_passages_and_common_headings(spark):
    def make_blocks(n: int) -> list[str]:
        return [prose(min(n, 10)), *["A passage in many."] * (n < 5)]

    def make_html(n: int) -> str:
        body = "".join(f"<p>{block}</p>" for block in make_blocks(n))
        return f"<article><h2>Summary</h2>{body}<div>Tell a friend</div></article>"

    rows = [(n, f"http://a.example/{n}", make_html(n)) for n in range(40)]
    expected = [
        row(n, url, "\n\n".join(["Summary", *make_blocks(n)])) for n, url, _ in rows
    ]
    assert run_extraction(spark, rows) == in_order(expected)


def test_article_at_multiple_urls_with_varying_view_count_is_not_a_template(spark):
    def make_html(n: int) -> str:
        return f"<article><h1>Title</h1><p>{prose(1)}</p><p>{n**3} views</p></article>"

    rows = [(n, f"http://a.example/{n}", make_html(n)) for n in range(6)]
    expected = [
        row(n, url, f"Title\n\n{prose(1)}\n\n{n**3} views") for n, url, _ in rows
    ]
    assert run_extraction(spark, rows) == in_order(expected)


def test_handles_edge_case_rows(spark):
    long_text = prose(1, 100_000)
    rows = [
        (1, None, "<p>\U0001f600</p>"),
        (2, "x", None),
        (None, "http://a/", ""),
        (3, "", long_text),
    ]
    expected = [
        row(*page[:2], text)
        for page, text in zip(rows, ["\U0001f600", "", "", long_text])
    ]
    assert run_extraction(spark, rows * 2) == in_order(expected * 2)
    assert run_extraction(spark, []) == []


def test_detects_template_for_each_layout_on_large_host(spark):
    def make_page_row(n: int) -> tuple:
        section = ("en", "de", "fr")[n % 3]
        html = f"<div>Greetings from the {section} desk</div><div>{prose(n, 12)}</div>"
        return n, f"https://big.example/{section}/{n}", html

    rows = [
        *map(make_page_row, range(3000)),
        (3000, "https://small.example/", make_page_row(0)[2]),
    ]
    expected = [row(n, url, prose(n, 12)) for n, url, _ in rows[:-1]]
    expected.append(row(*rows[-1][:2], f"Greetings from the en desk\n\n{prose(0, 12)}"))
    pages_df = create_local_dataframe(
        spark, rows, "page_id bigint, url string, html string"
    )
    templates = find_site_templates(pages_df)
    assert rows_of(extract_text(pages_df, templates)) == in_order(expected)
    assert rows_of(extract_text(pages_df, templates, max_listed=2)) == in_order(
        expected
    )
