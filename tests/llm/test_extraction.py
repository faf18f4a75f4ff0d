"""Test article extraction and boilerplate removal on synthetic sites with and without semantic markup."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from curbflow.llm import extraction, jobs
from curbflow.llm.dom import parse_page
from curbflow.llm.extraction import extract_main_text
from curbflow.llm.wrappers import Shape, SiteTemplate, match_trees
from tests.llm.corpus import (
    documents,
    prose,
    read_table_rows,
    to_sorted_tuples,
    with_clashing_columns,
)

PAGE_SCHEMA = "page_id BIGINT, url STRING, html STRING"
MENU_HTML = "<ul><li><a href=/>Home</a><li><a href=/about>About us</a></ul>"
LEGAL_HTML = f"<p>{prose(-1, 150)}</p><p>{prose(-2, 150)}</p>"

LAYOUTS = {
    "semantic": "<header><h1>Site</h1>{menu}</header><main><article><header><h1>{title}</h1></header>{body}"
    "<aside>{teaser}</aside><footer>{teaser}</footer></article><section id=comments>{comments}</section></main>"
    "<form><label>{teaser}</label></form><footer>{legal}</footer>",
    "named": "<form><div class='page with-sidebar'><div id=topNav>{menu}</div><div class=cookie-notice>{legal}</div>"
    "<div class=post><div class=entry-header><h1>{title}</h1></div><div class=entry>{body}<div class=ad>{teaser}</div>"
    "</div></div><div class=sidebar>{teaser}</div><div class=comment-list>{comments}</div></div></form>",
    "opaque": "<div class=a><h1>Site</h1>{menu}</div><div class=b><div class=c><h1>{title}</h1>{body}"
    "<p>Tell a friend about us.</p></div><div class=d><h3>More</h3><p>{teaser}</p></div></div>"
    "<div class=e>{comments}</div><div class=f>{legal}</div>",
    "bare": "<div>{menu}</div><div><h1>{title}</h1></div><div>{body}</div><div>{teaser}</div><div>{legal}</div>",
    "table": "<table><tr><td>{menu}<td><h1>{title}</h1>{body}<td>{teaser}<tr><td>{legal}</table>",
    "flat": "<p>Welcome to the site</p>{menu}<h1>{title}</h1>{body}<hr>{legal}",
}


def make_page_and_article(layout: str, page_id: int) -> tuple[str, str]:
    title, paragraphs = prose(1000 + page_id, 5), [
        prose(100 * page_id + i, 30) for i in range(10, 12 + page_id % 4)
    ]
    body = "".join(f"<p>{paragraph}</p>" for paragraph in paragraphs)
    if page_id % 3 == 1:
        body = f"<blockquote>Quote {page_id}</blockquote><h2>Background</h2><ul><li>Point {page_id}</ul>{body}"
        paragraphs = [f"Quote {page_id}", "Background", f"Point {page_id}", *paragraphs]
    comments = "".join(
        f"<div><p>{prose(5000 + 10 * page_id + i, 20)}</p></div>"
        for i in range(page_id % 5)
    )
    boilerplate = {
        "menu": MENU_HTML,
        "legal": LEGAL_HTML,
        "teaser": prose(2000 + page_id, 12),
        "comments": comments,
    }
    return LAYOUTS[layout].format(title=title, body=body, **boilerplate), "\n".join(
        [title, *paragraphs]
    )


def extract_main_texts(*pages: str) -> list[str]:
    trees = list(map(parse_page, pages))
    return list(map(SiteTemplate(trees).main_text, trees))


def test_tree_matching_preserves_order_and_depth():
    def make_tree(label, *children):
        return Shape(
            label,
            tuple(
                make_tree(child) if isinstance(child, str) else child
                for child in children
            ),
        )

    left = make_tree("r", make_tree("a", "x", "y"), "b", make_tree("c", "d"))
    right = make_tree("r", "b", make_tree("a", "x", "z", "y"), "d", "c")
    assert match_trees(left, right) == (
        5,
        {1: (0, {0: (0, {}), 2: (1, {})}), 3: (2, {})},
    )
    assert match_trees(left, make_tree("s", "b")) == (0, {})


@pytest.mark.parametrize("count", [97, 128, 5000])
def test_tree_matching_aligns_all_children_of_wide_node(count):
    children = tuple(Shape(str(i), ()) for i in range(count))
    padding = (Shape("extra", ()),) * 200
    expected = {200 + i: (i, {}) for i in range(count)}
    assert match_trees(
        Shape("r", children), Shape("r", padding + children + padding)
    ) == (count + 1, expected)


def test_removes_boilerplate_inside_long_articles():
    pages, articles = [], []
    for page_id in range(4):
        sections = [
            (f"Part {i} of {page_id}", prose(1000 * page_id + i, 10))
            for i in range(120 + page_id)
        ]
        blocks = [
            f"<h2>{heading}</h2><p>{paragraph}</p>" for heading, paragraph in sections
        ]
        blocks.insert(60, "<div class=x>Tell a friend about us.</div>")
        pages.append(f"<div>{''.join(blocks)}</div>")
        articles.append("\n".join(map("\n".join, sections)))
    assert extract_main_texts(*pages) == articles


@pytest.mark.parametrize("layout", LAYOUTS)
@pytest.mark.parametrize("count", [2, 3, 5, 20])
def test_extracts_articles_without_boilerplate(layout, count):
    pages, articles = zip(
        *(make_page_and_article(layout, page_id) for page_id in range(count))
    )
    assert extract_main_texts(*pages) == list(articles)


def test_handles_host_with_multiple_layouts():
    pages, articles = zip(
        *(
            make_page_and_article(
                ("semantic", "opaque", "table")[page_id // 6], page_id
            )
            for page_id in range(18)
        )
    )
    assert extract_main_texts(*pages) == list(articles)


def test_duplicate_articles_are_not_treated_as_boilerplate():
    page, article = make_page_and_article("semantic", 1)
    assert (
        extract_main_texts(*(f"<div class=ad>Offer {i}</div>{page}" for i in range(5)))
        == [article] * 5
    )


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (
            "<title>T</title><p> a&amp;b\n &lt;c&gt;&nbsp;&#233;&#x1F600; <i>d</i>e <a href=x>f</a></p>",
            "a&b <c> é😀 de f",
        ),
        (
            "<p><b>one<br><p>two</b></i></div>three<script>'</p>'</script><style>p{}</style><!-- x -->",
            "one\ntwo\nthree",
        ),
        (
            "<p>seen<span hidden><span>not</span> this</span><button>Go</p><div style='display: none'>no</div>",
            "seen",
        ),
        (
            "<article><table><tr><th>a<th>b<tr><td>1<td>2</table><pre>x\n  y</pre></article>",
            "a\nb\n1\n2\nx y",
        ),
        (
            "<div class=part><p>first half</div><div class=ad>buy</div><div class=part><h2>end</h2></div>",
            "first half\nend",
        ),
        ("<nav>menu<main><p>text</main>", "text"),
        ("<nav>only a menu</nav>", ""),
        ("no markup < at all", "no markup < at all"),
        ("&#" + "9" * 5000 + ";", "�"),
        ("<div>" * 5000 + "deep", "deep"),
    ],
    ids=range(10),
)
def test_extracts_text_from_single_page(page, text):
    assert extract_main_texts(page) == [text]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(
            st.sampled_from(
                "<p> </p> <div> </div> <li> <td> <a> <h1> <nav> <![ <!-- < & a b".split()
            )
        ),
        min_size=1,
    )
)
def test_handles_malformed_html(pages):
    assert all(
        line == line.strip() != ""
        for text in extract_main_texts(*map("".join, pages))
        for line in text.splitlines()
    )


def test_job_extracts_exact_article_text(spark, sample_dir):
    def extract_article(page):
        blocks = re.split(
            r"<[^>]*>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        return "\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )

    expected = [
        (row["page_id"], row["url"], extract_article(row["html"]))
        for row in read_table_rows(sample_dir, "pages")
    ]
    assert to_sorted_tuples(jobs.page_articles(spark, sample_dir)) == to_sorted_tuples(
        (*row, len(row[2])) for row in expected
    )


def test_handles_large_host_and_edge_case_rows(spark, monkeypatch):
    monkeypatch.setattr(extraction, "COHORT_PAGES", 16)
    cases = [
        (
            page_id,
            f"https://Big.test/{page_id}",
            *make_page_and_article("opaque", page_id),
        )
        for page_id in range(100)
    ]
    for page_id in (200, 201):
        blocks = [f"Block {i} of {page_id}" for i in range(6000)]
        long_body = "".join(
            f"<h2>{block}</h2>" if i % 2 else f"<p>{block}</p>"
            for i, block in enumerate(blocks)
        )
        cases.append(
            (
                page_id,
                "http://long.test/",
                f"<div>{long_body}<div>The imprint</div></div>",
                "\n".join(blocks),
            )
        )
    cases += [
        cases[0],
        (None, None, "<p>😀</p>", "😀"),
        (300, "", None, ""),
        (301, "https://big.test/", "", ""),
    ]
    pages_df = with_clashing_columns(
        documents(spark, [case[:3] for case in cases], PAGE_SCHEMA)
    )
    assert to_sorted_tuples(extract_main_text(pages_df)) == to_sorted_tuples(
        (*key, text, len(text)) for *key, _, text in cases
    )
    assert extract_main_text(documents(spark, [], PAGE_SCHEMA)).collect() == []
