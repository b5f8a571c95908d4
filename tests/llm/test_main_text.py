"""Tests for main text extraction on synthetic pages with known article content."""

import html
import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from ebbwatch.llm.main_text import extract_main_text, main_blocks
from ebbwatch.llm.queries import page_articles
from ebbwatch.sources.tables import create_small_df
from tests.llm.corpus import prose
from tests.support import to_records

LINKS = "".join(
    f'<li><a href="/{word}">{word}</a>' for word in ("Home", "News, views", "About us")
)
LAYOUTS = {
    "semantic": "<header>{other}</header><nav>{links}</nav><main><article>{body}<footer>{other}</footer></article>"
    '<section id="comments"><article><p>{long}</article></section></main><aside><p>{long}</aside>',
    "named divs": '<div class="cookie-notice">{other}</div><div id="page" class="has-sidebar">'
    '<div class="postBody">{body}'
    '<div class="ad">{other}</div></div><div class="sidebar"><p>{long}</div></div><div id="footer">{other}</div>',
    "nameless divs": "<div><ul>{links}</ul></div><div><div>{body}</div></div><div>Small print.</div>",
    "table": "<table><tr><td><ul>{links}</ul><td>{body}<tr><td>Small print.</table>",
    "inner furniture": "<article>{body}<ul>{links}</ul><form>{other}<button>Send</button></form><p hidden>{other}</p>"
    '<script>document.write("<p>no</p>")</script><!-- <p>no</p> --></article>',
    "boxes with headings": "<div>{body}<div><h3>Related stories</h3><p>{other}</div></div>"
    "<div><h2>3 Comments</h2><div><p>{long}</div><div><p>{other}</div></div>",
    "wrapped in a form": "<form><nav>{links}</nav><div>{body}</div></form>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_without_boilerplate(layout):
    rng = random.Random(layout)
    for _ in range(30):
        title, paragraphs = prose(rng, 5), [
            prose(rng, rng.choice([1, 12, 90])) for _ in range(rng.randint(1, 6))
        ]
        body = f"<h1>{title}</h1>" + "".join(
            f"<p>{html.escape(text)}{rng.choice(['', '</p>'])}" for text in paragraphs
        )
        page = LAYOUTS[layout].format(
            body=body, links=LINKS, other=prose(rng, 20), long=prose(rng, 300)
        )
        head = "<html><head><title>Site</title><style>p{}</style></head><body>"
        assert main_blocks(head + page) == [title, *paragraphs]


def test_handles_inline_markup_entities_and_whitespace():
    page = "<article><p><b>Fish &amp;\n\t chips<br>&#8364;5&nbsp;each"
    page += "<p>un<i>bro</i>ken <a href=x>link</a> &lt;p&gt;</b> on"
    assert main_blocks(page) == ["Fish & chips €5 each", "unbroken link <p> on"]


def test_includes_qualifying_siblings_of_top_scoring_container():
    rng = random.Random(1)
    first, second = ([prose(rng, 80) for _ in range(count)] for count in (6, 2))
    parts = ["".join(f"<p>{text}</p>" for text in texts) for texts in (first, second)]
    page = f"<h2>Title</h2><div>{parts[0]}</div><div>Buy now</div><p>Between.</p><div>{parts[1]}</div><ul>{LINKS}</ul>"
    assert main_blocks(page) == ["Title", *first, "Between.", *second]


@pytest.mark.parametrize("form", ["<div>{}</div>", "<section><p>{}</p></section>"])
def test_extracts_paragraphs_in_separate_containers(form):
    rng = random.Random(3)
    for count in (2, 3, 8):
        texts = [prose(rng, rng.choice([25, 200])) for _ in range(count)]
        body = "".join(map(form.format, texts))
        assert (
            main_blocks(
                f"<div><ul>{LINKS}</ul></div><div>{body}</div><div>Small print.</div>"
            )
            == texts
        )
        assert (
            main_blocks(
                f'<div class="sidebar-left"><div class="entry">{body}</div></div>Small print.'
            )
            == texts
        )


def test_penalizes_containers_with_high_link_density():
    rng = random.Random(2)
    text = prose(rng, 60)
    teasers = "".join(f"<p><a href=x>{prose(rng, 30)}</a> more" for _ in range(4))
    assert main_blocks(
        f"<div><div>{teasers}</div></div><div><div><p>{text}</div></div>"
    ) == [text]


def test_handles_ties_deep_nesting_and_large_pages():
    assert main_blocks(
        "<article>First one.</article><article>Other one.</article>"
    ) == ["First one."]
    assert main_blocks("<div><b>" * 30_000 + "deep") == ["deep"]
    assert main_blocks(f"<p title='a > b'>1 < 2 &#{'9' * 5000};" + "<a " * 100_000) == [
        "1 < 2 \ufffd"
    ]
    assert (
        main_blocks("<p>Again, and again." * 50_000) == ["Again, and again."] * 50_000
    )


@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <div> </div> <li> <td> <b> </b> <a href> <svg> </svg> <![ <!-- < x".split()
        )
    )
)
def test_malformed_html_does_not_raise(fragments):
    assert all(
        block and block == block.strip() for block in main_blocks("".join(fragments))
    )


def test_returns_one_row_per_page(spark, tmp_path):
    htmls = [
        None,
        "",
        "<nav>menu</nav>",
        "<p>\N{SAXOPHONE}<p>b",
        "<p>\N{SAXOPHONE}<p>b",
    ]
    schema = {"page_id": "bigint", "url": "string", "html": "string"}
    pages_df = create_small_df(spark, ({"html": page} for page in htmls), schema)
    assert [row["text"] for row in to_records(extract_main_text(pages_df))] == [
        "",
        "",
        "",
        *["\N{SAXOPHONE}\nb"] * 2,
    ]
    pages_df.write.parquet(str(tmp_path / "pages.parquet"))
    actual = sorted(
        (row["text"], row["n_chars"])
        for row in to_records(page_articles(spark, str(tmp_path)))
    )
    assert actual == [("", 0)] * 3 + [("\N{SAXOPHONE} b", 3)] * 2
