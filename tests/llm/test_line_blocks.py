"""Tests for main-text extraction. The pages are synthetic, and some are deliberately malformed."""

import html
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from playtally.llm import jobs
from playtally.llm.line_blocks import extract_main_text, main_text
from tests.llm.corpus import (
    preserves_clashing_columns,
    sample_rows,
    with_clashing_columns,
)
from tests.support import sample_dir, make_table

FIRST_PARAGRAPH = (
    "The river rose through the night and by morning the lower fields were gone. " * 3
)
SECOND_PARAGRAPH = (
    "Nobody in the village could remember water standing that high in spring. " * 3
)
ARTICLE = "\n\n".join(
    [
        "Flood",
        FIRST_PARAGRAPH.strip(),
        "So it was.",
        SECOND_PARAGRAPH.strip(),
        "The end.",
    ]
)
BODY = (
    f"<p>{FIRST_PARAGRAPH}<p>So it <i>was</i>.</p><div class='ad'>Buy now</div>"
    f"<p>{SECOND_PARAGRAPH}</p><p>The end.</p>"
)
LINKS = "".join(f"<li><a href='/{i}'>Another story, number {i}</a>" for i in range(9))


def test_extracts_article_text_from_sample_pages(spark):
    results_by_id = {
        row.page_id: row
        for row in jobs.page_texts(spark, sample_dir("sf0.01")).collect()
    }
    for page in sample_rows("pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            html.unescape(block).split() for block in re.split("<[^>]*>", article)
        )
        text = "\n\n".join(" ".join(words) for words in blocks if words)
        assert results_by_id[page["page_id"]] == (
            page["page_id"],
            page["url"],
            text,
            len(text),
        )


@pytest.mark.parametrize(
    "page",
    [
        f"<div><ul>{LINKS}</ul></div><div>We store a little data.</div><div><h1>Flood</h1></div>"
        f"<div>{BODY}</div><div><p>Nice one!</p></div><div><ul>{LINKS}</ul></div><div>Imprint",
        f"<body class='has-sidebar'><div id='cookieBanner'>{SECOND_PARAGRAPH}</div><div><h1>Flood</h1>{BODY}"
        f"<div class='reader-comments'><p>{FIRST_PARAGRAPH * 5}</div></div><div class=sidebar>{FIRST_PARAGRAPH}</div>",
        "<header><h1>Site</h1></header><article><header><h1><a href='/'>Flood</a></h1></header>"
        f"{BODY}<aside>{FIRST_PARAGRAPH}</aside><form>Sign up</form><p hidden>x<footer>Tags</footer>"
        f"</article>{FIRST_PARAGRAPH * 5}",
        f"<form><nav>{LINKS}</nav><main><h1>Flood</h1>{BODY}<ul>{LINKS}</ul></main></form>",
        f"<main><article><h1>Flood</h1>{BODY}</article><div><p>{FIRST_PARAGRAPH * 5}</div></main>",
        f"<div><h1>Flood</h1>{BODY}</div><article><p>Also read this</article>",
    ],
    ids=["unmarked", "classes", "article", "main", "article in main", "teaser"],
)
def test_extracts_article_across_layouts(page):
    assert main_text(page) == ARTICLE


@pytest.mark.parametrize("mark", ["article", "main"])
@pytest.mark.parametrize("top", ["", "<header><h1>Site</h1></header>"])
def test_prefers_article_without_h1_over_teaser_in_semantic_tag(mark, top):
    page = f"{top}<div><h2>Flood</h2>{BODY}</div><{mark}><p>Also read this</{mark}>"
    assert main_text(page) == ARTICLE


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("plain  text", "plain text"),
        ("<p>a &amp;lt; &#x41;&#66;&nbsp;&euro; 1 < 2</p>", "a &lt; AB € 1 < 2"),
        ("<p>a<br>b<br> <br>c", "a b\n\nc"),
        ("<script>x='</p>'</script><!-- <p>no --><P title='a>b'>yes</P><style>", "yes"),
        ("<nav>only a menu</nav>", ""),
        ("</div></p><p>open<b> tags<p>cut <a href=", "open tags\n\ncut"),
        ("<p class=ad>no<p>yes", "yes"),
        ("&#" + "9" * 5_000 + ";", "�"),
    ],
    ids=range(8),
)
def test_handles_markup_edge_cases(page, text):
    assert main_text(page) == text


@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <li> <td> <tr> <div> </div> <main> <a <!-- ' = > & x".split()
        )
    )
)
def test_malformed_html_yields_normalized_blocks(fragments):
    text = main_text(" ".join(fragments))
    assert not text or all(
        block == " ".join(block.split()) != "" for block in text.split("\n\n")
    )


def test_handles_edge_case_rows(spark):
    nested_html = "<div>" * 50_000 + "<p>word</p>" * 50_000
    pages = make_table(
        spark,
        "html string, text int",
        [(None, 1), ("", 1), ("a", 1), ("a", 1), (nested_html, 1)],
    )
    result = extract_main_text(with_clashing_columns(pages))
    assert [row.text for row in result.collect()] == [
        "",
        "",
        "a",
        "a",
        "\n\n".join(["word"] * 50_000),
    ]
    assert preserves_clashing_columns(result)
    assert extract_main_text(pages.limit(0)).count() == 0
