"""Test that extraction keeps the full article and removes boilerplate across layouts. All pages are synthetic."""

from __future__ import annotations

import html
import re

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from feedwright.llm import queries
from feedwright.llm.html_extraction import extract_article, extract_main_text
from tests.installation import collect_sorted_rows
from tests.llm.samples import documents

FIRST_PARAGRAPH = "The river rose overnight, and by morning the lower streets were under water. Nobody was hurt, officials said."
SECOND_PARAGRAPH = "Schools stay closed until Monday. Buses run on the hill route, and the library serves as a shelter."
THIRD_PARAGRAPH = "More rain is expected, though less than last week. Sandbags are handed out at the depot, free of charge."
ARTICLE_HTML = f"<h1>Flood</h1><p>{FIRST_PARAGRAPH}</p><h2>Next</h2><p>{SECOND_PARAGRAPH}<ul><li>Boots<li>Torch</ul><p>{THIRD_PARAGRAPH}</p>"
ARTICLE_TEXT = (
    f"Flood {FIRST_PARAGRAPH} Next {SECOND_PARAGRAPH} Boots Torch {THIRD_PARAGRAPH}"
)
MENU_HTML = (
    "<ul>"
    + "".join(f"<li><a href='/{n}'>Section {n}</a></li>" for n in range(30))
    + "</ul>"
)
USER_COMMENT = "I have lived here for years, and I have never, ever seen anything like it. Stay safe, everyone! Really."
COOKIE_NOTICE = "We use cookies. By staying here, you agree."

LAYOUTS = {
    "semantic": f"""<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style><script>x="</p>"</script></head>
        <body><header><h1>Daily</h1>{MENU_HTML}</header><main><article>{ARTICLE_HTML}<footer>Filed under news.</footer></article>
        <section id="comments"><article><p>{USER_COMMENT * 9}</p></article></section></main><aside><p>{USER_COMMENT}</p></aside>
        <form><p>Sign up, today.</p><input></form><footer>{COOKIE_NOTICE}</footer>""",
    "named boxes": f"""<div class="topNav">{MENU_HTML}</div><div class="page has-sidebar"><div class="post">{ARTICLE_HTML}
        <div class="ad-slot">Buy now, pay later.</div></div><div id="sidebar"><p>{USER_COMMENT}</p></div></div>
        <div class="cookie_bar">{COOKIE_NOTICE}</div><p style="display: none">{USER_COMMENT}</p>""",
    "nameless boxes": f"""<div class="qa">{MENU_HTML}</div><div class="qb">{COOKIE_NOTICE}</div><div class="qc">
        <div class="qd">{ARTICLE_HTML}<div class="qx">Buy now, pay later.</div></div>
        <div class="qe">{f'<div class="qf"><b>Reader</b><p>{USER_COMMENT}</p></div>' * 12}</div></div><div>© Daily</div>""",
    "no classes": f"<div><div>{MENU_HTML}</div><div>{ARTICLE_HTML}</div><div><p>{COOKIE_NOTICE}</p></div></div>",
    "longer comments": f"""<div class=t><h1><a href=/>Daily</a></h1></div><div class=a>{ARTICLE_HTML}</div>
        <div class=b><div class=c><p>{USER_COMMENT * 6}</p></div></div>""",
    "comments inside": f"""<article class="comments-open">{ARTICLE_HTML}<article><p>{USER_COMMENT}</p></article>
        <section><h2>2 Comments</h2><p>{USER_COMMENT}</p></section></article>""",
    "line breaks": f"<div class=a>Flood<br>{ARTICLE_TEXT.removeprefix('Flood')}<br></div><div class=b>{COOKIE_NOTICE}</div>",
    "wrapped paragraphs": f"""<div class=s><h1>Flood</h1><div class=p><p>{FIRST_PARAGRAPH}</div><div class=h><h2>Next</h2></div>
        <div class=p><p>{SECOND_PARAGRAPH} Boots Torch</div><div class=p><p>{THIRD_PARAGRAPH}</div></div><div class=z>{COOKIE_NOTICE}</div>""",
    "table": f"""<table><tr><td colspan=2>Daily<tr><td class=l>{MENU_HTML}<td class=m>{ARTICLE_HTML}
        <tr><td class=f>{COOKIE_NOTICE}</table>""",
    "wrapped in a form": f"<form id='page'><div class='menu'>{MENU_HTML}</div><div>{ARTICLE_HTML}</div></form>",
    "headline apart": f"<div><h1>Flood</h1><div class='x'>{ARTICLE_HTML.removeprefix('<h1>Flood</h1>')}</div></div>{MENU_HTML}",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    assert extract_article(LAYOUTS[layout]) == ARTICLE_TEXT


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (
            "<p>a&amp;b &lt;i&gt; caf&#233;\n\t <b>bo</b>ld<br>on<!-- no --></p><p>x</p>",
            "a&b <i> café bold on x",
        ),
        (
            "<p>See <a href=x>this</a>, and then read on.<p>End</b></div>",
            "See this, and then read on. End",
        ),
        ("no markup, 1 < 2", "no markup, 1 < 2"),
        ("<![bogus[x]]><p>Kept.</p>", "Kept."),
        (f"{MENU_HTML}<footer>{COOKIE_NOTICE}</footer>", ""),
        ("<div>" * 20_000 + "Deep.", "Deep."),
    ],
    ids=range(6),
)
def test_decodes_entities_and_handles_malformed_html(page, text):
    assert extract_article(page) == text


TAGS = "p div li ul td tr table a h1 nav form script svg article main section br blockquote".split()


@settings(deadline=None, max_examples=300, database=None)
@given(
    st.lists(
        st.sampled_from(
            [
                *(f"<{slash}{tag}>" for tag in TAGS for slash in ("", "/")),
                "Text.",
                "<",
                "&#",
                "<!",
            ]
        )
    )
)
def test_arbitrary_tag_sequences_do_not_raise(fragments):
    text = extract_article("".join(fragments))
    assert text == " ".join(text.split())


def test_handles_null_empty_and_long_pages(spark):
    pages_df = documents(
        spark, [(1, None), (1, ""), (None, f"<p>{FIRST_PARAGRAPH}</p>" * 5000)]
    )
    assert collect_sorted_rows(
        pages_df.select("doc_id", extract_main_text("text"))
    ) == [(None, " ".join([FIRST_PARAGRAPH] * 5000)), (1, ""), (1, "")]
    assert documents(spark, []).select(extract_main_text("text")).collect() == []


def test_extracts_exact_article_text_from_sample_pages(spark, corpus_dir):
    expected = []
    for page in pq.read_table(f"{corpus_dir}/pages.parquet").to_pylist():
        article_html = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article_html)).split())
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert collect_sorted_rows(queries.extract_articles(spark, corpus_dir)) == sorted(
        expected
    )
