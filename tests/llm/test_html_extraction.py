"""Tests for main-text extraction on synthetic pages with different layouts."""

import pytest
from hypothesis import given
from hypothesis import strategies as st

from rollbook.llm.html_extraction import extract_main_text, main_text
from tests.support import make_dataframe, collect_rows

FIRST_PARAGRAPH = "The council met on Monday, and after a long debate, it agreed to repair the old bridge."
SECOND_PARAGRAPH = "Work starts in May. Until then, the ferry will run twice an hour, weather permitting."
THIRD_PARAGRAPH = "Residents, who had waited for years, welcomed the news; some, however, doubt the budget."
ARTICLE = f"<h1>Bridge saved</h1><p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p><p>Good.</p><p>{THIRD_PARAGRAPH}</p>"
EXPECTED = ["Bridge saved", FIRST_PARAGRAPH, SECOND_PARAGRAPH, "Good.", THIRD_PARAGRAPH]
MENU = "".join(
    f"<li><a href='/{name}'>{name}</a>" for name in ("Home", "News", "Sport")
)
COMMENT = "<p>I crossed it daily, for ten years, and never, not once, did I feel safe on it.</p>"
TEASER = f"<article><h3><a href=/ferry>The ferry</a></h3>{COMMENT}</article>"


def make_comment_thread(tag: str, num_comments: int) -> str:
    comments = (
        f"<{tag} class=g><div class=h>Jo {n}</div>{COMMENT}</{tag}>"
        for n in range(num_comments)
    )
    return f"<div class=q><h2>Your thoughts</h2>{''.join(comments)}</div>"


def make_article_with_insert(insert: str) -> str:
    return f"<article>{ARTICLE}</article>".replace("<p>Good.", f"{insert}<p>Good.")


PAGES = {
    "comments as articles in the article": f"<article>{ARTICLE}{make_comment_thread('article', 1)}</article>",
    "unnamed comments in the article": f"<article>{ARTICLE}{make_comment_thread('div', 5)}</article>",
    "unnamed comments in the same division": f"<div class=x>{ARTICLE}{make_comment_thread('div', 5)}</div>",
    "only the comments are articles": f"<div class=x>{ARTICLE}</div>{make_comment_thread('article', 8)}",
    "only the teasers are articles": f"<div class=x>{ARTICLE}</div><div>{TEASER * 4}</div>",
    "an advert in a span": make_article_with_insert(
        "<span class=ad><b>Buy shoes,</b> now!</span>"
    ),
    "an advert in a custom element": make_article_with_insert(
        "<site-ad><p>Buy shoes, now!</p></site-ad>"
    ),
    "an unnamed advert": make_article_with_insert(
        "<div><p>Buy shoes, now!</p><a href=/shop>Shop</a></div>"
    ),
    "an unnamed sign-up box": make_article_with_insert(
        "<div><p>Get our letter.</p><input name=to></div>"
    ),
    "a header within a division": "<div class=x><header>"
    + ARTICLE.replace("</h1>", "</h1></header>"),
    "a wrapper named after the menu": f"<div class='page nav-closed'><main>{ARTICLE}</main></div>",
    "a wrapper named after the sidebar": f"""<div class=sidebar-left><article>{ARTICLE}</article>
        </div><div class=comments>{COMMENT * 30}</div>""",
    "an article named after its topic": f"<article class=social-issues>{ARTICLE}</article>",
    "an article wrapped in another": f"<article><article>{ARTICLE}</article></article>",
    "an unclosed menu": f"<nav><ul>{MENU}</ul><main><article>{ARTICLE}</article></main>",
    "a teaser with a headline of its own": f"""<aside><article><h1>Ferry</h1>{COMMENT * 9}</article>
        </aside><article>{ARTICLE}</article>""",
    "semantic tags": f"""<header><h1>The Daily</h1></header><nav>{MENU}</nav>
        <main><article>{ARTICLE}<footer>Filed under roads.</footer></article></main>
        <aside>{COMMENT}</aside><form><p>Sign up, today!</p></form><footer>{FIRST_PARAGRAPH}</footer>""",
    "telling classes": f"""<div class=cookie-notice>{FIRST_PARAGRAPH}</div><div id="topMenu">{MENU}</div>
        <div class="post">{ARTICLE}<div class="ad">{SECOND_PARAGRAPH}</div></div>
        <div id=comments>{COMMENT * 30}</div>""",
    "classes that tell nothing": f"""<div class=a><ul>{MENU}</ul></div>
        <div class=b>We use cookies, sorry.</div>
        <div class=c><div class=d>{ARTICLE}</div><div class=e><p>Buy shoes, now!</p></div></div>
        <div class=f>{f'<div class=g><div class=h>Jo</div>{COMMENT}</div>' * 20}</div>
        <div class=i>Copyright, all rights reserved.</div>""",
    "no classes at all": f"""<div><ul>{MENU}</ul></div><div>{ARTICLE}</div>
        <div><h3>Replies</h3>{f'<div>{COMMENT}</div>' * 9}</div><div><p>Copyright.</p></div>""",
    "a layout table": f"""<table><tr><td class=l><ul>{MENU}</ul><td class=m>{ARTICLE}
        <td class=r>Buy shoes!<tr><td>Copyright.</table>""",
    "a form and a sidebar class around everything": f"""<form><div class="has-sidebar">
        <div>{ARTICLE}</div><div class=sidebar>{COMMENT}</div></div></form>""",
    "a headline outside the body of the text": "<div class=x>"
    + ARTICLE.replace("</h1>", "</h1><div class=y>")
    + f"</div><ul>{MENU}</ul></div>",
    "a headline far above the text": "<main>"
    + ARTICLE.replace("</h1>", "</h1><div><div><div>")
    + f"</main><div>{COMMENT}</div>",
    "a division for each paragraph": "<div class=x>"
    + ARTICLE.replace("<p>", "<div class=y>").replace("</p>", "</div>")
    + f"</div><div class=z>{f'<div>{COMMENT}</div>' * 40}</div>",
    "an article in two parts": f"""<div class=x><h1>Bridge saved</h1><p>{FIRST_PARAGRAPH}</p>
        <div class=y><p>{SECOND_PARAGRAPH}</p><p>Good.</p></div><div class=z><p>{THIRD_PARAGRAPH}</p></div></div>""",
    "classes that remark on the article": f"""<div class="post tag-cookies has-comments">
        {ARTICLE}</div><div class=comments><h2>Replies</h2>{COMMENT * 30}</div>""",
    "unclosed and stray tags": f"</div></b><article>{ARTICLE.replace('</p>', '<b>')}",
    "code and hidden text": f"""<title>{FIRST_PARAGRAPH}</title><style>p {{ color: red }}</style>
        <script>if (a < b) write("<p>{FIRST_PARAGRAPH}</p>")</script><!-- <p>{FIRST_PARAGRAPH}</p> -->
        <div title="a > b">{ARTICLE}<p hidden>{FIRST_PARAGRAPH}<p style="display: none">{FIRST_PARAGRAPH}</div>""",
}


@pytest.mark.parametrize("build", PAGES)
def test_extracts_only_article_text(build):
    assert main_text(PAGES[build]).split("\n") == EXPECTED


def test_keeps_short_blocks_within_article():
    page = f"""<div class=x><p>{FIRST_PARAGRAPH}<h2>Costs</h2><ul><li>Steel<li>Paint</ul>
        <ul>{MENU}</ul>        <table><tr><td>2025<td>40</table><div class=box>At last!</div>
        <p>See <a href=/plan>the plan</a>.<p>{SECOND_PARAGRAPH}</div><div class=y>Share</div>"""
    short_blocks = [
        "Costs",
        "Steel",
        "Paint",
        "2025",
        "40",
        "At last!",
        "See the plan.",
    ]
    assert main_text(page).split("\n") == [
        FIRST_PARAGRAPH,
        *short_blocks,
        SECOND_PARAGRAPH,
    ]


@pytest.mark.parametrize(
    ("insert", "lines"),
    [
        ("<div><div>Step</div><p>Paint it.</p></div>" * 2, ["Step", "Paint it."] * 2),
        ("<pre><span class=comment># in metres</span></pre>", ["# in metres"]),
        ("<div>See <span class=related>the plan</span>.</div>", ["See the plan."]),
        ("<div><button>Copy</button><pre>span = 40</pre></div>", ["span = 40"]),
    ],
)
def test_keeps_article_content_that_resembles_boilerplate(insert, lines):
    assert main_text(make_article_with_insert(insert)).split("\n") == [
        *EXPECTED[:3],
        *lines,
        *EXPECTED[3:],
    ]


def test_trailing_sections_are_not_treated_as_comments():
    page = f"<article>{ARTICLE}{f'<div><h2>Costs</h2><p>{FIRST_PARAGRAPH}</p></div>' * 2}</article>"
    assert main_text(page).split("\n") == EXPECTED + ["Costs", FIRST_PARAGRAPH] * 2


def test_extracts_article_when_first_heading_is_site_name():
    page = f"<div><h1>The Daily</h1><p>All the news</p></div><div><p>{FIRST_PARAGRAPH}<p>{SECOND_PARAGRAPH}</div>"
    assert main_text(page).endswith(f"{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}")


def test_decodes_entities_once_and_collapses_whitespace():
    page = "<p>  Fi<i>sh</i> &amp;\n\tchips &lt;b&gt; &amp;lt; caf&#233; &#x1F33F; 1 < 2 </p>"
    assert main_text(page) == "Fish & chips <b> &lt; café 🌿 1 < 2"


@pytest.mark.parametrize(
    "piece", ["<div>a. ", "<a ", "<!--", "<p x='", "</i>", "<b>", "&#1", "9"]
)
def test_parses_pathological_input_in_linear_time(piece):
    main_text("&#" + piece * 50_000)


@given(
    st.lists(
        st.sampled_from([*"<>/='\" a.", "<p>", "<td>", "<li>", "<nav>", "</p>", "<h1>"])
    )
)
def test_arbitrary_markup_yields_trimmed_lines(fragments):
    text = main_text("".join(fragments))
    assert all(line and line == " ".join(line.split()) for line in text.splitlines())


def test_handles_edge_case_rows(spark):
    long_html = f"<p>{FIRST_PARAGRAPH}" * 20_000
    html_docs = [None, "", f"<nav>{MENU}</nav>", "plain", "plain", long_html]
    rows = [(None, html, "clashes", 7) for html in html_docs]
    pages_df = make_dataframe(
        spark, rows, "page_id long, html string, text string, n_chars int"
    )
    expected = ["", "", "", "plain", "plain", "\n".join([FIRST_PARAGRAPH] * 20_000)]
    assert collect_rows(extract_main_text(pages_df)) == [
        (None, 7, text) for text in expected
    ]
    assert extract_main_text(pages_df.limit(0)).isEmpty()
