import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tapehouse.llm import queries
from tapehouse.llm.html_text import extract_text, render_text
from tests.support import read_raw_rows, values

PAGES = {
    "implied paragraph ends": (
        "<h1>Title<h2>Sub</h2><p>one\n  two<p><b>th</b>ree<div>four</div>five",
        "Title\n\nSub\n\none two\n\nthree\n\nfour\nfive",
    ),
    "line breaks": ("<br>a <br> b<br><br>c</br>d<br><p>e", "a\nb\n\nc\nd\n\ne"),
    "implied head": (
        "<title>T</title><style>p{}</style><script>x='</p>'<b></SCRIPT ><!-- <p>no -->yes",
        "yes",
    ),
    "references": (
        "&lt;b&gt; &amp;amp; &copy &#x263A;&nbsp;&nbsp;1 < 2 &#00000000065;",
        "<b> &amp; © ☺  1 < 2 A",
    ),
    "quoted attributes": (
        "<a title='a > b' href=/hidden>link</a><i class=\"hidden\">!</i>",
        "link!",
    ),
    "hidden elements": (
        "a<p hidden>b<p>c<span style='color:red; DISPLAY : none'>d</span><template><p>e</template>",
        "a\n\nc",
    ),
    "visibility is inherited": (
        "<div style='visibility:hidden'>a<b style='visibility:visible'>b</b></div>",
        "b",
    ),
    "closed details": (
        "<details><summary>more</summary>a</details><details open>b</details><dialog>c",
        "more\nb",
    ),
    "preformatted": ("a<pre>\n  x  y\n\n  z</pre>b", "a\n\n  x  y\n\n  z\n\nb"),
    "lists": (
        "<ol start=9><li>a<ul><li>b<br>c<li><p>d</ul><li value=20>e<li>f</ol>end",
        "9. a\n   - b\n     c\n   - d\n\n20. e\n21. f\n\nend",
    ),
    "empty item": (
        "<ul><li></li><li>a</ul><blockquote>b</blockquote><dl><dt>c<dd>d</dl>",
        "- a\n\n  b\n\nc\n  d",
    ),
    "implied rows": (
        "<table><th>Name<th>N<tr><td>東京<td>12<tr><td>Rio de J<td>3</table>",
        "Name     | N\n東京     | 12\nRio de J | 3",
    ),
    "spans": (
        "<table><caption>Cap<tr><td rowspan=2>a<td>bb<td>c<tr><td>d<td>e<br>f<tr><td colspan=2>wide cell<td>g",
        "Cap\na | bb    | c\n  | d     | e\n          | f\nwide cell | g",
    ),
    "nested and misplaced": (
        "<table>x<tr hidden><td>h<tr><td><table><td>a<td>b</table><td>c</table>",
        "x\na | b | c",
    ),
    "overlapping inline": ("<b>a<p>b</b>c</p>d</i></div>e", "a\n\nbc\n\nde"),
    "self-closing": ("<svg><title/><path/><text>a</text></svg><script src=x />b", "ab"),
    "cut off": ("a<b class='x", "a"),
    "lettered lists": (
        "<ol type=a start=26><li>x<li>y<li value=0>z</ol>",
        "z. x\naa. y\n0. z",
    ),
    "reversed lists": (
        "<ol reversed type=I><li>a<li hidden>b<li>c<li value=1994>d</ol>",
        "III. a\nII. c\nMCMXCIV. d",
    ),
    "sheets hide by class, id and attribute": (
        "<i class='x ad'>a</i><i id=top>b</i><i class=AD>c</i><i role=tip>d</i><i role=note>e</i><b class=x>f</b>"
        "<style>/* i {display: none} */ .ad, #top, [role='tip'], U.x {color: red; display: none}</style>",
        "cef",
    ),
    "descendants and children": (
        "<style>html body nav i, div > b {display: none}</style><nav><u><i>a</i>b</u></nav><div><b>c</b><u><b>d",
        "b\nd",
    ),
    "the nearest ancestor need not be the one": (
        "<style>nav > u i {display: none}</style><nav><u><b><u><i>a</i>b",
        "b",
    ),
    "the cascade": (
        "<style>#a {display: inline} .x {display: none} .y {display: inline} .z {display: none !important}</style>"
        "<i id=a class=x>a</i><i class='y x'>b</i><i class=x style='display: inline'>c</i>"
        "<i class=z style='display: inline'>d</i><i class=y hidden>e</i>",
        "abce",
    ),
    "only rules for any screen at rest": (
        "<style media=print>i {display: none}</style><template><style>i {display: none}</style></template>"
        "<style>@import 'a'; s {display: none} @media print {i {display: none}} @media screen {b {display: none}}"
        "@media (max-width: 9px) {i {display: none}} i:hover, i::after, :is(u, i, s) {content: '}'; display: none}"
        "u {display: none}</style><i>a</i><b>b</b><u>c</u><s>d</s>",
        "a",
    ),
    "sheets lay out": (
        "<style>i {display: block} b {white-space: pre}</style>a<i>b</i><b>c  d</b>",
        "a\nb\nc  d",
    ),
    "a page that waits for its script": (
        "<style>body {display: none}</style><body>a",
        "a",
    ),
}


@pytest.mark.parametrize(("page", "text"), PAGES.values(), ids=PAGES)
def test_layout(page, text):
    assert render_text(page) == text


@pytest.mark.parametrize(
    "opener", ["<div>", "<b>", "<ul><li>", "<table><tr><td>", "<table><form>"]
)
def test_deep_nesting_preserves_text(opener):
    assert re.findall(
        r"\d+", render_text("".join(f"{opener}{n} " for n in range(1500)))
    ) == [str(n) for n in range(1500)]


TAGS = "p div b a ul ol li dl dd table tbody tr td caption pre h1 br blockquote form select option".split()


@settings(deadline=None, database=None, max_examples=500)
@given(
    st.lists(
        st.sampled_from([f"<{slash}{name}>" for name in TAGS for slash in ("", "/")]),
        max_size=40,
    )
)
def test_malformed_html_renders_each_word_once(tags):
    page = "".join(f"{tag} w{n} " for n, tag in enumerate(tags))
    assert sorted(re.findall(r"w\d+", render_text(page))) == sorted(
        f"w{n}" for n in range(len(tags))
    )


STYLE_PARTS = [
    *"{}()[];,>'\"* ",
    "i",
    ".x",
    "/*",
    "*/",
    "@media screen",
    "display:none",
]


@settings(deadline=None, database=None, max_examples=500)
@given(st.lists(st.sampled_from(STYLE_PARTS), max_size=20).map("".join))
def test_malformed_stylesheet_preserves_top_level_text(stylesheet):
    assert render_text(f"<style>{stylesheet}</style>a<i class=x>b</i>") in ("a", "ab")


def test_extract_text_preserves_columns_for_edge_case_rows(spark):
    rows = [
        (1, None, "old"),
        (2, "", "old"),
        (None, "<p>a", None),
        (None, "<p>a", None),
        (3, "<p>b" * 50_000, "old"),
    ]
    pages_df = spark.createDataFrame(rows, "page_id long, html string, text string")
    expected = [
        (None, "a"),
        (None, "a"),
        (1, ""),
        (2, ""),
        (3, "\n\n".join("b" * 50_000)),
    ]
    assert values(extract_text(pages_df), "page_id", "text") == expected
    assert extract_text(pages_df.limit(0)).count() == 0


def test_report_contains_all_visible_words_in_order(spark, tiny_dir):
    texts = dict(values(queries.page_texts(spark, tiny_dir), "page_id", "text"))
    for page in read_raw_rows(tiny_dir, "pages"):
        body = re.sub(
            r"(?s)<head>.*?</head>|<!--.*?-->|<[^>]*>",
            " ",
            page["html"].replace("<li>", " - "),
        )
        assert texts[page["page_id"]].split() == html.unescape(body).split()
