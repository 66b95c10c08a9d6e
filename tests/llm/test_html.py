"""Test HTML-to-text rendering against hand-written expected layouts."""

import random
import re
import time
from html import unescape

import pytest

from tallyhouse.llm.html_text import extract_text, render_page
from tallyhouse.llm.queries import page_texts
from tests.support import assert_rows, query_duckdb

SPACING_CASES = [
    (
        "<h1>A</h1><p>b \n <i>c</i>d<p>e<div>f</div><div>g</div>",
        "A\n\nb cd\n\ne\n\nf\ng",
    ),
    ("a<br>b<br><br>c</br>d<br><p>e", "a\nb\n\nc\nd\n\ne"),
    ("a</p>b<hr>c", "a\n\nb\n\nc"),
    ("x<pre>\n a  <b>b</b>\r\n\n\tc</pre>y", "x\n\n a  b\n\n\tc\n\ny"),
    ("<div style='white-space:pre'>a  b</div>", "a  b"),
    (
        "a<span style='display:block'>b</span><div style='display:inline'>c</div>d",
        "a\nb\ncd",
    ),
    ("1 < 2 &amp;&nbsp;&nbsp;3 &gt 2 &#233; &nope;", "1 < 2 &  3 > 2 é &nope;"),
    ("<a title='a>b' href=x/>c</a><!-- <p>d --><?e?>f<!-->g<b", "cfg"),
    ("<select><option>a<option>b</select>", "a\nb"),
]
LIST_CASES = [
    ("<ul><li>a<li>b<li></ul>c", "- a\n- b\n\nc"),
    (
        "<ul><li>a<ol start=9><li>b<br>c<li>d</ol><li>e",
        "- a\n  9. b\n     c\n  10. d\n- e",
    ),
    ("<ol reversed><li>a<li hidden>b<li>c</ol>", "2. a\n1. c"),
    ("<ol><li><p>a<p>b<li value=5>c<li>d</ol>", "1. a\n\n   b\n5. c\n6. d"),
    ("<dl><dt>a<dd>b<dt>c</dl>", "a\nb\nc"),
]
TABLE_CASES = [
    (
        "<table><tr><th>Name<th>N<tr><td>Al<td>10<tr><td><td>7</table>",
        "Name  N\nAl    10\n      7",
    ),
    ("<table><td>a<br>bbb<td>c<tr><td>漢字<td>d", "a     c\nbbb\n漢字  d"),
    (
        "<table><tr><td rowspan=2>a<td>b<td>c<tr><td colspan=2>dddddd<td>e",
        "a  b  c\n   dddddd  e",
    ),
    ("<table><caption>T</caption>stray<tbody><tr><td>a</table>b", "T\nstray\na\n\nb"),
    ("<table><tr><td><table><td>a<td>b<tr><td>c</table><td>d</table>", "a  b  d\nc"),
    ("<table><tr hidden><td>a<tr><td>b<td hidden>c<td>d</table>", "b  d"),
    ("a<td>b</td></tr></table>c", "abc"),
]
VISIBILITY_CASES = [
    (
        "<title>t</title><script>'</p><p>x'</SCRIPT ><style>p{}</style>a<noscript>b</noscript>",
        "a",
    ),
    ("<p hidden>a<p>b<p style='color:red; DISPLAY : none'>c</p>d", "b\n\nd"),
    ("<template><p>a</template>b", "b"),
    (
        "<div style='visibility:hidden'>a<b style='visibility:visible'>b</b>c</div>d",
        "b\nd",
    ),
    ("<style>.x, #y{display:none}</style><i class='w x'>a</i><i id=y>b</i>c", "c"),
    ("<style>@media print{b{display:none}}</style><b>a", "a"),
    (
        "<details><summary>a</summary>b</details><details open>c</details><dialog>d</dialog>",
        "a\nc",
    ),
    ("<b hidden>a<p>b</b></p>c", "c"),
    ("<svg><defs/><desc>a</desc><text>b</text></svg><img alt=c><input value=d>", "b"),
    ("a<script>never closed <p>b", "a"),
]
CSS_DISPLAY_CASES = [
    (
        "<b style='display:table-cell'>one</b> <b style='display:table-cell'>two</b>",
        "one  two",
    ),
    (
        "a<div style='display:flex'><b>one</b><p>two</p>three</div>",
        "a\none  two  three",
    ),
    (
        "<div style='display:flex'><b>one</b><b>two<br>three</b></div>",
        "one\ntwo\nthree",
    ),
    (
        "<div style='display:flex;flex-direction:column'><b>one</b><b>two</b></div>",
        "one\ntwo",
    ),
    ("<table style='display:block'><tr><td>aa<td>b<tr><td>c<td>d", "aa  b\nc   d"),
    ("<table><tfoot><td>c<tbody><td>b<thead><td>a", "a\nb\nc"),
    ("<table><tr><td rowspan=0>a<td>b<tr><td>c<tbody><tr><td>d", "a  b\n   c\nd"),
    ("a <i style='white-space:pre'>b  c</i>", "a b  c"),
    ("<p style='white-space:pre-line'>d  e\nf", "d e\nf"),
]
ERROR_RECOVERY_CASES = [
    ("<svg><title/><style/><text>a</text></svg><p>b", "a\n\nb"),
    ("<svg><text>a</text><text>b</text><title>never closed</svg>c", "a\nb\nc"),
    ("<svg hidden><g><p>a", "a"),
    ("<b hidden>a<p>b</b>shown</p>", "shown"),
    ("<p><b hidden>a</p><p>b</b>c", "c"),
    ("<b><i hidden>a</b>b</i>c", "c"),
    ("<table><td><b hidden>a<td>b</table>c", "b\n\nc"),
    ("<a hidden>a<div>b<a>c</div>d", "c\nd"),
    ("<body hidden>a", ""),
    ("<html style='visibility:hidden'>a<b style='visibility:visible'>b", "b"),
]
STYLESHEET_CASES = [
    (
        ".tab{display:none} .tab.on{display:block}",
        "<p class=tab>a<p class='tab on'>b",
        "b",
    ),
    (".a{display:none} .b{display:block}", "<p class='b a'>a", "a"),
    (
        ".menu .sub{display:none}",
        "<p class=menu>a<b><i class=sub>b</i></b></p><i class=sub>",
        "a",
    ),
    (
        "b{display:none} b{display:nonsense} div{display:hidden}",
        "<div>a</div><b>b</b>c",
        "a\nc",
    ),
    ("b{display:none!important}", "<b style='display:inline'>a</b>c", "c"),
    ("#x{display:none} b.y.z{display:inline}", "<b id=x class='y z'>a</b>c", "c"),
    (
        "@media (max-width:40em){b{display:none}} @media screen{i{display:none}}",
        "<b>a<i>b",
        "a",
    ),
    ("b{display:none} @media (min-width: 992px) {b{display:inline}}", "<b>a", "a"),
    (
        "b:hover, b::before, i:not(.on){display:none}",
        "<b>a</b><i>b</i><i class=on>c",
        "ac",
    ),
    (
        "[data-x^='a,']{content:'}';display:none}",
        "<b data-x='a,b'>a</b><b data-x=a>b",
        "b",
    ),
    (
        "li:nth-child(2n+1), li:last-child{display:none}",
        "<ul><li>a<li>b<li>c<li>d",
        "- b",
    ),
    ("@import 'x.css'; :root>body>:is(b,u){display:none}", "<b>a</b><i><u>b", "b"),
    (
        "[hidden]{display:inline} .sm\\:off{display:none}",
        "<b hidden>a<i class=sm:off>b",
        "a",
    ),
]


@pytest.mark.parametrize(
    ("html", "text"),
    SPACING_CASES
    + LIST_CASES
    + TABLE_CASES
    + VISIBILITY_CASES
    + CSS_DISPLAY_CASES
    + ERROR_RECOVERY_CASES,
)
def test_layout(html, text):
    assert render_page(html) == text


@pytest.mark.parametrize(("sheet", "html", "text"), STYLESHEET_CASES)
def test_stylesheets_apply_to_screen_media_only(sheet, html, text):
    assert render_page(f"<style>{sheet}</style>{html}") == text
    assert render_page(f"<style media=print>{sheet}</style>{html}") == render_page(html)


def reference_selector_matches(selector, node):
    """Match right to left. `selector` alternates compound selectors and combinators."""
    if not set(selector[-1]) <= node["keys"]:
        return False
    if len(selector) == 1:
        return True
    ancestors = node["ancestors"]
    siblings = node["siblings"]
    candidates = {
        " ": ancestors,
        ">": ancestors[-1:],
        "~": siblings,
        "+": siblings[-1:],
    }[selector[-2]]
    return any(
        reference_selector_matches(selector[:-2], candidate) for candidate in candidates
    )


def random_rule(rng):
    selector = []
    for _ in range(rng.randint(1, 3)):
        compound = rng.sample(["div", "span"], rng.randint(0, 1))
        compound += rng.sample([".a", ".b", "#x"], rng.randint(not compound, 2))
        selector += [compound, rng.choice("  >+~")]
    values = {"display": ["none", "block"], "visibility": ["hidden", "visible"]}
    prop = rng.choice(list(values))
    return (
        selector[:-1],
        prop,
        rng.choice(values[prop]),
        rng.choice(["", "", "!important"]),
    )


def random_content(
    rng, rules, ancestors, visible_words, is_displayed=True, visibility="visible"
):
    """Generate random HTML, appending words visible under a reference CSS cascade to `visible_words`."""
    html, siblings = "", []
    for _ in range(rng.randint(0, 3) * (len(ancestors) < 4)):
        tag, classes, element_id = (
            rng.choice(["div", "span"]),
            rng.sample("abcd", 2),
            rng.choice("xyz"),
        )
        keys = {tag, f"#{element_id}", *(f".{class_name}" for class_name in classes)}
        node = {"keys": keys, "ancestors": ancestors, "siblings": siblings}
        siblings = [*siblings, node]
        inline = rng.choice(
            [[]] * 6 + [[("display", "block")], [("visibility", "visible")]]
        )
        cascade = [("", [99], 0, *declaration) for declaration in inline]
        for order, (selector, *declaration, priority) in enumerate(rules):
            kinds = [
                key[0] if key[0] in "#." else "t"
                for compound in selector[::2]
                for key in compound
            ]
            if reference_selector_matches(selector, node):
                cascade.append(
                    (priority, list(map(kinds.count, "#.t")), order, *declaration)
                )
        style = dict(entry[3:] for entry in sorted(cascade))
        state = is_displayed and style.get("display") != "none", style.get(
            "visibility", visibility
        )
        word = f"w{rng.getrandbits(40)}"
        visible_words += [word] * (state == (True, "visible"))
        inline_style = "".join(map(":".join, inline))
        attributes = (
            f"id={element_id} class='{' '.join(classes)}' style='{inline_style}'"
        )
        inner_html = random_content(
            rng, rules, [*ancestors, node], visible_words, *state
        )
        html += f"<{tag} {attributes}> {word} {inner_html}</{tag}>"
    return html


def test_random_pages_match_reference_cascade():
    rng = random.Random(0)
    for _ in range(400):
        rules, visible_words = [random_rule(rng) for _ in range(10)], []
        body = random_content(rng, rules, [], visible_words)
        sheet = [
            f"{''.join(map(''.join, s))}{{{prop}:{v}{priority}}}"
            for s, prop, v, priority in rules
        ]
        html = f"<style>{' '.join(sheet)}</style>{body}"
        assert render_page(html).split() == visible_words, html


def test_large_and_deeply_nested_table_layout():
    spanned = render_page("<table><tr><td rowspan=150>a<td>b" + "<tr><td>c" * 150)
    assert spanned.split("\n") == ["a  b", *["   c"] * 149, "c"]
    wide = render_page(f"<table><tr><td>{'x' * 90}<td>y<tr><td>a<td>b")
    assert wide.split("\n") == ["x" * 90 + "  y", "a".ljust(92) + "b"]
    nested = "<table><td>" * 300 + "<table><tr><td>aa<td>b<tr><td>c<td><pre>d  e"
    assert render_page(nested) == "aa  b\nc   d  e"


@pytest.mark.parametrize(
    "opening", ["<div>", "<b>", "<ul><li>", "<table><td>", "<pre>"]
)
def test_deep_nesting_preserves_text(opening):
    assert render_page(f"{opening}x" * 3000).count("x") == 3000


@pytest.mark.parametrize("unclosed", ["<font>", "<span>", "<div>"])
@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("<div hidden><div>a</div>b</div>c", "c"),
        ("<span style='display:none'>a</span><template><p>b</template>c", "c"),
        (
            "<p style='visibility:hidden'>a</p><details><summary>b</summary>c</details>",
            "b",
        ),
        ("<ul><li>a<li hidden>b<li>c</ul><pre>d  e</pre>", "- a\n- c\n\nd  e"),
        ("<table><tr><td>aaa<td>b<tr><td>c<td>d</table>", "aaa  b\nc    d"),
    ],
)
def test_unclosed_tags_do_not_affect_visibility_or_layout(unclosed, html, text):
    assert [render_page(unclosed * n + html) for n in (0, 200, 5000)] == [text] * 3


@pytest.mark.parametrize("opening", ["<ul><li>", "<table><td>", "<pre>"])
def test_hidden_text_stays_hidden_in_deeply_nested_elements(opening):
    assert (
        render_page(opening * 200 + "<div hidden><div>a</div>b</div>c").strip("- ")
        == "c"
    )


def test_deeply_nested_end_tags_avoid_quadratic_time():
    # Synthetic, deliberately malformed HTML.
    start = time.process_time()
    assert (
        render_page("<b>" * 30_000 + "<div>" * 30_000 + "</i></b>" * 30_000 + "a")
        == "a"
    )
    assert time.process_time() - start < 10


@pytest.mark.parametrize(
    "part", ["<", "<a ", '<a b="', "<!--", "<style>/*", "&#1", "<p>a", "9"]
)
def test_pathological_markup_avoids_quadratic_time(part):
    # Synthetic, deliberately malformed HTML.
    start = time.process_time()
    render_page("&#" + part * 100_000)
    assert time.process_time() - start < 10


@pytest.mark.parametrize("part", ["a ", "(", ":not(", "[", "'", "{", "a,", "@media a{"])
def test_pathological_css_avoids_quadratic_time(part):
    # Synthetic, deliberately malformed stylesheets.
    start = time.process_time()
    assert render_page(f"<style>{part * 30_000}{{display:none}}</style><p>a") == "a"
    assert time.process_time() - start < 10


def test_random_tags_do_not_drop_or_duplicate_words():
    tags = "p div b a li ul ol table tr td th tbody caption h1 pre br dd select option".split()
    rng = random.Random(0)
    for _ in range(300):
        words = [f"w{i}w" for i in range(40)]
        html = "".join(
            f"<{rng.choice(['', '', '/'])}{rng.choice(tags)}>{word}" for word in words
        )
        assert sorted(re.findall(r"w\d+w", render_page(html))) == sorted(words), html


def test_max_column_width_limits_padding():
    html = f"<table><td>{'x' * 100_000}<td>y" + "<tr><td>a<td>b" * 1000
    assert len(render_page(html, max_column_width=80)) < 200_000


def test_edge_case_rows(frame):
    pages = [None, "", "<p>a", "<p>a", "<p>word " * 100_000]
    texts = ["", "", "a", "a", "\n\n".join(["word"] * 100_000)]
    schema = "html string, text int"
    assert_rows(
        extract_text(frame([(html, 1) for html in pages], schema)), zip(pages, texts)
    )
    assert extract_text(frame([], schema)).isEmpty()


def test_sample_pages_preserve_all_body_text(spark, sample_dir):
    extracted = {
        row.page_id: row.text for row in page_texts(spark, sample_dir).collect()
    }
    for page_id, html in query_duckdb(sample_dir, "SELECT page_id, html FROM pages"):
        body = html.partition("<body>")[2].replace("<li>", " - ")
        assert (
            extracted.pop(page_id).split()
            == unescape(re.sub("<[^>]*>", " ", body)).split()
        )
    assert not extracted
