"""Tests for main-text extraction from synthetic web pages, some with malformed HTML."""

import random
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparison import assert_same_rows
from tests.llm.samples import prose
from trialmill.llm.extraction import extract, extract_main_text

PAGES_SCHEMA = "page_id long, url string, html string"
BOILERPLATE_TEXT = (
    "Words that are no part of the article, and many more than it has. " * 3
)
MENU_HTML = "<ul><li><a href=/>Home</a><li><a href='/a>b'>All the other pages</a></ul>"


@pytest.mark.parametrize(
    "html, text",
    [
        (None, ""),
        ("", ""),
        (f"<nav>{BOILERPLATE_TEXT}</nav><footer>{BOILERPLATE_TEXT}</footer>", ""),
        ("plain\n text, 1 < 2 > 0", "plain text, 1 < 2 > 0"),
        ("<P>a&amp;lt; &#233;&#xE9;&nbsp; &copy;", "a&lt; éé ©"),
        ("<p>a<p>b<b>old<br>new</p> </b>", "a\nbold\nnew"),
        (
            "<title>t</title><script>'</p><p>x'</script><style>p{}</style><!-- <p>c --><p>ok",
            "ok",
        ),
        ("<p>kept<script>never closed <p>x", "kept"),
        (
            "<p>a<span hidden>x</span><i style='display: none'>y</i> b</div></p></p>",
            "a b",
        ),
        ("<p>&#" + "9" * 5000 + "; &#0000000065;", "\ufffd A"),
        (
            "<article><h1>Title</h1><p>Lead</p><section><h2 id=comments-on-x>Part</h2><p>See "
            "<a href=x>this</a>.<ul><li>one<li>two</ul></section><table><tr><td>1<td>2</table>"
            f"<div class='adSlot'>{BOILERPLATE_TEXT}</div>{MENU_HTML}<form><p>{BOILERPLATE_TEXT}</p></form><p>End</p>"
            f"<div id=comments><article><p>{BOILERPLATE_TEXT}</p></article></div></article>",
            "Title\nLead\nPart\nSee this.\none\ntwo\n1\n2\nEnd",
        ),
        (
            f"<div class=cookie-notice>{BOILERPLATE_TEXT}</div><div class='page has-sidebar'>"
            f"<div class=story><p>Short</p></div><aside>{BOILERPLATE_TEXT}</aside></div>",
            "Short",
        ),
        (
            f"<form>{MENU_HTML}<div><h1>Title</h1><p>{BOILERPLATE_TEXT}</p></div></form>",
            f"Title\n{BOILERPLATE_TEXT.strip()}",
        ),
        (
            "<div class=p>First half</div><div class=q>Other</div><div class=p>Rest</div>",
            "First half\nRest",
        ),
    ],
    ids=lambda value: repr(value)[:25],
)
def test_extracts_main_text_from_single_page(html, text):
    assert extract_main_text(html, []) == text


@pytest.mark.parametrize(
    "unit", ["<div>", "<b>", "<p><b>", "<li><i>", "<a b='", "<", "<!", "</i>"]
)
def test_deep_nesting_and_unclosed_tags_parse_in_linear_time(unit):
    assert extract_main_text(f"<p>start</p>{unit * 50_000}", []).startswith("start")


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from([*"<>/='\" &#;!-1x", "<p", "<div", "<td", "</div>", " class"])
    )
)
def test_normalizes_whitespace_for_arbitrary_markup(parts):
    lines = extract_main_text("".join(parts), []).splitlines()
    assert all(line and line == " ".join(line.split()) for line in lines)


def test_per_template_voting_corrects_single_page_errors(table, as_if_large):
    rng = random.Random(1)
    templates = [
        "<div class='k w'><div class='m post-{n}'><p>{article}</div><div class=s><p>{side}</div>",
        "<table><tr><td class=left>{side}<td id=cell{n}><p>{article}</table>",
        "<div class=c1><p>{side}</div><div class=c2><p>{article}</div>",
    ]
    pages, expected = [], []
    for n in range(40):
        article = " ".join(prose(rng, "north", [0, 3][n // 3] if n < 6 else 90).split())
        html = templates[n % 3].format(
            n=n, article=article, side=prose(rng, "south", 30)
        )
        pages.append((n, f"http://{rng.choice(['Site', 'site'])}.test/{n}", html))
        expected.append((*pages[-1][:2], article))
    assert all(
        extract_main_text(page[2], []) != row[2]
        for page, row in zip(pages[:6], expected)
    )

    long_text = "word " * 200_000 + "end"
    edge_cases = [
        (50, "http://site.test/other", "<main>Its own layout</main>", "Its own layout"),
        (51, "http://site.test/null", None, ""),
        (None, None, f"<p>{long_text}", long_text),
    ] * 2
    pages += [row[:3] for row in edge_cases]
    expected += [(page_id, url, text) for page_id, url, _, text in edge_cases]
    assert_same_rows(extract(table(pages, PAGES_SCHEMA)).collect(), expected)


@pytest.mark.parametrize("list_size", [64, 1000])
def test_supports_any_number_of_templates_per_host(table, list_size):
    rng, pages, expected = random.Random(2), [], []
    class_names = [f"q{a}{b}" for a, b in product("bcdfghjklm", repeat=2)]
    for host, class_name in [
        *product(["portal"], class_names),
        ("blog", class_names[0]),
    ]:
        for n_words in (90, 90, 3):
            article = " ".join(prose(rng, "north", n_words).split())
            sidebar = prose(rng, "south", 30)
            html = f"<div class={class_name}><p>{article}</div><div class=s><p>{sidebar}</div>"
            pages.append((len(pages), f"http://{host}.test/", html))
            expected.append((*pages[-1][:2], article))
    assert all(
        extract_main_text(page[2], []) != row[2]
        for page, row in zip(pages[2::3], expected[2::3])
    )
    extracted_df = extract(table(pages + pages[2:3], PAGES_SCHEMA), list_size=list_size)
    assert_same_rows(extracted_df.collect(), expected + expected[2:3])


def test_empty_input(table):
    assert extract(table([], PAGES_SCHEMA)).collect() == []
