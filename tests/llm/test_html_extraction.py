"""All pages here are synthetic, and some are deliberately malformed."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from homestand.llm.html_extraction import extract_main_text, html_to_main_text
from tests.llm.support import get_executed_plan, generate_text, table
from tests.support import assert_rows_equal

_ONE, _TWO, _NOISE = (
    f"{generate_text(seed, 25)}, {generate_text(seed + 10, 25)}." for seed in range(3)
)
_ARTICLE_HTML = f"<h1>Title</h1><p>{_ONE}</p><p>Ok.</p><p>{_TWO}</p>"
_ARTICLE_TEXT = f"Title\n\n{_ONE}\n\nOk.\n\n{_TWO}"
_LINKS = "".join(
    f'<li><a href="/{n}">{generate_text(n, 9)}, more</a></li>' for n in range(30)
)
_BOILERPLATE = [
    f"<nav><ul>{_LINKS}</ul></nav>",
    f"<div><ul>{_LINKS}</ul></div>",
    f"<aside><article><p>{_NOISE}</p></article></aside>",
    f'<div class="cookie-notice"><p>{_NOISE}</p></div>',
    f"<div id=topAd>{_NOISE}</div>",
    f'<div role="complementary"><p>{_NOISE}</p></div>',
    f'<p style="display: none">{_NOISE}</p><p hidden>{_NOISE}</p>',
    f"<form><p>{_NOISE}</p><textarea><p>{_NOISE}</textarea></form>",
    f'<script>let end = "</p><p>{_NOISE}";</script><style>p {{margin: 0}}</style><!-- <p>{_NOISE} -->',
    '<section id="comments">'
    + f"<article><p>{_NOISE}</p></article>" * 20
    + "</section>",
    f"<footer><p>{_NOISE}</p></footer>",
    "<div><h3>20 Comments</h3>" + f"<div><p>{_NOISE}</p></div>" * 20 + "</div>",
    "<section><h2>Kommentare <b>(20)</b></h2>"
    + f"<article><p>{_NOISE}</p></article>" * 20
    + "</section>",
    f'<div itemprop="comment"><p>{_NOISE}</p></div>',
    f'<div>Advertisement</div><ins class="adsbygoogle">{_NOISE}</ins>',
]


@pytest.mark.parametrize("furniture", _BOILERPLATE, ids=range(len(_BOILERPLATE)))
@pytest.mark.parametrize(
    "wrapper", ["<article>{}</article>", "<div>{}</div>", "<table><tr><td>{}</table>"]
)
def test_removes_boilerplate_around_and_inside_article(wrapper, furniture):
    header = f"<html><head><title>Site</title><body><header><h1>Site</h1><p>{_NOISE}</p></header>"
    assert (
        html_to_main_text(
            header + furniture + wrapper.format(_ARTICLE_HTML + furniture) + furniture
        )
        == _ARTICLE_TEXT
    )


def test_ranks_unnamed_containers_by_score_and_link_density():
    teaser = f'<p><a href="/next">{_NOISE} {_NOISE}</a> and so on</p>'
    page = f"<div>{teaser * 6}</div><div>{_ARTICLE_HTML}</div><div><p>All rights are reserved by us</p></div>"
    assert html_to_main_text(page) == _ARTICLE_TEXT


def test_keeps_siblings_that_continue_article():
    page = f"<div><h1>Title</h1><div><div><p>{_ONE}</p></div></div><p>Ok.</p><div><div><p>{_TWO}</div></div></div>"
    assert html_to_main_text(page) == _ARTICLE_TEXT


@pytest.mark.parametrize(
    "opening", ["<article><header><h1>Title</h1></header>", "<div><h1>Title</h1>"]
)
def test_keeps_whole_article_with_uneven_sections(opening):
    page = f"{opening}<section>{f'<p>{_ONE}' * 30}</section><section>End</section>"
    assert html_to_main_text(page).split("\n\n") == ["Title", *[_ONE] * 30, "End"]


@pytest.mark.parametrize(
    "wrapper", ['<div class="has-sidebar">{}</div>', "<form>{}</form>"]
)
def test_page_wrapper_is_not_treated_as_boilerplate(wrapper):
    assert (
        html_to_main_text(
            wrapper.format(
                f"<div>{_ARTICLE_HTML}</div><div class=sidebar>Archive</div>"
            )
        )
        == _ARTICLE_TEXT
    )


@pytest.mark.parametrize(
    "wrapper", ['<div class="sidebar-left">{}</div>', "<form>{}</form>"]
)
def test_detects_page_wrapper_without_headline_or_beside_long_comments(wrapper):
    comments = f'<div id="comments">{f"<p>{_NOISE}</p>" * 20}</div>'
    assert (
        html_to_main_text(wrapper.format(f"<div class=content><p>{_ONE}</p></div>"))
        == _ONE
    )
    assert (
        html_to_main_text(
            wrapper.format(f"<article>{_ARTICLE_HTML}</article>") + comments
        )
        == _ARTICLE_TEXT
    )


def test_long_cookie_notice_is_not_treated_as_page_wrapper():
    notice = f'<div class="cookie-notice"><div class="content">{f"<p>{_NOISE}</p>" * 9}</div></div>'
    assert html_to_main_text(f"{notice}<article><p>Ok.</p></article>") == "Ok."


@pytest.mark.parametrize(
    "opening",
    [
        "<main><header><h1>Title</h1></header>",
        '<div class="post"><div class="entry-header"><h1>Title</h1></div>',
        '<div><div><h1><a href="/">Site</a></h1></div><div><h1>Title</h1></div>',
    ],
)
def test_keeps_headline_outside_top_scoring_container(opening):
    assert (
        html_to_main_text(
            f'{opening}<div class="entry-content"><p>{_ONE}<p>Ok.<p>{_TWO}</div>'
        )
        == _ARTICLE_TEXT
    )


def test_comment_section_ends_at_next_heading_of_same_level():
    comments = f"<h2>Leave a reply</h2><div><p>{_NOISE}</p></div><h3>Earlier</h3><div><p>{_NOISE}</p></div>"
    assert (
        html_to_main_text(
            f"<article>{_ARTICLE_HTML}{comments}<h2>Update</h2></article>"
        )
        == f"{_ARTICLE_TEXT}\n\nUpdate"
    )


def test_keeps_code_comments_and_sections_about_them():
    section = '<h2>Comments</h2><p>So:</p><pre><code>x = 1 <span class="comment"># one</span></code></pre>'
    assert (
        html_to_main_text(f"<article>{_ARTICLE_HTML}{section}</article>")
        == f"{_ARTICLE_TEXT}\n\nComments\n\nSo:\n\nx = 1 # one"
    )


def test_topic_classes_and_ids_are_not_treated_as_boilerplate():
    article = f'<article class="category-social">{_ARTICLE_HTML}<h2 id="related-work">Related work</h2></article>'
    assert (
        html_to_main_text(f"{article}<nav>{_LINKS}</nav>")
        == f"{_ARTICLE_TEXT}\n\nRelated work"
    )


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (
            "<p>a &amp;amp; &lt;b&gt; &#233;&#x1F600; &bogus; x&nbsp;y",
            "a &amp; <b> é😀 &bogus; x y",
        ),
        (
            "<p> in<b>li</b>ne\n\t <a href='>'>link</a> text<br>next </p>",
            "inline link text next",
        ),
        (
            "<article><p><b>one<br><p>two</b> still<ul><li>three<li>four</ul>five",
            "one|two still|three|four|five",
        ),
        ("<DIV>before<P>inside</P>after</DIV>", "before|inside|after"),
        ("1 < 2 </div> and 3 > 2", "1 < 2 and 3 > 2"),
        ('<p>cut off <a href="x', "cut off"),
        (f"<p>&#{'9' * 5000};", "�"),
        ("<nav>only a menu</nav>", ""),
    ],
    ids=range(8),
)
def test_decodes_entities_and_splits_text_into_blocks(page, text):
    assert html_to_main_text(page) == text.replace("|", "\n\n")


@pytest.mark.parametrize(
    "piece", ["<div>", "<b>", "</p>", "<li><ul>", "<a b='", "<!--", "<", "<p>word, "]
)
def test_parses_deeply_nested_and_unterminated_markup_in_linear_time(piece):
    assert html_to_main_text(f"<article><p>start</p>{piece * 50_000}").startswith(
        "start"
    )


@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <div> </div> <a href> </a> <li> <td> <h1> </h2> <nav> x < > &".split()
        )
    )
)
@settings(deadline=None)
def test_malformed_html_yields_trimmed_blocks(fragments):
    text = html_to_main_text("".join(fragments))
    assert not text or all(
        block and block == " ".join(block.split()) for block in text.split("\n\n")
    )


def test_extraction_preserves_all_rows_without_shuffle(spark):
    long_text = generate_text(1, 200_000)
    pages = [
        (1, None, "old"),
        (2, "", "old"),
        (3, _ARTICLE_HTML, None),
        (3, _ARTICLE_HTML, None),
        (None, f"<p>{long_text}", "old"),
    ]
    schema = "page_id bigint, html string, text string"
    extracted_df = extract_main_text(table(spark, pages, schema))
    assert_rows_equal(
        extracted_df.drop("html"),
        [(1, ""), (2, ""), (3, _ARTICLE_TEXT), (3, _ARTICLE_TEXT), (None, long_text)],
    )
    assert "Exchange" not in get_executed_plan(extracted_df)
    assert extract_main_text(table(spark, [], schema)).collect() == []
