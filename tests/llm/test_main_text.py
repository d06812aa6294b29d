"""Test main text extraction on hand-written pages with known content and against a reference two-pass classifier."""

import html
import re

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from platewise.llm import queries
from platewise.llm.main_text import (
    BAD,
    GOOD,
    STOP_WORDS,
    BlockRules,
    main_text,
    with_main_text,
)
from tests.llm.support import PAGES_SCHEMA, generate_text, with_conflicting_columns
from tests.support.awkward import frame

ONE, TWO, NOISE = (generate_text(seed, 70) for seed in ("one", "two", "noise"))
KEYWORDS = "cheap flights hotels cars cruises tickets bargains holidays insurance loans casinos offers"
LINKS = "<ul>" + "<li><a href='/x'>Some other page</a>" * 3 + "</ul>"
HTML_FRAGMENTS = [
    *"<>/&#;\"'= x\n",
    "<p",
    "</p>",
    "<a href",
    "<![",
    "<!--",
    "<li>",
    "<article>",
    "<?",
    "<script",
]
HTML_FRAGMENTS += [
    "<h1>",
    "</h1>",
    "<div>",
    "</div>",
    "<div class=side>",
    "<b>",
    "</b>",
    "</article>",
    "</main>",
]
HTML_FRAGMENTS += [
    "<i class=ad>",
    "</i>",
    "<div class=sidebar>",
    "<header>",
    "<h2>",
    "<pre>",
    "<br>",
    "<form>",
    "&#1;",
]
HTML_FRAGMENTS += [
    "<h2>Comments</h2>",
    "<footer>",
    "<blockquote>",
    "<div class=post>",
    "<b role=article>",
    "<ad-slot>",
]
FURNITURE = [
    f"<nav>{LINKS}</nav>",
    f"<aside><p>{NOISE}</p></aside>",
    f"<footer>{NOISE}</footer>",
    f"<div class='box cookieNotice'><p>{NOISE}</div>",
    f"<section id=comments><h2>Readers</h2><article><p>{NOISE}</p></article></section>",
    f"<form><label>{NOISE}</label><input><select><option>x</select></form>",
    f"<script>let end = '</p>{NOISE}';</script><style>p {{ margin: 0 }}</style><!-- <p>{NOISE} -->",
    f"<p class='ad-slot'>{NOISE}<div style='display: none'>{NOISE}</div>",
    f"<div role=complementary>{NOISE}</div>",
    f"<div role='doc-toc Navigation'><p>{NOISE}</div>",
    f"<fieldset><legend>Vote</legend><p>{NOISE}</fieldset><div><label for=mail>Your address</label><input></div>",
    f"<search><p>{NOISE}</search>",
    f"<comment-thread><p>{NOISE}</p></comment-thread>",
]


def reference_classify_blocks(texts):
    """Yield the blocks classified as content when markup gives no hints. Bracketed text represents a link."""

    def classify_block(text):
        words = re.findall(r"\w+", text.lower())
        density = sum(word in STOP_WORDS for word in words) / len(words)
        if text.startswith("[") or "©" in text or len(text) >= 70 and density < 0.1:
            return "bad"
        return (
            "short"
            if len(text) < 70
            else "good" if len(text) >= 200 and density >= 0.2 else "nearly"
        )

    labels = list(map(classify_block, texts))
    for idx, (text, label) in enumerate(zip(texts, labels)):
        sides = labels[:idx][::-1], labels[idx + 1 :]
        n_good = sum(
            next((x for x in side if x in ("good", "bad")), "bad") == "good"
            for side in sides
        )
        if n_good >= {"good": 0, "nearly": 1, "short": 2, "bad": 3}[label]:
            yield text


@given(
    st.lists(
        st.sampled_from(
            [TWO, generate_text("brief", 20), "Short.", KEYWORDS, "[Home]", "© Someone"]
        )
    ),
    st.integers(0),
)
def test_classification_without_markup_hints_matches_reference(texts, position):
    texts.insert(position % (len(texts) + 1), ONE)
    page = "".join(
        f"<div><a href=/>{text}</a></div>" if "[" in text else f"<div>{text}</div>"
        for text in texts
    )
    assert main_text(page).split("\n") == list(reference_classify_blocks(texts))


def test_each_pass_and_threshold_affects_article_output(monkeypatch):
    page = (
        f"<article><h1>Title</h1><p>{ONE}</p><div>Caption</div><p>{TWO}</p><div>{KEYWORDS}</div><div>Buy now</div>"
        f"<p>{ONE}</p>{LINKS}<p>{TWO}</p><p>End.</p><p>© 2024 Some Press. All rights reserved.</p></article>"
    )
    expected = "\n".join(["Title", ONE, "Caption", TWO, ONE, TWO, "End."])
    assert main_text(page) == expected

    for relaxed_rules in (
        BlockRules(some_stop_words=0),
        BlockRules(short=0),
        BlockRules(max_link_density=1),
    ):
        assert main_text(page, relaxed_rules) != expected
    stubs = [
        ("first_pass", lambda grades, _: [GOOD] * len(grades)),
        ("second_pass", lambda classified: [label for *_, label in classified]),
        (
            "second_pass",
            lambda classified: [
                BAD if label == BAD else GOOD for *_, label in classified
            ],
        ),
    ]
    for name, stub in stubs:
        with monkeypatch.context() as patch:
            patch.setattr(f"platewise.llm.main_text.{name}", stub)
            assert main_text(page) != expected


@pytest.mark.parametrize(
    "page",
    [
        "<div class='page fixed-header'><article><h1>{title}</h1>{text}</article></div>",
        "<div class=sticky-nav><div><h1>{title}</h1>{text}</div></div>",
        "<div class=sidebar-left><article><h2>{title}</h2>{text}</article></div>",
        "<nav>Never closed<article><h1>{title}</h1>{text}</article>",
        "<article class='post tag-chocolate-cookies'><h2>{title}</h2>{text}</article>",
        "<article class='post cookies'><h2>{title}</h2>{text}</article>",
        "<article class=page><article><h1><a href=/here>{title}</a></h1>{text}</article></article>",
        "<article><h1 id=binary-search>{title}</h1>{text}</article>",
        "<div aria-hidden=true><main data-share-url=/x><h1>{title}</h1><div data-ad-free>{text}</div></main></div>",
        "<sidebar-layout><div role=article><h2>{title}</h2>{text}</div></sidebar-layout>",
    ],
)
def test_keeps_article_despite_misleading_tags_and_attributes(page):
    actual = main_text(
        LINKS + page.format(title="The title", text=f"<p>{ONE}<p>{TWO}<p>End.")
    )
    assert actual.split("\n") == ["The title", ONE, TWO, "End."]


@pytest.mark.parametrize(
    "part",
    [
        *(
            f"<section id={name}><h2>Part two</h2>{{}}</section>"
            for name in ("side-effects", "related-work", "search")
        ),
        "<section id=discussion><h2>Part two</h2>{}</section>",
        "<div class=market-share><h2>Part two</h2>{}</div>",
        "<h2 id=chocolate-cookies>Part two</h2>{}",
        "<h2><a class=header href=#two>Part two</a></h2>{}",
        "<section><header><h2>Part two</h2></header>{}</section>",
        "<table><tr class=header><th>Part two</table>{}",
        "<div class=section-header><h2>Part two</h2></div>{}",
    ],
)
def test_keeps_article_sections_with_boilerplate_like_names(part):
    code = "<pre><span class=comment># add</span> x = 1 + 2</pre><pre><span class=comment># done</span></pre>"
    page = f"<article><h1>Title</h1><p>{ONE}</p>{part.format(f'<p>{TWO}</p>{code}<p>End.</p>')}</article>"
    assert main_text(page).split("\n") == [
        "Title",
        ONE,
        "Part two",
        TWO,
        "# add x = 1 + 2",
        "# done",
        "End.",
    ]


def test_weak_name_hints_affect_only_borderline_blocks_and_anchor_ids_are_ignored():
    teaser = f"<div class=js-newsletter-cta><h3>Stay in touch</h3><p>{generate_text('brief', 20)}</div>"
    parts = f"{teaser}<p><span class=ad>Buy</span><div id=cookies><h2>Cookies</h2><ul><li>Flour<li>Sugar</ul></div>"
    assert main_text(f"<article><p>{ONE}<p>{TWO}{parts}").split("\n") == [
        ONE,
        TWO,
        "Cookies",
        "Flour",
        "Sugar",
    ]


@pytest.mark.parametrize(
    "notice",
    ["<p>(c) 2024 Press", "<p>Copyright Press. All rights reserved", "<div>Imprint"],
)
def test_drops_trailing_legal_notice_but_keeps_it_mid_article(notice):
    assert main_text(f"<article><p>{ONE}</p>{notice}") == ONE
    assert (
        len(main_text(f"<article><p>{ONE}</p>{notice}</div><p>{TWO}").split("\n")) == 3
    )


def test_extracted_text_matches_article_elements_in_sample_pages(spark, data_dirs):
    def extract_article_text(page):
        blocks = re.split(
            "</?(?:p|h1)>",
            re.search("(?s)<article>(.*)</article>", page)[1].replace("<br>", " "),
        )
        return "\n".join(
            filter(
                None,
                (" ".join(html.unescape(b.replace("<b>", "")).split()) for b in blocks),
            )
        )

    pages = pq.read_table(f"{data_dirs['medium']}/pages.parquet").to_pylist()
    actual = queries.main_texts(spark, data_dirs["medium"]).collect()
    assert {row.page_id: row.text for row in actual} == {
        page["page_id"]: extract_article_text(page["html"]) for page in pages
    }


@pytest.mark.parametrize("furniture", FURNITURE)
@pytest.mark.parametrize("holder", ["article", "main", "div class=post-body", "div"])
def test_drops_boilerplate_around_and_within_content(furniture, holder):
    content = f"<h1>The title</h1><p>{ONE}<p>Short.</p><p>{TWO}</p>{furniture}<h2>More</h2><p>{ONE}</p>"
    body = f"{furniture}<{holder}>{content}</{holder.split()[0]}>{furniture}"
    page = f"<title>{NOISE}</title><body class=has-sidebar>{body}"
    assert main_text(page).split("\n") == ["The title", ONE, "Short.", TWO, "More", ONE]


def test_classifies_by_stop_words_length_and_links_without_semantic_markup():
    blocks = [
        "Home",
        LINKS,
        ONE,
        "Between two good blocks.",
        TWO,
        generate_text("brief", 20),
        "Stray",
        KEYWORDS,
        "Imprint",
    ]
    page = "".join(f"<div>{block}</div>" for block in blocks)
    assert main_text(page).split("\n") == blocks[2:6]


def test_prefers_atypical_article_blocks_over_outside_prose():
    content = f"<header><h1>Title</h1><p>By someone</p></header><p>{KEYWORDS}</p><p>End.</p><h3>See also</h3>{LINKS}"
    page = f"<header><h1>Site</h1></header><div>{NOISE}</div><article>{content}<article>{NOISE}</article></article>"
    assert main_text(page).split("\n") == ["Title", KEYWORDS, "End."]


def test_drops_unmarked_comments_after_links_and_keeps_short_last_paragraph():
    comment = f"<div class=x3><p>Someone wrote:<p>{NOISE}</div>"
    page = f"<div class=x1><p>Hello.<p>{ONE}<p>{TWO}<p>Goodbye.</div>{LINKS}<div class=x2>{comment}</div>"
    assert main_text(page).split("\n") == ["Hello.", ONE, TWO, "Goodbye."]


def test_falls_back_to_length_and_links_for_language_without_stop_word_list():
    sentence = "今日のスープはとても美味しいです。" * 6
    assert (
        main_text(f"{LINKS}<div><p>{sentence}<p>以上。</div>{LINKS}")
        == f"{sentence}\n以上。"
    )


def test_extracts_article_from_page_wrapped_in_form():
    assert (
        main_text(
            f"<form><p>{NOISE}<div id=content><p>{ONE}<form>Search</form></div></form>"
        )
        == ONE
    )


def test_short_teaser_is_not_selected_as_article():
    assert (
        main_text(
            f"<div><p>{ONE}<p>{TWO}</div>{LINKS}<article>Next week: soup</article>"
        )
        == f"{ONE}\n{TWO}"
    )


@pytest.mark.parametrize(
    "page",
    [
        "<div class='layout sidebar-right'>{links}<article>{story}</article><div class=sidebar>{noise}</div></div>",
        "<div class=content-sidebar-wrap><div>{story}</div><div class=sidebar>{noise}</div></div>",
        "<nav>{links}</nav><article class='post comments-open'>{story}</article><footer>{noise}</footer>",
    ],
)
def test_keeps_article_in_wrapper_with_boilerplate_like_class(page):
    article = f"<h1>The title</h1><p>{ONE}<p>End."
    assert main_text(page.format(story=article, links=LINKS, noise=NOISE)).split(
        "\n"
    ) == ["The title", ONE, "End."]


@pytest.mark.parametrize(
    "name", ["class=site-header", "class=popup hidden", "role=dialog"]
)
def test_boilerplate_with_heading_is_not_selected_as_article(name):
    assert main_text(f"<div {name}><h1>Welcome</h1><p>{NOISE}</div>{LINKS}") == ""


@pytest.mark.parametrize(
    "paragraph",
    ["<p>{}</p>", "<div>{}</div>", "{}<br><br>", "<section><p>{}</section>"],
)
@pytest.mark.parametrize(
    "page",
    [
        "<div><p>{noise}</div>{links}<div>{story}</div><div><div><b>Reader</b><p>{noise}</div></div>",
        "{links}<main><div>{story}</div><div><h3>Two answers</h3><div><p>{noise}</div></div></main>",
        "<main><article>{story}</article><section><article><h3>Next week</h3><p>{noise}</article></section></main>",
        "<table><tr><td>{links}<td>{story}<td><p>{noise}</table>",
    ],
)
def test_title_container_separates_article_from_unmarked_prose(page, paragraph):
    paragraphs = ["Hello.", ONE, KEYWORDS, TWO, "Goodbye."]
    article = "<h1>The title</h1>" + "".join(map(paragraph.format, paragraphs))
    actual = main_text(
        page.format(story=article, links=LINKS, noise=generate_text("noise", 50))
    )
    assert actual.split("\n") == ["The title", *paragraphs]


@pytest.mark.parametrize("byline", [[], ["By someone"]])
def test_lead_paragraph_is_not_treated_as_entire_article(byline):
    intro = [*byline, generate_text("lead", 50)]
    article = f"<div><h1>The title</h1><p>{'<p>'.join(intro)}</div><div><p>{ONE}<p>{TWO}</div>"
    assert main_text(f"{LINKS}<div>{article}</div><div><p>{NOISE}</div>").split(
        "\n"
    ) == ["The title", *intro, ONE, TWO]


@pytest.mark.parametrize(
    "whole, part", [("main", "div"), ("div", "section"), ("div", "div class=part")]
)
def test_article_includes_siblings_of_title_section(whole, part):
    parts = [f"<h1>The title</h1><p>{ONE}<p>{TWO}", f"<h2>More</h2><p>{TWO}"]
    page = f"{LINKS}<{whole}>" + "".join(
        f"<{part}>{content}</{part.split()[0]}>" for content in parts
    )
    assert main_text(page).split("\n") == ["The title", ONE, TWO, "More", TWO]


@pytest.mark.parametrize(
    "page",
    [
        "<main><h1>{title}</h1><article>{text}</article></main>",
        "<main><header><h1>{title}</h1><p>By someone</header><article>{text}</article></main>",
        "<div><h1>{title}</h1><div class=entry-content>{text}</div></div>",
        "<div><h1>The site</h1></div><article><h2><a href=/here>{title}</a></h2>{text}</article>",
        "<div class=header><h1>The site</h1></div><div class=widget><div class=post><h3>{title}</h3>{text}</div></div>",
        "<div><h1>The site</h1></div><div class=widget><div class=post><h3>{title}</h3>{text}</div></div>",
        "<article><h1>{title}</h1><article>{text}</article></article>",
        "<main><div class=cookie-law-info><p>{noise}</div><h1>{title}</h1>{text}</main>",
    ],
)
def test_title_and_body_can_be_in_separate_elements(page):
    actual = main_text(
        LINKS
        + page.format(title="The title", text=f"<p>{ONE}<p>{TWO}<p>End.", noise=NOISE)
    )
    assert actual.split("\n") == ["The title", ONE, TWO, "End."]


@pytest.mark.parametrize(
    "top",
    [
        "<header><h1>Site</header>",
        "<h1><a href=/>Site</a></h1>",
        f"<h1>Site</h1>{LINKS}",
    ],
)
def test_site_name_is_not_used_as_title(top):
    assert main_text(f"{top}<article><p>{ONE}</article>") == ONE


@pytest.mark.parametrize("holder", ["article", "main", "div"])
@pytest.mark.parametrize(
    "comments",
    [
        "<section><h2>3 Comments</h2><div><b>Reader</b><p>{}</div></section>",
        "<div><h3>Comments</h3><p>{}</div>",
        "<h3>Reader comments</h3><div><p>{}</div>",
        "<div itemscope itemtype='https://schema.org/Comment'><p>{}</div>",
        "<section aria-label=Comments><p>{}</section>",
    ],
)
def test_drops_comments_without_class_or_id(comments, holder):
    page = f"{LINKS}<{holder}><h1>The title</h1><p>{ONE}<p>{TWO}</p>{comments.format(NOISE)}</{holder}>"
    assert main_text(page).split("\n") == ["The title", ONE, TWO]


@pytest.mark.parametrize(
    "chapter", ["<h2>{}</h2><p>{}</p>", "<section><h2>{}</h2><p>{}</section>"]
)
def test_keeps_chapter_titled_comments(chapter):
    page = f"<article><h1>The title</h1>{chapter.format('Names', ONE)}{chapter.format('Comments', TWO)}</article>"
    assert main_text(page).split("\n") == ["The title", "Names", ONE, "Comments", TWO]


@pytest.mark.parametrize(
    "part, kept",
    [
        (
            "<blockquote><p>So it is.</p><footer>A farmer</footer></blockquote>",
            ["So it is.", "A farmer"],
        ),
        (
            "<p>See <a href=/r>the whole report of the board</a>.</p>",
            ["See the whole report of the board."],
        ),
        ("<p>More: <a href=/r>Another story of the same paper</a></p>", []),
        (
            "<header><p>How it all began.</p><p>By someone</p></header>",
            ["How it all began."],
        ),
        (
            "<p>The sign © is older than the web.</p>",
            ["The sign © is older than the web."],
        ),
        ("<div>Advertisement</div>", []),
        ("<span>Advertisement</span>", []),
        ("<ins data-ad-slot=1>Buy shoes today</ins>", []),
        ("<vendor-ad><div>Buy shoes today</div></vendor-ad>", []),
        ("<div data-testid=newsletter-signup><p>Get our mail every week.</div>", []),
        ("<div aria-hidden=true><p>Loading</div>", []),
        ("<p data-comment-id=7>Open to remarks.</p>", ["Open to remarks."]),
        (
            "<ins datetime=2025-01-02><p>Corrected since.</p></ins>",
            ["Corrected since."],
        ),
        ("<h2>The end</h2>", ["The end"]),
        ("<ul><li><label><input type=checkbox>Two eggs</label></ul>", ["Two eggs"]),
        ("<div data-search-section><p>Short.</div>", ["Short."]),
        ("<table><tr><td data-header=Name>Ann</table>", ["Ann"]),
        ("<div role=article><p>The body.</div>", ["The body."]),
    ],
)
@pytest.mark.parametrize("rest", [[], [TWO]])
def test_classifies_short_blocks_in_middle_and_at_end_of_article(part, kept, rest):
    page = f"<article><h1>The title</h1><p>{ONE}</p>{part}" + "".join(
        f"<p>{text}" for text in rest
    )
    assert main_text(page).split("\n") == ["The title", ONE, *kept, *rest]


@pytest.mark.parametrize(
    "rest",
    ["<div id=filled-by-script></div>", "<a href=/x><img></a>", f"<nav>{LINKS}</nav>"],
)
def test_drops_trailing_heading_followed_by_boilerplate(rest):
    assert (
        main_text(f"<article><p>{ONE}</p><h3>Tell a friend</h3>{rest}</article>") == ONE
    )


@pytest.mark.parametrize(
    "own, theirs, n_words, is_teaser",
    [
        ("h2", "h3", 70, True),
        ("h2", "h2", 15, True),
        ("h1", "h1", 15, True),
        ("h2", "h2", 70, False),
    ],
)
@pytest.mark.parametrize("order", [1, -1])
def test_drops_sibling_article_with_much_shorter_text_or_lower_heading_rank(
    own, theirs, n_words, is_teaser, order
):
    article = ["The title", ONE, TWO]
    sibling = ["Next", generate_text("other", n_words)]
    parts = [(own, article), (theirs, sibling)][::order]
    page = "".join(
        f"<article><{h}>{title}</{h}><p>{'<p>'.join(texts)}</article>"
        for h, (title, *texts) in parts
    )
    assert main_text(page).split("\n") == [
        text for _, part in parts if part is article or not is_teaser for text in part
    ]


def test_keeps_short_paragraph_sharing_class_with_long_paragraphs():
    parts = "".join(
        f"<div class=builder-widget><p>{text}</div>" for text in (ONE, "Short.", TWO)
    )
    assert main_text(f"<article>{parts}<div class=share-this><p>Tell a friend.").split(
        "\n"
    ) == [ONE, "Short.", TWO]


def test_handles_entities_whitespace_inline_markup_and_line_breaks():
    page = "<ARTICLE><p> a&amp;b &lt;p&gt;\n\t&#233;&nbsp; un<b>bro</b>ken <a href=x>link</a><br>on<br> <br>1 < 2"
    assert main_text(page) == "a&b <p> é unbroken link on\n1 < 2"


@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_handles_malformed_html(fragments):
    assert all(
        line == " ".join(line.split())
        for line in main_text("<main>" + "".join(fragments)).split("\n")
    )


def test_handles_edge_case_rows(spark, corpus):
    long_page = "<article>" + "<div><b>" * 20_000 + f"<p>{ONE}" * 5_000
    overlong_entity_page = f"<main>a &#{'9' * 5000}; b"
    rows = [
        (1, None, None),
        (None, "u", ""),
        (2, "u", long_page),
        *[(3, "u", overlong_entity_page)] * 2,
    ]
    actual = with_main_text(
        with_conflicting_columns(frame(spark, f"{PAGES_SCHEMA}, text BIGINT", rows))
    ).collect()
    assert [row.text for row in actual] == [
        "",
        "",
        "\n".join([ONE] * 5_000),
        *["a \N{REPLACEMENT CHARACTER} b"] * 2,
    ]

    assert queries.main_texts(spark, corpus()).collect() == []
    [page] = queries.main_texts(spark, corpus(pages=[(1, "u", "<main>é🌶")])).collect()
    assert tuple(page) == (1, "u", "é🌶", 2)
