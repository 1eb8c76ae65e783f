import html
import re

import pytest

from flatscope.llm import extraction
from flatscope.llm.extraction import extract_articles
from flatscope.llm.page_tree import Node, Page, parse_page
from flatscope.llm.queries import page_texts
from flatscope.llm.stages import read_table
from flatscope.llm.wrappers import Slot, induce_wrapper, extract_main_text, match_trees
from flatscope.session import create_local_df
from tests.llm.support import prose
from tests.support import to_sorted_tuples

PAGE_SCHEMA = "page_id bigint, url string, html string"

# Synthetic page layouts. ``legal`` is the same on every page, ``advert`` rotates, and the other fields vary by page.
LAYOUTS = {
    "semantic": """<title>{title}</title><script>var p = "<p>no</p>";</script><header><h1>Site</h1></header>
        <nav><a href=/>{teaser}</a></nav><div id=cookieBar>{legal}</div><main><article><header><h1>{title}</h1></header>
        {body}<div class="ad-slot">{teaser}</div><footer>{teaser}</footer></article><section id=comments>
        <article><p>{comment}</article></section></main><aside>{teaser}</aside><form><label>Mail</label></form>""",
    "unnamed_boxes": """<div class=k1><div><a href=/>Home</a> <a href=/x>{teaser}</a></div></div>
        <div class=k2><p>{legal}</p></div><div class=k3><h1>{title}</h1><div class=tools>Print this</div>
        <div class=text7>{body}<p>Thanks for reading!</p></div>
        <div class=z><div class=c><b>{teaser}</b><p>{comment}</div>
        <div class=c><b>{teaser}</b><p>{comment} too</div></div></div><div class=k4>{teaser}</div>""",
    "table": """<table><tr><td><ul><li><a href=/>{teaser}<li><a href=/a>About</a></ul><td><h1>{title}</h1>{body}
        <tr><td colspan=2>{legal}</table>""",
    "wrapped_in_hints": """<form id=page><div class="layout-sidebar"><div class=story><h1>{title}</h1>{body}</div>
        <div class=sidebar>{teaser}</div></div></form>""",
    "comments_under_a_heading": """<article><h1>{title}</h1><div>{body}</div><section><h3>Comments (1)</h3>
        <div><b>{teaser}</b><p>{comment}</div></section></article>""",
    "nested_articles": "<article><h1>{title}</h1>{body}<section><article><p>{comment}</article></section></article>",
    "lesser_headline": "<div class=a><h1>Site</h1></div><div class=b><h2>{title}</h2><div class=t>{body}</div></div>",
    "rotating_advert": "<div class=b><h1>{title}</h1><div>{advert}</div>{body}</div><div>{legal}</div>",
}


def generate_article(seed: int) -> list[str]:
    return [
        prose(seed, 5),
        *(prose(100 * seed + i, 25) for i in range(1, 2 + seed % 3)),
    ]


def page(layout: str, seed: int, blocks: list[str] | None = None) -> str:
    title, *paragraphs = blocks or generate_article(seed)
    fields = {
        "legal": prose(-1, 150),
        "teaser": prose(seed + 5000, 6),
        "comment": prose(seed + 9000, 40),
    }
    fields["advert"] = prose(7000 + seed % 2, 8)
    return LAYOUTS[layout].format(
        title=title, body="".join(f"<p>{text}</p>" for text in paragraphs), **fields
    )


def extract_main_texts(pages: list[str], sample_size: int = 16) -> list[str]:
    parsed_pages = [Page.from_json(parse_page(markup).to_json()) for markup in pages]
    wrapper = induce_wrapper(parsed_pages[:sample_size])
    return [extract_main_text(parsed_page, wrapper) for parsed_page in parsed_pages]


def test_tree_matching_preserves_order_and_prefers_equal_names():
    slots = Slot(
        "body",
        "",
        children=[
            Slot("nav", ""),
            Slot("div", "a"),
            Slot("div", "b"),
            Slot("footer", ""),
        ],
    )
    nodes = Node(
        "body", children=[Node("footer"), Node("nav"), Node("div", "b"), Node("aside")]
    )
    pairs = match_trees(slots, nodes).children
    assert [(pair.slot.tag, pair.slot.name, pair.node.name) for pair in pairs] == [
        ("nav", "", ""),
        ("div", "b", "b"),
    ]


@pytest.mark.parametrize("layout", LAYOUTS)
def test_wrapper_extracts_sampled_and_unseen_pages(layout):
    seeds = range(1, 12)
    assert extract_main_texts([page(layout, seed) for seed in seeds], 5) == [
        "\n".join(generate_article(seed)) for seed in seeds
    ]


def test_unmarked_boilerplate_is_not_detected_from_single_page():
    assert "Thanks for reading!" in extract_main_texts([page("unnamed_boxes", 2)])[0]


def test_duplicate_articles_and_shared_paragraphs_are_not_boilerplate():
    duplicates = [
        generate_article(2),
        generate_article(2),
        [*generate_article(2)[:-1], prose(77, 25)],
    ]
    duplicate_pages = [
        page("semantic", seed, blocks) for seed, blocks in enumerate(duplicates)
    ]
    assert extract_main_texts(duplicate_pages) == list(map("\n".join, duplicates))
    overlapping = [
        generate_article(seed) + [prose(55, 30)] * (seed % 2) for seed in range(1, 9)
    ]
    assert extract_main_texts(
        [page("semantic", 1, blocks) for blocks in overlapping]
    ) == list(map("\n".join, overlapping))


def test_keeps_article_section_titled_comments():
    blocks = [*generate_article(9), "Comments", prose(10, 25)]
    tutorial = page("semantic", 9, blocks).replace(
        "<p>Comments</p>", "<h2>Comments</h2>"
    )
    assert extract_main_texts(
        [*(page("semantic", seed) for seed in range(1, 6)), tutorial]
    )[-1] == "\n".join(blocks)


def test_different_layout_falls_back_to_single_page_wrapper():
    pages = [
        *(page("unnamed_boxes", seed) for seed in range(1, 5)),
        page("semantic", 9),
    ]
    assert extract_main_texts(pages, 4)[-1] == "\n".join(generate_article(9))


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        (
            "<p> a &amp;\n\t<b>b</b>c&#233; &lt;p&gt; <p>d<br>e<br> <br>f",
            "a & bcé <p>\nd e\nf",
        ),
        (
            "<p>a<![x y]>b<!-- c --><p hidden>d<p style='display: none'>e<p>f<a href='",
            "ab\nf",
        ),
        (
            "<article><h2>a</h2><ul><li>b<li>c<ol><li>d</ol></ul>e<h2>f</h2><table><tr><td>g<td>h",
            "a\nb\nc\nd\ne\nf\ng\nh",
        ),
        ("<div>" * 5000 + "deep" + "</span>" * 5000, "deep"),
        ("<nav>only a menu</nav>", ""),
        ("plain AT&T", "plain AT&T"),
    ],
    ids=["inline", "damaged", "lists", "deep", "no article", "no markup"],
)
def test_blocks_are_decoded_trimmed_and_kept_in_order(markup, text):
    assert extract_main_text(parse_page(markup), None) == text


def test_finds_article_after_hundreds_of_alternating_divs():
    divs = "".join(
        f"<div class={'ab'[i % 2]}><a href=/>link</a></div>" for i in range(350)
    )
    assert extract_main_text(
        parse_page(f"{divs}<article><p>{prose(1)}</article>"), None
    ) == prose(1)


def test_large_host_is_split_and_template_applies_in_every_partition(
    spark, monkeypatch
):
    monkeypatch.setattr(extraction, "MAX_UNSPLIT_PAGES", 100)
    monkeypatch.setattr(extraction, "PART_PAGES", 50)
    rows = [
        (seed, f"http://example.org/{seed}", page("unnamed_boxes", seed))
        for seed in range(1, 300)
    ]
    articles_df = extract_articles(
        create_local_df(spark, rows, PAGE_SCHEMA), group_pages=16
    )
    assert to_sorted_tuples(articles_df, "page_id", "text") == [
        (seed, "\n".join(generate_article(seed))) for seed in range(1, 300)
    ]
    assert articles_df.selectExpr("spark_partition_id()").distinct().count() > 1


def test_partition_count_scales_with_page_count(spark, monkeypatch):
    monkeypatch.setattr(extraction, "MAX_TASK_PAGES", 10)
    articles_df = extract_articles(
        create_local_df(
            spark, [(n, f"http://{n}.example", "<p>a") for n in range(120)], PAGE_SCHEMA
        )
    )
    assert articles_df.selectExpr("spark_partition_id()").distinct().count() == 12


def test_empty_table_yields_no_articles(spark):
    pages_df = create_local_df(spark, [], PAGE_SCHEMA)
    assert extract_articles(pages_df).count() == 0


def test_query_returns_text_of_article_elements(spark, medium_input):
    expected = []
    for page_id, url, markup in to_sorted_tuples(
        read_table(spark, medium_input, "pages")
    ):
        blocks = re.split(
            "</?(?:p|h1)>", re.search("(?s)<article>(.*)</article>", markup)[1]
        )
        lines = (
            " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
            for block in blocks
        )
        text = "\n".join(filter(None, lines))
        expected.append((page_id, url, text, len(text)))
    assert to_sorted_tuples(page_texts(spark, medium_input)) == expected
