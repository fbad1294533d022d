"""The pages written out here are made up for the tests."""

import html
import re
import time
from itertools import pairwise, product

import numpy as np
import pytest

from fieldlake.llm import crf, queries
from fieldlake.llm.frames import read_table
from fieldlake.llm.html_blocks import Page
from fieldlake.llm.html_extraction import (
    bootstrap_labels,
    extract,
    extract_main_text,
    train,
)
from fieldlake.llm.html_features import block_features
from fieldlake.llm.html_layouts import generate_labelled_page
from tests.llm.corpora import (
    get_executed_plan,
    assert_rows_equal,
    get_sample_folder,
    read_sample_rows,
)

ARTICLE_BLOCKS = [
    "River levels fall",
    "After three weeks of rain the river has begun to fall, and the first families have gone back "
    "to the houses on the eastern bank, where the mud still stands a hand high in every room.",
    "What comes next",
    "The council will meet on Friday to decide on the footbridge & the school roof, both of which "
    "were damaged when the water was at its highest, according to the survey published this week.",
    "Boil all water",
    "Nobody was hurt.",
]
BODY_TEMPLATE = (
    "<h1>{}</h1><p>{}<h2>{}</h2><p>{}</p>INSERT<ul><li>{}</ul><p>{}</p>".format(
        *map(html.escape, ARTICLE_BLOCKS)
    )
    .replace("the survey", "<a href='/s'>the\n  survey</a>")
    .replace("river has", "ri<b>ver</b><br>has")
)
NAV_LINKS = "<ul><li><a href='/'>Home</a><li><a href='/n'>News</a><li><a href='/w'>Weather</a></ul>"
COMMENT = (
    "<div><b>reader7</b><p>We lost our boat in this flood and nobody came by.</p></div>"
)
BODY_WITH_ASIDE = BODY_TEMPLATE.replace(
    "INSERT", "<aside><p>Also read our guide to wells.</p></aside>"
)
BODY_WITH_ADVERT = BODY_TEMPLATE.replace(
    "INSERT", "<div class='ad-slot'>Boots at half price.</div>"
)
BODY_WITH_H2_TITLE = BODY_TEMPLATE.replace("INSERT", "").replace("h1>", "h2>")
LAYOUTS = {
    "tags": f"""<header><h1>Valley Post</h1><nav>{NAV_LINKS}</nav></header>
        <div role=dialog><p>We use cookies to make this site work.</p><button>OK</button></div>
        <main><article>{BODY_WITH_ASIDE}
        <section id=comments><h3>Comments</h3>{COMMENT * 3}</section></article></main>
        <form><label>Your mail</label><input></form><footer>&copy; Valley Post</footer>""",
    "classes": f"""<form id=everything><div class="page has-sidebar"><div id=topMenu>{NAV_LINKS}</div>
        <div class=post-body>{BODY_WITH_ADVERT}</div>
        <div class=sidebar><p>The Valley Post has reported from the river since 1990.</p></div>
        <div class=commentlist>{COMMENT * 2}</div><div class=site-footer>Imprint.</div></form>""",
    "no hints": f"""<div>{NAV_LINKS}</div><div><div>{BODY_TEMPLATE.replace("INSERT", "")}</div>
        <div><h3>More</h3>{NAV_LINKS}</div></div>
        <div>&copy; Valley Post | <a href=/i>Imprint</a></div>""",
    "site name as the top heading": f"""<div id=header><h1>Valley Post</h1></div>
        <div id=content>{BODY_WITH_H2_TITLE}</div><div id=footer>Imprint.</div>""",
    "site name without hints": f"""<div><h1>Valley Post</h1></div><div>{NAV_LINKS}</div>
        <div>{BODY_WITH_H2_TITLE}</div><div>&copy; Valley Post</div>""",
    "comments under a top heading": f"""<article>{BODY_WITH_ASIDE}</article>
        <section class=comments><h1>Your views</h1>{COMMENT * 30}</section>""",
}
PLAIN_BODY = BODY_TEMPLATE.replace("INSERT", "")
ARTICLES = {
    "research": PLAIN_BODY.replace("<h2>", "<section id=research><h2>"),
    "discussion": PLAIN_BODY.replace("<h2>", "<section id=discussion><h2>"),
    "commentary": PLAIN_BODY.replace("</h2>", "</h2><div class=commentary>"),
    "linked headline": PLAIN_BODY.replace("<h1>", "<h1><a href=/r>").replace(
        "</h1>", "</a></h1>"
    ),
    "inline advert": PLAIN_BODY.replace(
        "rain ", "rain <span class=advert><span>Buy</span> boots.</span>"
    ),
    "hidden span": PLAIN_BODY.replace(
        "Friday", "Fri<span style='display:none'>unseen</span>day"
    ),
    "unclosed advert": PLAIN_BODY.replace(
        "<h2>", "<b class=ad>Boots at half price<h2>"
    ),
    "nested drawings": PLAIN_BODY.replace(
        "rain ", "rain <svg><svg></svg><text>axis</text></svg>"
    ),
    "discussion by readers": f"{PLAIN_BODY}<section id=discussion><h3>Discussion</h3>{COMMENT * 3}",
}
LAYOUTS |= {
    name: f"<nav>{NAV_LINKS}</nav><article>{body}</article><footer>&copy; Valley Post</footer>"
    for name, body in ARTICLES.items()
}


@pytest.fixture(scope="module")
def model(spark):
    return train(bootstrap_labels(read_table(spark, get_sample_folder(), "pages")))


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_main_text_from_unseen_layouts(model, layout):
    page = f"<html><head><title>Post</title><style>p {{}}</style></head><body>{LAYOUTS[layout]}"
    assert extract_main_text(model, page) == "\n\n".join(ARTICLE_BLOCKS)


def test_held_out_accuracy(model):
    words = " ".join(ARTICLE_BLOCKS).split()
    pages = [Page(generate_labelled_page(words, seed)) for seed in range(200)]
    correct = [
        label == block.marked
        for page in pages
        for label, block in zip(model.decode(block_features(page)), page.blocks)
    ]
    assert sum(correct) / len(correct) > 0.97


def test_viterbi_and_marginals_match_brute_force():
    rng = np.random.default_rng(9)
    for length in [1, 2, 5, 7] * 5:
        scores, transitions = rng.normal(size=length), rng.normal(size=(2, 2))
        weights = {
            labels: np.exp(
                scores @ labels + sum(transitions[step] for step in pairwise(labels))
            )
            for labels in product((0, 1), repeat=length)
        }
        model = crf.ChainModel(
            {str(i): score for i, score in enumerate(scores.tolist())},
            transitions.tolist(),
        )
        assert tuple(model.decode([[str(i)] for i in range(length)])) == max(
            weights, key=weights.get
        )

        marginals, transition_counts = crf.compute_marginals(
            scores, transitions, [np.array([i]) for i in range(1, length)]
        )
        assert marginals == pytest.approx(
            np.average(list(weights), 0, list(weights.values()))
        )
        zero_to_one_counts = [
            list(pairwise(labels)).count((0, 1)) for labels in weights
        ]
        assert transition_counts[0, 1] == pytest.approx(
            np.average(zero_to_one_counts, weights=list(weights.values()))
        )


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        (
            "<p>a<script>x = '</p>'</script>b<!-- <p>c --> &lt;d&#62; &amp;amp;",
            ["ab <d> &amp;"],
        ),
        ("a<div title='>'>b</span></div></div>c&d>e < f", ["a", "b", "c&d>e < f"]),
        (
            "<table><tr><td>a<td>b<tr><td>c</table><![odd]>d<hr>e<a href='cut",
            list("abcde"),
        ),
        ("<svg><text>a</text></svg><select><option>b</select><P>c\t\n d</P>", ["c d"]),
        (
            "<p>a <x-term>b</x-term> <math><mi>c</mi></math>.</p><x-box>d</x-box>",
            ["a b c.", "d"],
        ),
    ],
)
def test_parses_html_into_text_blocks(page, blocks):
    assert [block.text for block in Page(page).blocks] == blocks


def test_pathological_markup_takes_linear_time(model):
    start = time.process_time()
    for fragment in ("<div>x", "<a ", "</p>", "<b>", "<!--"):
        extract_main_text(model, fragment * 30_000)
    assert time.process_time() - start < 20


def test_handles_edge_case_rows(spark, model):
    paragraphs = [
        f"Paragraph {number} of a very long article goes on and on."
        for number in range(20_000)
    ]
    long_page = "<article><p>" + "<p>".join(paragraphs)
    rows = [
        (1, None),
        (2, ""),
        (None, LAYOUTS["tags"]),
        (None, LAYOUTS["tags"]),
        (3, long_page),
    ]
    pages_df = spark.createDataFrame(rows, "page_id long, html string").selectExpr(
        "*", "1 AS text", "2 AS N_CHARS"
    )
    expected_texts = [
        "",
        "",
        "\n\n".join(ARTICLE_BLOCKS),
        "\n\n".join(ARTICLE_BLOCKS),
        "\n\n".join(paragraphs),
    ]
    result_df = extract(pages_df, model).drop("html")
    assert_rows_equal(
        result_df,
        [(row[0], text, len(text)) for row, text in zip(rows, expected_texts)],
    )
    assert "Exchange" not in get_executed_plan(result_df)


def test_empty_input_trains_model_and_returns_no_rows(spark):
    pages_df = spark.createDataFrame([], "html string")
    assert (
        extract(pages_df, train(bootstrap_labels(pages_df, count=20))).collect() == []
    )


def test_extracts_articles_from_sample_pages(spark):
    def get_article_text(page):
        blocks = re.split(
            "</?(?:p|h1)>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        texts = (
            " ".join(html.unescape(re.sub("<[^>]*>", " ", block)).split())
            for block in blocks
        )
        return "\n\n".join(filter(None, texts))

    pages = read_sample_rows("pages", "page_id", "url", "html", size="sf0.01")
    assert_rows_equal(
        queries.page_texts(spark, get_sample_folder("sf0.01")),
        [
            (page_id, url, get_article_text(page), len(get_article_text(page)))
            for page_id, url, page in pages
        ],
    )
