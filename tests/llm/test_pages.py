"""Tests for main text extraction from HTML. All pages here are synthetic."""

import html
import re
from itertools import product
from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.support import read_sample_rows, table
from tests.support.compare import assert_same_rows, collect_rows
from tonearm.llm.pages.blocks import extract_leaf_blocks
from tonearm.llm.pages.crf import Chain, ChainModel, NegativeLogLikelihood
from tonearm.llm.pages.extractor import MainTextExtractor
from tonearm.llm.pages.features import (
    NUM_TRANSITION_TYPES,
    extract_block_features,
    get_transition_types,
)
from tonearm.llm.pages.training_pages import (
    derive_labelled_pages,
    generate_random_layout,
)
from tonearm.llm.queries import page_texts
from tonearm.sources.parquet import read_table

TITLE = "Harbour bridge reopens"
FIRST_PARAGRAPH = "The bridge reopened on Monday after repairs that took far longer than the council had planned for."
SECOND_PARAGRAPH = "Engineers replaced every cable, and the deck is now wide enough for a cycle lane on either side."
COMMENT_TEXT = "I have lived here for thirty years and never seen such a waste of money, whatever they may tell us now."
MENU_HTML = '<ul><li><a href="/">Home</a><li><a href="/news">News</a><li><a href="/about">About us</a></ul>'
ARTICLE_HTML = f"<h1>{TITLE}</h1><p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p>"

LAYOUTS = {
    "semantic": f"<header><h1>Daily</h1><nav>{MENU_HTML}</nav></header><main><article>{ARTICLE_HTML}</article>"
    f'<section id="comments"><h2>Comments</h2><article><p>{COMMENT_TEXT}</p></article></section></main>'
    f"<aside><p>{COMMENT_TEXT}</p></aside><footer><p>{COMMENT_TEXT}</p></footer>",
    "named": f'<div id="cookieNotice"><p>{COMMENT_TEXT}</p><button>OK</button></div><div class="top-menu">{MENU_HTML}</div>'
    f'<div class="post-body">{ARTICLE_HTML}</div><div class="comment-list"><p>{COMMENT_TEXT}</p><p>{COMMENT_TEXT}</p><p>{COMMENT_TEXT}</p></div>'
    f'<div class="site-footer">{COMMENT_TEXT}</div>',
    "unnamed": f'<div class="x1">{MENU_HTML}</div><div class="x2">{ARTICLE_HTML}</div><div class="x3">&copy; Daily {MENU_HTML}</div>',
    "table": f"<table><tr><td>{MENU_HTML}<td>{ARTICLE_HTML}<tr><td>&copy; Daily</table>",
    "interrupted": f'<nav>{MENU_HTML}</nav><article><header><h1>{TITLE}</h1></header><p>{FIRST_PARAGRAPH}<div class="advert">{COMMENT_TEXT}'
    f"</div><p>{SECOND_PARAGRAPH}<form><p>{COMMENT_TEXT}</p><button>Send</button></form><aside>{COMMENT_TEXT}</aside></article>",
    "bare": ARTICLE_HTML,
}


@pytest.fixture(scope="module")
def extractor(spark, sample_dir) -> MainTextExtractor:
    return MainTextExtractor.fit(
        derive_labelled_pages(read_table(spark, sample_dir, "pages"))
    )


def test_query_extracts_every_article(spark, sample_dir):
    expected = []
    for page in read_sample_rows(sample_dir, "pages"):
        fragments = re.split(
            r"</?(?:p|h1)>",
            re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1],
        )
        lines = (
            " ".join(html.unescape(re.sub("<[^>]*>", " ", fragment)).split())
            for fragment in fragments
        )
        text = "\n".join(filter(None, lines))
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_same_rows(page_texts(spark, sample_dir), expected)


@pytest.mark.parametrize("name", LAYOUTS)
def test_handwritten_layouts(extractor, name):
    assert extractor.extract(LAYOUTS[name]).split("\n") == [
        TITLE,
        FIRST_PARAGRAPH,
        SECOND_PARAGRAPH,
    ]


def test_held_out_accuracy(extractor):
    pages = [
        generate_random_layout(
            f"{FIRST_PARAGRAPH} {COMMENT_TEXT}".split(), Random(seed)
        )
        for seed in range(300)
    ]
    pairs = [
        (set(extractor.extract(page).splitlines()), set(text.splitlines()))
        for page, text in pages
    ]
    assert sum(len(actual ^ expected) for actual, expected in pairs) < 0.04 * sum(
        len(expected) for _, expected in pairs
    )


def test_edge_case_rows(spark, extractor):
    long_page = (
        f"<article><h1>{TITLE}</h1>{f'<p><b>{FIRST_PARAGRAPH}' * 5000}</article>"
    )
    pages = [
        None,
        "",
        "<",
        f"<nav>{MENU_HTML}</nav>",
        "<div>" * 5000,
        ARTICLE_HTML,
        ARTICLE_HTML,
        long_page,
    ]
    actual = collect_rows(
        table(spark, zip(pages), "html string").select(extractor.main_text("html"))
    )
    article_text = f"{TITLE}\n{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}"
    assert [text for [text] in actual] == [
        "",
        "",
        "<",
        "",
        "",
        article_text,
        article_text,
        "\n".join([TITLE, *[FIRST_PARAGRAPH] * 5000]),
    ]


def test_empty_input(spark):
    assert (
        MainTextExtractor.fit(
            derive_labelled_pages(table(spark, [], "html string"))
        ).extract(ARTICLE_HTML)
        == ""
    )


def test_extracts_leaf_blocks():
    page = (
        "<title>t</title><style>p{}</style><script>'</p>'</script><!-- no --><![if x]><P>a&amp;b &#x41;&nbsp;\n"
        "<B>c</b>d<br>e<p>&lt;f&gt;<div>g<svg><text>no</text></svg><ul><li>h<li>i</ul>j</span></div>k"
    )
    assert [block.text for block in extract_leaf_blocks(page)] == [
        "a&b A cd e",
        "<f>",
        "g",
        "h",
        "i",
        "j",
        "k",
    ]


@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <div> </div> <li> <td> <tr> <a> </a> <svg> <hr> <![ <!-- < & x y".split()
        )
    )
)
def test_extracts_features_from_malformed_html(fragments):
    blocks = extract_leaf_blocks("".join(fragments))
    assert len(extract_block_features(blocks)) == len(blocks) and all(
        0 <= transition < NUM_TRANSITION_TYPES
        for transition in get_transition_types(blocks)
    )


def test_likelihood_gradient_and_decoding_match_brute_force():
    chain = Chain(
        [["a"], ["a", "b"], ["b"], [], ["a"]],
        [0, 1, 0, 1, 1],
        [True, False, False, True, True],
    )
    likelihood = NegativeLogLikelihood([chain], 2)
    params = np.random.default_rng(0).normal(size=likelihood.size)
    weights, transitions = likelihood.split(params)
    model = ChainModel(
        dict(zip(likelihood.names, weights.tolist(), strict=True)), transitions.tolist()
    )

    def score(labels: tuple[bool, ...]) -> float:
        emission_score = sum(
            model.weights[name]
            for i, names in enumerate(chain.features)
            for name in names
            if labels[i]
        )
        return emission_score + sum(
            model.transitions[chain.steps[i]][labels[i - 1]][labels[i]]
            for i in range(1, 5)
        )

    scores = {labels: score(labels) for labels in product([False, True], repeat=5)}
    loss, gradient = likelihood.loss_and_gradient(params)
    perturbed_losses = [
        likelihood.loss_and_gradient(params + 1e-6 * axis)[0]
        for axis in np.eye(len(params))
    ]
    assert loss == pytest.approx(
        np.logaddexp.reduce(list(scores.values())) - scores[tuple(chain.labels)]
    )
    assert gradient == pytest.approx(
        (np.array(perturbed_losses) - loss) / 1e-6, abs=1e-4
    )
    assert tuple(model.decode(chain.features, chain.steps)) == max(
        scores, key=scores.get
    )
