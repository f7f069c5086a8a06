"""Tests for main text extraction, using hand-written synthetic HTML pages."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starweave.llm.html_blocks import parse_blocks
from starweave.llm.html_extraction import BlockLabeller
from starweave.llm.html_features import build_block_features
from starweave.llm.html_layouts import generate_labelled_layout
from starweave.llm.lstm import BiLSTM, TrainingParams
from starweave.sources.literals import create_small_df
from tests.llm.corpus import prose, with_conflicting_columns
from tests.support import assert_same_rows

TITLE = "The harbour gets a new ferry"
ARTICLE_PARAGRAPHS = [
    "After two years of delay the town has launched its new ferry, which will carry up to three "
    "hundred people across the bay every half hour, the harbour master said on Monday.",
    "Fares stay the same.",
    "The old boat, built in 1961, will be moored at the museum pier & opened to visitors in the "
    "summer, once volunteers have finished painting it.",
]
PARAGRAPHS_HTML = "".join(
    f"<p>{text.replace('&', '&amp;')}</p>" for text in ARTICLE_PARAGRAPHS
)
NAV_LINKS_HTML = (
    "<ul><li><a href=/>Start</a><li><a href=/s>Sport</a><li><a href=/w>Weather</a></ul>"
)
READER_COMMENT = "I took the old boat to school every day for nine years and I shall miss it very much."

LAYOUTS = {
    "semantic": f"""<!DOCTYPE html><html><head><title>Gazette</title><style>p{{}}</style></head>
        <body><header><h1><a href=/>Bay Gazette</a></h1><p>News since 1890</p><nav>{NAV_LINKS_HTML}</nav>
        </header><main><article><header><h1>{TITLE}</h1></header>{PARAGRAPHS_HTML}
        <footer>Filed under boats</footer></article><section id="comments"><h2>2 comments</h2>
        <article><p>{READER_COMMENT}</p></article><article><p>{READER_COMMENT}</p></article></section></main>
        <aside><h3>About</h3><p>{READER_COMMENT}</p></aside><footer>&copy; Bay Gazette</footer>""",
    "class names": f"""<div id="cookieBanner">This site stores cookies. <button>OK</button></div>
        <div class="top-menu">{NAV_LINKS_HTML}</div><div class="wrap"><div class="post"><h1>{TITLE}</h1>
        <div class="ad-slot">Cheap flights to the sun, book today and save.</div>{PARAGRAPHS_HTML}
        <form><label>Get our letter</label><input><button>Send</button></form></div>
        <div class="comment-list"><div class="comment"><b>Kim</b><p>{READER_COMMENT}</p></div></div>
        <div id="sidebar"><p>{READER_COMMENT}</p></div></div><div class="site_footer">Imprint</div>""",
    "no names": f"""<div class="x1">{NAV_LINKS_HTML}</div><div class="x2"><div class="x3"><h1>{TITLE}</h1>
        {PARAGRAPHS_HTML}</div><div class="x4"><h3>More</h3>{NAV_LINKS_HTML}</div></div>
        <div class="x5"><p>© 2020 Bay Gazette. All rights reserved.</p></div>""",
    "unnamed comments": f"""<nav>{NAV_LINKS_HTML}</nav><article><h1>{TITLE}</h1>{PARAGRAPHS_HTML}</article>
        <div><h3>What readers say</h3><div><b>Kim</b><p>{READER_COMMENT}</p></div>
        <div><b>Sam</b><p>{READER_COMMENT} {READER_COMMENT}</p></div></div><footer>Imprint</footer>""",
    "misleading wrapper": f"""<form id="all"><div class="layout with-sidebar"><nav>{NAV_LINKS_HTML}</nav>
        <div id="content"><h1>{TITLE}</h1>{PARAGRAPHS_HTML}</div><aside>{READER_COMMENT}</aside></div></form>""",
    "table": f"""<table><tr><td colspan=2><a href=/>Bay Gazette</a></td></tr><tr><td>{NAV_LINKS_HTML}</td>
        <td><h1>{TITLE}</h1>{PARAGRAPHS_HTML}</td></tr><tr><td>© Bay Gazette</td></tr></table>""",
    "bare": f"<h1>{TITLE}</h1>{PARAGRAPHS_HTML}",
    "bare between landmarks": f"""<header>Bay Gazette</header><nav>{NAV_LINKS_HTML}</nav><h1>{TITLE}</h1>
        {PARAGRAPHS_HTML}<footer>Imprint</footer>""",
}


def table(spark, rows: list[tuple]):
    return with_conflicting_columns(
        create_small_df(spark, rows, "page_id bigint, url string, html string")
    )


def make_simple_page(paragraphs: list[str]) -> str:
    body = "".join(f"<p>{text}" for text in paragraphs)
    return f"<nav>{NAV_LINKS_HTML}</nav><article><h1>{TITLE}</h1>{body}</article><footer>Imprint</footer>"


def extract_block_texts(html: str) -> list[str]:
    return [block.text for block in parse_blocks(html)[0]]


@pytest.fixture(scope="module")
def labeller(spark) -> BlockLabeller:
    pages = [
        (i, None, make_simple_page([prose((i, n), 40) for n in range(i % 5)]))
        for i in range(40)
    ]
    return BlockLabeller.fit(table(spark, [*pages, (None, None, None), (41, "", "")]))


@pytest.mark.parametrize(
    ("html", "expected"),
    [
        (
            "<p>a<b>b</b>\n\t c<br>d<p> &lt;e&gt;&nbsp;&#233;&amp;amp; ",
            ["ab c d", "<e> é&amp;"],
        ),
        (
            '<script>"</p>x"</script><!-- <p>y --><STYLE>z</STYLE>a<title>t</title>',
            ["a"],
        ),
        (
            '<div title="a > b">one<div>two</div>three</div></div>four',
            "one two three four".split(),
        ),
        ("1 < 2 and 3 > 2 <svg/>stay <img src=x>", ["1 < 2 and 3 > 2 stay"]),
        (
            "<ul><li>a<li>b</ul><my-card>c</my-card>d<script>never closed",
            ["a", "b", "c", "d"],
        ),
        ("a<br> <br>b<br>c<span class=ad>d</span>", ["a", "b c", "d"]),
        pytest.param(f"a&#{'9' * 5000};b", ["a\ufffdb"], id="overlong reference"),
        ("<p> </p><p></p>", []),
    ],
)
def test_blocks_are_decoded_and_trimmed(html, expected):
    assert extract_block_texts(html) == expected


def test_unclosed_link_and_banner_image_do_not_affect_later_blocks():
    blocks, _ = parse_blocks(
        '<div><a href=/>menu</div><a name=top><img class="banner"><p>text'
    )
    assert [(block.n_link_chars, block.element.depth) for block in blocks] == [
        (4, 1),
        (0, 1),
    ]


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from([*"<>/\"'=&; a", "<p", "<li>", "</div>", "<a>", "<!--", "&#"])
    )
)
def test_features_are_finite_for_arbitrary_markup(fragments):
    blocks, elements = parse_blocks("".join(fragments))
    features = build_block_features(blocks, elements)
    assert len(features) == len(blocks) and np.isfinite(features).all()


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    base_network = BiLSTM.untrained(3, TrainingParams(dense_size=4, state_size=2), rng)
    network = BiLSTM(
        {name: value.astype(float) for name, value in base_network.weights.items()}
    )
    sequences = [rng.normal(size=(length, 3)) for length in (5, 2)]
    labels = [np.array([1, 0, -1, 1, 0]), np.array([0, 1])]

    def compute_loss() -> float:
        probs = np.concatenate(network.probabilities(sequences))
        y_true = np.concatenate(labels)
        return -np.log(np.where(y_true == 1, probs, 1 - probs))[y_true >= 0].mean()

    for name, gradient in network.gradients(sequences, labels).items():
        delta = 1e-7 * rng.normal(size=gradient.shape)
        base_loss = compute_loss()
        network.weights[name] += delta
        assert compute_loss() - base_loss == pytest.approx(
            (gradient * delta).sum(), rel=1e-3, abs=1e-13
        )


def test_lstm_is_bidirectional_and_batched_sequences_are_independent():
    rng = np.random.default_rng(0)
    network = BiLSTM.untrained(3, TrainingParams(), rng)
    sequence, long_sequence = (
        rng.normal(size=(n, 3)).astype(np.float32) for n in (5, 9)
    )
    baseline = network.probabilities([sequence])[0]
    assert network.probabilities([long_sequence, sequence])[1] == pytest.approx(
        baseline, abs=1e-6
    )
    for timestep in (0, -1):
        perturbed = sequence.copy()
        perturbed[timestep] += 1
        assert abs(network.probabilities([perturbed])[0][2] - baseline[2]) > 1e-5


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(labeller, layout):
    assert labeller.main_texts([LAYOUTS[layout]])[0].split("\n\n") == [
        TITLE,
        *ARTICLE_PARAGRAPHS,
    ]


def test_accuracy_on_held_out_layouts_in_another_language(labeller):
    pages = [
        generate_labelled_layout(" ".join(ARTICLE_PARAGRAPHS).split(), f"held out {n}")
        for n in range(300)
    ]
    probs = labeller.network.probabilities(
        [build_block_features(*page[:2]) for page in pages]
    )
    y_true = np.concatenate([page[2] for page in pages])
    assert ((np.concatenate(probs) >= 0.5) == y_true).mean() > 0.97


def test_reloaded_model_handles_edge_cases(spark, labeller, tmp_path):
    paragraphs = [" ".join(prose(n, 1 + n % 60).split()) for n in range(5000)]
    nested_html = "<div>" * 5000 + make_simple_page(ARTICLE_PARAGRAPHS)
    cases = [
        (1, "a", None, []),
        (2, None, "", []),
        (3, "c", f"<nav>{NAV_LINKS_HTML}</nav><script>x</script>", []),
        (None, "d", make_simple_page(paragraphs), [TITLE, *paragraphs]),
        (5, "e", nested_html, [TITLE, *ARTICLE_PARAGRAPHS]),
        (5, "e", nested_html, [TITLE, *ARTICLE_PARAGRAPHS]),
    ]
    labeller.save(spark, f"{tmp_path}/labeller.json")
    loaded = BlockLabeller.load(spark, f"{tmp_path}/labeller.json")
    actual = loaded.extract(table(spark, [case[:3] for case in cases]))
    assert_same_rows(actual, [(*case[:2], "\n\n".join(case[3])) for case in cases])


def test_empty_input_returns_no_rows(spark):
    pages = table(spark, [])
    assert BlockLabeller.fit(pages).extract(pages).count() == 0
