"""Tests for main-text extraction, using synthetic HTML pages."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from barovane.llm import html_extraction, lstm
from barovane.llm.html_blocks import leaf_blocks
from barovane.llm.html_extraction import extract_main_text, fit_block_labeller
from tests.builders import collect_sorted_rows
from tests.llm.corpora import generate_text, table, add_conflicting_columns

PAGES_SCHEMA = "page_id bigint, html string"
LINKS = "<ul>" + "<li><a href='/'>thing</a>" * 5 + "</ul>"
TRAINING_LAYOUT = (
    "<nav>{links}</nav><article>{article}</article><footer>{noise}</footer>"
)
# Layouts held out from training.
OTHER_LAYOUTS = [
    """<header><h1>Site</h1>{links}</header><div class="cookie-banner">{noise}</div><main><article>
    {article}<div class="share">{links}</div><section id="comments"><p>{noise}<p>{noise}</section>
    </article><aside><p>{noise}</p></aside></main><form><label>Mail</label></form>""",
    """<body class="has-sidebar"><div id="topMenu">{links}</div><div class="x7 post-body">{article}
    </div><div class="comment"><p>{noise}</p></div><div class="site-footer">{noise}</div>""",
    "<div>{links}</div><div>{article}</div><div>{links}</div>",
]


def page(layout: str, seed: int) -> tuple[str, str]:
    """Generate a page and return its HTML and expected main text."""
    blocks = [generate_text(5, seed)] + [
        generate_text(8 + (seed + n * 37) % 90, seed + n) for n in range(2 + seed % 6)
    ]
    article = f"<h1>{blocks[0]}</h1>" + "".join(
        f"<p>{block}</p>" for block in blocks[1:]
    )
    return layout.format(
        links=LINKS, article=article, noise=generate_text(14, -seed)
    ), "\n".join(blocks)


@pytest.fixture(scope="module")
def labeller(spark):
    return fit_block_labeller(
        table(
            spark, [(n, page(TRAINING_LAYOUT, n)[0]) for n in range(60)], PAGES_SCHEMA
        )
    )


@pytest.mark.parametrize(
    "html, texts",
    [
        ("<p>a &amp;lt; <b>b</b>c&nbsp;&#x41;\n d<br>e<p>f", ["a &lt; bc A d e", "f"]),
        (
            '<title>t</title><script>x="</p>"</script>a<!-- c --><style>p{}</style>b',
            ["ab"],
        ),
        ("</div><ul><li>a<li>b</ul>c<table><tr><td>d<td>e</table>", list("abcde")),
        ("<![odd]>a < b &#" + "9" * 5000 + ";", ["a < b �"]),
        ("<div>" * 20_000 + "deep", ["deep"]),
    ],
    ids=["references", "unseen", "unclosed", "malformed", "deep"],
)
def test_parses_leaf_blocks(html, texts):
    assert [block.text for block in leaf_blocks(html)] == texts


@given(
    st.lists(
        st.sampled_from([*'<>/!-[]&#;= "', "p", "a", "script", "CDATA", "class", "li"])
    )
)
def test_parses_arbitrary_markup(parts):
    assert all(block.text for block in leaf_blocks("".join(parts)))


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = lstm.init_weights(3, 2, rng)
    inputs = rng.normal(size=(7, 3))
    offsets = np.array([0, 2, 2, 7])
    logit_grads = rng.normal(size=7)
    weight_grads, input_grads = lstm.ForwardPass(weights, inputs, offsets).gradients(
        logit_grads
    )
    for values, gradient in [
        (inputs, input_grads),
        *((weights[n], weight_grads[n]) for n in weights),
    ]:
        baseline = lstm.ForwardPass(weights, inputs, offsets).logits @ logit_grads
        perturbation = 1e-7 * rng.normal(size=values.shape)
        values += perturbation
        delta = (
            lstm.ForwardPass(weights, inputs, offsets).logits @ logit_grads - baseline
        )
        assert delta == pytest.approx((perturbation * gradient).sum(), rel=1e-3)


def test_logits_use_bidirectional_context_from_same_page_only():
    rng = np.random.default_rng(0)
    weights = lstm.init_weights(3, 4, rng)
    inputs = np.ones((6, 3))
    offsets = np.array([0, 4, 6])
    baseline = lstm.ForwardPass(weights, inputs, offsets).logits
    inputs[2] = -1
    assert (lstm.ForwardPass(weights, inputs, offsets).logits != baseline).tolist() == [
        True
    ] * 4 + [False] * 2


@pytest.mark.parametrize(
    "layout", [TRAINING_LAYOUT, *OTHER_LAYOUTS], ids=["seen", "tags", "names", "bare"]
)
def test_extracts_main_text_from_held_out_pages(labeller, layout):
    htmls, expected_texts = zip(*(page(layout, seed) for seed in range(100, 140)))
    actual_texts = labeller.main_texts(pa.array(htmls)).to_pylist()
    assert (
        np.mean(
            [
                actual == expected
                for actual, expected in zip(actual_texts, expected_texts)
            ]
        )
        >= 0.95
    )


def test_handles_edge_case_rows(spark, labeller):
    long_page = "<article>" + "<p>Some words of a block.</p>" * 5000
    rows = [(1, None), (2, ""), (2, ""), (3, "<script>x"), (None, long_page)]
    result = extract_main_text(
        add_conflicting_columns(table(spark, rows, PAGES_SCHEMA)), labeller
    )
    full_text = "\n".join(["Some words of a block."] * 5000)
    assert collect_sorted_rows(result, "page_id", "text") == [
        (None, full_text),
        (1, ""),
        (2, ""),
        (2, ""),
        (3, ""),
    ]


def test_trains_on_large_pages(spark):
    script = f"<script>{'x' * 250_000}</script>"
    rows = [(n, script + page(TRAINING_LAYOUT, n)[0]) for n in range(12)]
    html, expected = page(TRAINING_LAYOUT, 100)
    labeller = fit_block_labeller(table(spark, rows, PAGES_SCHEMA))
    assert labeller.main_texts(pa.array([html])).to_pylist() == [expected]


@pytest.mark.parametrize("max_bytes, count", [(1, 1), (30_000, 3)])
def test_sampling_stops_after_page_that_reaches_max_bytes(
    spark, monkeypatch, max_bytes, count
):
    parsed_sizes = []
    monkeypatch.setattr(
        html_extraction,
        "leaf_blocks",
        lambda html: parsed_sizes.append(len(html)) or leaf_blocks(html),
    )
    rows = [(n, page(TRAINING_LAYOUT, n)[0].ljust(10_000)) for n in range(8)]
    fit_block_labeller(
        table(spark, rows, PAGES_SCHEMA), max_bytes=max_bytes, redrawn_pages=1
    )
    assert parsed_sizes == [10_000] * count


def test_keeps_all_blocks_without_training_data(spark):
    empty_df = table(spark, [], PAGES_SCHEMA)
    with pytest.warns(RuntimeWarning, match="every block will be kept"):
        labeller = fit_block_labeller(empty_df)
    assert extract_main_text(empty_df, labeller).isEmpty()
    assert labeller.main_texts(pa.array(["<p>a<p>b"])).to_pylist() == ["a\nb"]
