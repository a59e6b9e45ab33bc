"""Tests for HTML parsing, boosting, decoding and main text extraction. All pages are synthetic."""

from collections import Counter
from itertools import product
from random import Random

import numpy as np
import pytest

from flatmart.llm.pages import dom
from flatmart.llm.pages.boosting import BoostedTrees
from flatmart.llm.pages.examples import generate_example_page
from flatmart.llm.pages.extract import decode, extract_main_text, train_extractor
from tests.llm.support import (
    collect_sorted_by_id,
    generate_text,
    with_conflicting_columns,
)
from tests.support import make_df

PAGES_SCHEMA = "page_id long, html string"
FIRST = generate_text(1, 70)
SECOND = generate_text(2, 45)
OTHER = generate_text(3, 25)
ARTICLE = f"<h1>The title</h1><p>{FIRST}</p><h2>Part two</h2><p>{SECOND}</p><ul><li>Yes<li>No</ul>"
MAIN_TEXT = f"The title\n{FIRST}\nPart two\n{SECOND}\nYes\nNo"
LINKS = (
    '<a href="/">Home</a> | <a href="/a">About us</a> | <a href="/n">Latest news</a>'
)
LAYOUTS = [
    f"""<header><h1>Site</h1><nav>{LINKS}</nav></header><div id="cookieNotice">{OTHER}</div>
    <main><article>{ARTICLE}<div class="ad">{OTHER}</div></article>
    <section id="comments"><h3>Replies</h3>{f"<article><p>{generate_text(4, 90)}</p></article>" * 12}
    </section>
    </main><aside><p>{OTHER}</p></aside><form><label>Your e-mail</label><input></form>
    <footer><p>{OTHER}</p></footer>""",
    f"""<body class="has-sidebar"><div id="menu">{LINKS}</div><div class="post">{ARTICLE}</div>
    <div class="sidebar"><h3>About</h3><p>{OTHER}</p></div><div class="site-footer">© 2020</div>""",
    f"<body><div>{LINKS}</div><div><div>{ARTICLE}</div></div><div>{LINKS}</div></body>",
    f"<body><table><tr><td>{LINKS}<td>{ARTICLE}<tr><td>{LINKS}</table></body>",
    f"<body><form><nav>{LINKS}</nav>{ARTICLE}<footer>{OTHER}</footer></form></body>",
    f"""<div>{LINKS}</div><div>{OTHER}</div><div>{ARTICLE}</div>
    <div><div><b>Jo</b><p>{OTHER}</p></div><div><b>Al</b><p>{OTHER}</p></div></div>
    <div>© 2020</div>""",
    ARTICLE,
]


@pytest.fixture(scope="module")
def extract(spark):
    model = train_extractor(make_df(spark, [], PAGES_SCHEMA))

    def extract_texts(pages: list[str | None]) -> list[str]:
        pages_df = with_conflicting_columns(
            make_df(spark, enumerate(pages), PAGES_SCHEMA), "text"
        )
        return [
            row["text"]
            for row in collect_sorted_by_id(
                extract_main_text(pages_df, model), "page_id"
            )
        ]

    return extract_texts


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        ("<p>a\n &amp;lt; <b>b</b>c&nbsp;&#233;<br>d", ["a &lt; bc é d"]),
        ("<p><b>open<br><p>next</i></p>tail<hr>end", ["open", "next", "tail", "end"]),
        (
            '<title>t</title><script>x="</p>"</script><style>p{}</style>a<!-- b -->c',
            ["ac"],
        ),
        (
            '<div hidden><p>a</div>b<span style="display: none">c</span><button>d</button>',
            ["b"],
        ),
        ("<![if weird]><![broken>1 < 2", ["1 < 2"]),
    ],
)
def test_parses_text_blocks_from_malformed_html(page, blocks):
    assert [node.text for node in dom.parse([page]) if node.text] == blocks


def test_boosted_trees_learn_feature_interaction():
    features = np.random.default_rng(0).integers(0, 10, (6, 4000)).astype(np.float32)
    labels = (features[0] > 2) ^ (features[3] > 6)
    model = BoostedTrees.fit(features[:, :3000], labels[:3000], trees=40, depth=3)
    assert ((model.log_odds(features[:, 3000:]) > 0) == labels[3000:]).all()


def test_decode_finds_optimal_labels_under_parent_constraint():
    rng = Random(0)
    for _ in range(100):
        parents = [rng.randrange(-1, node) for node in range(8)]
        log_odds = [rng.gauss(0, 1) for _ in parents]
        valid_masks = [
            list(mask)
            for mask in product([False, True], repeat=8)
            if all(
                parent < 0 or mask[parent] >= selected
                for parent, selected in zip(parents, mask)
            )
        ]
        assert decode(parents, log_odds) == max(
            valid_masks, key=lambda mask: np.dot(mask, log_odds)
        )


def test_extracts_article_from_handwritten_layouts(extract):
    assert extract(LAYOUTS) == [MAIN_TEXT] * len(LAYOUTS)


def test_precision_and_recall_on_held_out_pages(extract):
    pages = [generate_example_page(seed) for seed in range(10_000, 10_300)]
    true_positives = n_predicted = n_expected = 0
    unlabelled = [page.replace(dom.LABEL_ATTRIBUTE, "x") for page in pages]
    for page, text in zip(pages, extract(unlabelled)):
        expected = Counter(
            node.text for node in dom.parse([page]) if node.text and node.label
        )
        true_positives += (expected & Counter(text.splitlines())).total()
        n_predicted = n_predicted + len(text.splitlines())
        n_expected = n_expected + expected.total()
    assert true_positives > 0.98 * max(n_predicted, n_expected)


def test_handles_edge_case_pages(extract):
    long_page = f"<article>{ARTICLE}{f'<p>{FIRST}</p>' * 3000}</article>"
    nested_page = f"{'<div>' * 5000}<article>{ARTICLE}"
    pages = [None, "", f"<nav>{LINKS}</nav>", long_page, nested_page, nested_page]
    assert extract(pages) == [
        "",
        "",
        "",
        MAIN_TEXT + f"\n{FIRST}" * 3000,
        MAIN_TEXT,
        MAIN_TEXT,
    ]
    assert extract([]) == []
