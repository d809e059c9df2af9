"""Test main text extraction on hand-written pages not seen in training. All text is synthetic."""

from itertools import product

import numpy as np
import pytest

from stopcast.llm.boosted_trees import BoostedTrees
from stopcast.llm.dom import BlockTrees
from stopcast.llm.dom_features import compute_node_features
from stopcast.llm.extraction import (
    decode,
    extract_main_text,
    fit_extractor,
    generate_training_pages,
)
from stopcast.llm.layouts import generate_labelled_page
from stopcast.validation import InputError
from tests.llm.corpus import prose, table, with_conflicting_columns

A = prose(1, 60)
B = prose(2, 35)
C = prose(3, 80)
NOISE = prose(4, 45)
MENU = "<ul>" + "<li><a href='/'>Home page</a>" * 5 + "</ul>"
ARTICLE = f"<h1>A headline</h1><p>{A}<p>Short.</p><h2>Part two</h2><p>{B}</p><p>{C}</p>"
MAIN_TEXT = f"A headline|{A}|Short.|Part two|{B}|{C}"

PAGES = {
    "semantic": (
        f"<body><header><h1><a>Site</a></h1><nav>{MENU}</nav></header><main><article>{ARTICLE}"
        f"</article><aside><h3>More</h3><p>{NOISE}</p></aside><section id='comments'><article><p>"
        f"{NOISE}</p></article></section></main><footer><p>{NOISE}</p></footer></body>",
        MAIN_TEXT,
    ),
    "class names": (
        f"<body class='has-sidebar'><div class='cookieNotice'>{NOISE}<button>OK</button></div>"
        f"<div id='menu'>{MENU}</div><div class='wrap'><div class='post-body'>{ARTICLE}</div>"
        f"<div class='sidebar'><p>{NOISE}</p></div><div class='comments'><div class='comment'>"
        f"<p>{NOISE} {NOISE} {NOISE}</p></div></div></div><div class='footer'>Ours</div></body>",
        MAIN_TEXT,
    ),
    "no hints": (
        f"<body><div>{MENU}</div><div><div>{ARTICLE}</div><div><h3>More</h3>{MENU}</div></div>"
        "<div>Made by us. <a>Terms</a></div></body>",
        MAIN_TEXT,
    ),
    "table layout": (
        f"<body><table><tr><td>{MENU}<td>{ARTICLE}<tr><td>Made by us. <a>Terms</a></table></body>",
        MAIN_TEXT,
    ),
    "frames inside the article": (
        f"<body><article><header><h1>A headline</h1></header><p>{A}</p><div class='ad'>{NOISE}"
        f"</div><p>{B}</p><form><p>Write to us</p><input><button>Send</button></form><ul><li>First"
        f"<li>Second point</ul><div class='comments'><p>{NOISE}</p></div></article></body>",
        f"A headline|{A}|{B}|First|Second point",
    ),
    "broken markup": (
        "<html><head><title>T</title><style>p{}</style><script>a='</p><p>no'</script><body>"
        f"<![odd]><!-- no --><ARTICLE><p><b>F&amp;C&#233;&nbsp; &lt;b&gt;\n un<i>cut</i><br>{A}"
        f"<p hidden>no<p>{B}</span></div>",
        f"F&Cé <b> uncut {A}|{B}",
    ),
    "long": (f"<nav>{MENU}</nav><article>" + f"<p>{A}" * 3000, "|".join([A] * 3000)),
    "deep": ("<div>" * 3000 + f"<article>{ARTICLE}", MAIN_TEXT),
    "only a frame": (f"<body><nav>{MENU}</nav><footer>Ours</footer></body>", ""),
    "only frames with prose": (
        f"<body><header>{MENU}</header><div class='cookie'>We use cookies.</div>"
        f"<aside><p>{A}</p></aside><footer><p>{B}</p></footer></body>",
        "",
    ),
    "inline inserts": (
        f"<article><h1>A headline</h1><p>{A} <b class='share'>kept</b></p>\n"
        f"<ins class='adsbygoogle'>Buy now</ins><p>{B}</p><span class='share'>Share it</span>",
        f"A headline|{A} kept|{B}",
    ),
    "endless references": (
        f"<article><p title='&#{'7' * 5000};'>{A} &#{'0' * 5000}65; &#{'1' * 5000};",
        f"{A} A \ufffd",
    ),
    "only text": (A, A),
    "empty": ("", ""),
    "null": (None, ""),
}


@pytest.fixture(scope="module")
def model(spark):
    pages_df = table(
        spark, [(f"<p>{prose(n, 5 + n % 90)}",) for n in range(200)], "html string"
    )
    return fit_extractor(generate_training_pages(pages_df))


@pytest.fixture(scope="module")
def extracted(spark, model):
    rows = [(name, html, "old") for name, (html, _) in PAGES.items()] * 2
    pages_df = with_conflicting_columns(
        table(spark, rows, "name string, html string, text string")
    )
    return extract_main_text(pages_df, model, "|").collect()


@pytest.mark.parametrize("name", PAGES)
def test_extracts_main_text(extracted, name):
    assert [row.text for row in extracted if row.name == name] == [PAGES[name][1]] * 2


def test_generalizes_to_unseen_layouts_and_vocabulary(model):
    filler = [prose(n, 5 + n % 120, ["xo", "yul", "zar"]) for n in range(100)]
    trees = BlockTrees(
        generate_labelled_page(filler, seed) for seed in range(50_000, 50_300)
    )
    predicted = decode(trees, model.log_odds(compute_node_features(trees)))
    expected = trees.marks > 0
    assert (
        trees.chars[predicted & expected].sum()
        > 0.97 * trees.chars[predicted | expected].sum()
    )


@pytest.mark.parametrize("seed", range(20))
def test_decode_finds_optimal_consistent_labelling(seed):
    trees = BlockTrees(["<div>a<p>b</p><div><p>c</p></div><p></p></div>d"])
    log_odds = np.random.default_rng(seed).normal(size=len(trees))

    def is_consistent(mask):
        has_text = trees.below(mask * trees.chars) > 0
        return (mask <= mask[trees.parents]).all() and (mask == has_text).all()

    candidates = filter(
        is_consistent, map(np.array, product([False, True], repeat=len(trees)))
    )
    assert (
        decode(trees, log_odds).tolist() == max(candidates, key=log_odds.dot).tolist()
    )


@pytest.mark.parametrize("opening", ["<a ", '<a b="', "<!--", "<!-- >", "<![[>", "</"])
def test_unterminated_markup_yields_no_text(opening):
    assert list(filter(None, BlockTrees(["<p>1 < 2" + opening * 100_000]).texts)) == [
        "1 < 2"
    ]


def test_boosted_trees_learn_feature_interaction():
    features = np.random.default_rng(0).random((4, 4000), np.float32)
    labels = (features[0] > 0.3) ^ (features[2] > 0.6)
    model = BoostedTrees.fit(features[:, :3000], labels[:3000], n_trees=20)
    assert ((model.log_odds(features[:, 3000:]) > 0) == labels[3000:]).mean() > 0.95


def test_training_requires_labelled_pages(spark):
    with pytest.raises(InputError, match="marked"):
        fit_extractor(table(spark, [("<p>text</p>",)], "html string"))
