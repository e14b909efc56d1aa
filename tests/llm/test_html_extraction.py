"""The HTML pages in these tests are synthetic."""

import re
from html import unescape

import numpy as np
import pytest

from apronlake.llm import bilstm
from apronlake.llm.html_blocks import split_blocks
from apronlake.llm.html_extraction import extract_main_text, fit_block_labeller
from apronlake.llm.queries import read_table
from tests.llm.support import read_sample_rows, table
from tests.support import collect_rows

TITLE = "The harbour reopens after the storm"
ARTICLE_PARAGRAPHS = [
    "Ships returned to the harbour on Monday, a week after the storm tore two cranes from their "
    "rails and left the northern quay under a metre of mud and broken timber.",
    "Nobody was hurt.",
    "The port authority expects repairs to last until spring, and has asked the larger carriers "
    "to use the southern berths, where the water is deeper and the damage was slight.",
]
ARTICLE_HTML = "".join(f"<p>{paragraph}</p>" for paragraph in ARTICLE_PARAGRAPHS)
NAV_LINKS_HTML = "".join(
    f'<li><a href="/{name}">{name}</a></li>' for name in ("Home", "World", "Sport")
)
READER_COMMENT = "I sailed past the quay yesterday and it still looked terrible, whatever they claim."
COOKIE_NOTICE = (
    "This site uses cookies to measure its audience. By staying here you agree to that."
)

LAYOUTS = {
    "semantic": f"""<header><h1>Daily Tide</h1><nav><ul>{NAV_LINKS_HTML}</ul></nav></header>
        <main><article><header><h1>{TITLE}</h1></header>{ARTICLE_HTML}</article>
        <section id="comments"><h2>Comments</h2><article><p>{READER_COMMENT}</p></article></section></main>
        <aside><p>{READER_COMMENT}</p></aside><footer><p>{COOKIE_NOTICE}</p></footer>""",
    "classes": f"""<body class="has-sidebar"><div id="cookieNotice"><p>{COOKIE_NOTICE}</p></div>
        <div class="top-menu"><ul>{NAV_LINKS_HTML}</ul></div><div class="post"><h1>{TITLE}</h1>
        <p>{ARTICLE_PARAGRAPHS[0]}</p><div class="ad-slot">Save on boat insurance, today only.</div>
        <p>{ARTICLE_PARAGRAPHS[1]}</p><p>{ARTICLE_PARAGRAPHS[2]}</p><form><label>Your address</label></form></div>
        <div class="comments"><div class="comment"><p>{READER_COMMENT}</p></div></div>
        <div class="sidebar"><p>{READER_COMMENT}</p></div><div class="footer">© Daily Tide</div>""",
    "blog": f"""<form><div class="site-header"><h1>Daily Tide</h1><ul>{NAV_LINKS_HTML}</ul></div>
        <div class="content-sidebar-wrap"><main><article class="post tag-ads">
        <header class="entry-header"><h1>{TITLE}</h1></header><div>{ARTICLE_HTML}</div></article>
        <ol class="comment-list"><li><article class="comment-body"><p>{READER_COMMENT}</p></article></ol>
        </main><aside class="sidebar">{READER_COMMENT}</aside></div></form>""",
    "unmarked": f"""<div class="x1"><ul>{NAV_LINKS_HTML}</ul></div><div><h1>{TITLE}</h1>{ARTICLE_HTML}</div>
        <div><h3>Most read</h3><ul>{NAV_LINKS_HTML}</ul></div><div>© 2020 Daily Tide</div>""",
    "table": f"""<table><tr><td><ul>{NAV_LINKS_HTML}</ul><td><h2>{TITLE}</h2>{ARTICLE_HTML}
        <tr><td><a href="/about">About</a> | <a href="/terms">Terms</a></table>""",
}


@pytest.fixture(scope="module")
def labeller(spark, sample_dir):
    return fit_block_labeller(read_table(spark, sample_dir, "pages"))


@pytest.mark.parametrize(
    ("html", "texts"),
    [
        ("<P>a &amp;lt;\n <B>b</b>c&nbsp;&#x1F600;<p>d", ["a &lt; bc 😀", "d"]),
        (
            "<title>t</title><script>'</p>'</script><style>p{}</style><!-- <p> -->a",
            ["a"],
        ),
        ('<div title="a>b">1 < 2<br>3<br> <br>4</span></div>5', ["1 < 2 3", "4", "5"]),
        ("<![odd section]>a<div class='never closed", ["a"]),
        ("a<!-- never closed <p>b", ["a"]),
    ],
)
def test_splits_html_into_text_blocks(html, texts):
    assert [block.text for block in split_blocks(html)] == texts


def test_split_blocks_handles_pathological_markup():
    for markup in ("<a ", "<!--", "<div>", "</div>", "<b>", "<script>", '<p x="'):
        assert split_blocks(markup * 50_000) == []
    assert [block.text for block in split_blocks(f"&#{'9' * 5000};")] == ["\ufffd"]


def test_backpropagation_matches_finite_differences():
    rng, lengths = np.random.default_rng(0), [4, 1, 2]
    weights = bilstm.Weights(
        *(3.0 * param.astype(float) for param in bilstm.Weights.random(5, rng))
    )
    features = rng.normal(size=(7, 5))
    labels = rng.integers(2, size=7)

    def forward(weights):
        return bilstm.ForwardPass(weights, bilstm.embed(weights, features), lengths)

    def loss(weights):
        logits = forward(weights).logits
        return np.mean(np.logaddexp(0, logits) - labels * logits)

    for name, gradient in (
        forward(weights).gradients(features, labels)._asdict().items()
    ):
        delta = 1e-7 * rng.normal(size=gradient.shape)
        perturbed = weights._replace(**{name: getattr(weights, name) + delta})
        assert loss(perturbed) - loss(weights) == pytest.approx(
            (gradient * delta).sum(), rel=1e-3
        )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_generalizes_to_unseen_layouts_and_language(labeller, layout):
    assert labeller.main_texts([LAYOUTS[layout]]) == [
        "\n".join([TITLE, *ARTICLE_PARAGRAPHS])
    ]


def test_handles_missing_and_very_long_articles(spark, labeller):
    long_page = f"<nav>{NAV_LINKS_HTML}</nav><article>{ARTICLE_HTML * 2000}</article>"
    expected = {
        None: "",
        "": "",
        f"<nav>{NAV_LINKS_HTML}</nav>": "",
        long_page: "\n".join(ARTICLE_PARAGRAPHS * 2000),
    }
    pages_df = table(
        spark, [(html, "replaced") for html in expected], "html string, TEXT string"
    )
    assert dict(collect_rows(extract_main_text(pages_df, labeller))) == expected


def test_extracts_exact_article_text_from_held_out_pages(spark, data_root, labeller):
    def parse_article(html: str) -> str:
        blocks = re.split("<[^>]*>", re.search("(?s)<article>(.*)</article>", html)[1])
        return "\n".join(
            filter(None, (" ".join(unescape(block).split()) for block in blocks))
        )

    data_dir = str(data_root / "sf0.1")
    extracted_df = extract_main_text(read_table(spark, data_dir, "pages"), labeller)
    texts = dict(collect_rows(extracted_df, "page_id", "text"))
    pages = read_sample_rows(data_dir, "pages")
    assert (
        np.mean(
            [texts[page["page_id"]] == parse_article(page["html"]) for page in pages]
        )
        > 0.998
    )
