import html
import re
from itertools import product

import numpy as np
import pytest

from strandgate.llm import dom, main_text, queries
from strandgate.llm.tree_model import Forest
from tests.llm.corpus import documents, generate_text, read_rows, write_table
from tests.support import assert_same_rows

# Synthetic pages with layouts that are not in the model's training data.
FIRST = generate_text(1, 45)
SECOND = generate_text(2, 30)
CHATTER = generate_text(3, 120)
ARTICLE_HTML = f"<h1>Title</h1><p>{FIRST}<p>Short.<p>{SECOND}</p>"
ARTICLE_TEXT = f"Title\n{FIRST}\nShort.\n{SECOND}"
MENU_HTML = "".join(f"<a href='/{n}'>Section {n}</a> | " for n in range(6))
COMMENTS_HTML = (
    f"<ol class='comment-list'>{f'<li><article><p>{CHATTER}</article>' * 300}</ol>"
)
EXPECTED_TEXT_BY_HTML = {
    f"<nav>{MENU_HTML}</nav><article>{ARTICLE_HTML}{COMMENTS_HTML}</article><footer>{CHATTER}</footer>": ARTICLE_TEXT,
    f"<div id=top>{MENU_HTML}</div><div class=x1>{ARTICLE_HTML}</div><div class=x2>© Someone</div>": ARTICLE_TEXT,
    f"<table><tr><td>{MENU_HTML}<td>{ARTICLE_HTML}<tr><td>Last changed in May</table>": ARTICLE_TEXT,
    f"<form><div class=cookieBar>{CHATTER}</div><div id=post>{ARTICLE_HTML}</div></form>": ARTICLE_TEXT,
    f"<main>{ARTICLE_HTML}<div class=sponsored>{SECOND}</div><form>Mail<input></form></main>": ARTICLE_TEXT,
    f"<header><h1>Site</h1></header><div>{ARTICLE_HTML}</div><aside><p>{CHATTER}</aside>": ARTICLE_TEXT,
    f"<div class=ad>{CHATTER}</div><article><h1>A</h1><p><b>B<br></article>": "A\nB",
    f"<nav>{MENU_HTML}</nav><article></article><footer>{CHATTER}</footer>": "",
    f"<article class='post category-social'>{ARTICLE_HTML}</article>": ARTICLE_TEXT,
    f"<nav>{MENU_HTML}</nav><main><article class='post has-comments'>{ARTICLE_HTML}</article>": ARTICLE_TEXT,
    f"<div class='content no-sidebar'>{ARTICLE_HTML}</div><p class=page-footer>{SECOND}": ARTICLE_TEXT,
    f"<div class='hentry tag-cookies'>{ARTICLE_HTML}</div><div id=rightSidebar><p>{CHATTER}": ARTICLE_TEXT,
    **{
        f"<article>{ARTICLE_HTML}<section id={section_id}>{heading}<p>{CHATTER}</section></article>": text
        for section_id in ("discussion", "side-effects", "social-life")
        for heading, text in [
            ("<h2>More</h2>", f"{ARTICLE_TEXT}\nMore\n{CHATTER}"),
            ("", f"{ARTICLE_TEXT}\n{CHATTER}"),
        ]
    },
    f"<article>{ARTICLE_HTML}<section id=comments><h2>Comments</h2><p>{CHATTER}</section>": ARTICLE_TEXT,
    f"<article>{ARTICLE_HTML}<span class=advert>{CHATTER}</span><p>End.": f"{ARTICLE_TEXT}\nEnd.",
    **{
        f"{'<div>' * depth}<article>{ARTICLE_HTML}</article><aside>{CHATTER}</aside>{COMMENTS_HTML}": ARTICLE_TEXT
        for depth in (1, 300, 5000)
    },
    f"<article>{f'<p>{FIRST}' * 5000}</article>": "\n".join([FIRST] * 5000),
    "<div>" * 3000 + FIRST: FIRST,
    FIRST: FIRST,
    "": "",
    None: "",
}


@pytest.fixture(scope="module")
def weights(spark):
    return main_text.fit_content_model(
        main_text.label_by_landmarks(documents(spark, [], "html"))
    )


@pytest.mark.parametrize(
    "page, blocks",
    [
        ("<p>a&amp;b &#233;&nbsp;\n c<br>d<p>e<b>f</b>g", ["a&b é c d", "efg"]),
        ("<title>t</title><script>'</p>'</script><style>p{}</style><!-- c -->x", ["x"]),
        ("<div>a<p>b</p>c<span hidden>d</span><hr>e</div>", ["a", "b", "c", "e"]),
        ("<b><p>a</b>b</p></div></i>1 < 2 <![odd]> 3", ["ab", "1 < 2 3"]),
        ("<p>cut <a href='/x", ["cut"]),
        ("<p>cut &am", ["cut &am"]),
    ],
)
def test_parses_html_into_text_blocks(page, blocks):
    assert [node.text for node in dom.parse(page) if node.tag == dom.TEXT_TAG] == blocks


def test_message_passing_marginals_match_full_enumeration():
    rng = np.random.default_rng(0)
    parents = np.array([-1, 0, 1, 1, 3, 0, 5])
    depths = np.array([0, 1, 2, 2, 3, 1, 2])
    features = rng.standard_normal((7, 4))
    weights = rng.standard_normal((4, 2))
    node_labels = np.array(list(product((0, 1), repeat=7)))
    parent_labels = np.where(parents >= 0, node_labels[:, parents], 1)
    indicators = np.stack([node_labels, node_labels * parent_labels], axis=2)
    potentials = np.exp((indicators * (features @ weights)).sum(axis=(1, 2)))
    expected = np.tensordot(potentials / potentials.sum(), indicators, 1)
    marginals = Forest([(features, parents, depths)] * 2).marginals(weights)
    assert np.allclose(marginals, np.vstack([expected, expected]))


def test_extraction_handles_unseen_layouts_and_edge_case_rows(spark, weights):
    rows = [
        *enumerate(EXPECTED_TEXT_BY_HTML),
        *enumerate(EXPECTED_TEXT_BY_HTML),
        (None, FIRST),
    ]
    result_df = main_text.extract_main_text(documents(spark, rows, "html"), weights)
    assert_same_rows(
        result_df.select("doc_id", "text"),
        [(doc_id, EXPECTED_TEXT_BY_HTML[page]) for doc_id, page in rows],
    )
    assert main_text.extract_main_text(documents(spark, [], "html"), weights).isEmpty()


def test_page_main_text_handles_synthetic_layouts(spark, sample, tmp_path):
    sample_pages = [page for (page,) in read_rows(sample, "pages", "html")]
    page_columns = dict(
        page_id=range(len(EXPECTED_TEXT_BY_HTML) + len(sample_pages)),
        html=[*EXPECTED_TEXT_BY_HTML, *sample_pages],
    )
    folder = write_table(
        tmp_path, "pages", url=["/"] * len(page_columns["html"]), **page_columns
    )
    result_df = queries.page_main_text(spark, folder).where(
        f"page_id < {len(EXPECTED_TEXT_BY_HTML)}"
    )
    assert_same_rows(
        result_df.select("page_id", "text"), enumerate(EXPECTED_TEXT_BY_HTML.values())
    )


def test_training_labels_determine_extracted_content(spark):
    pages = [
        f"<article><p>{generate_text(n, 30)}</article><footer>foot {n}</footer>"
        for n in range(20)
    ]
    rows = [(page, f"foot {n}") for n, page in enumerate(pages)]
    labelled_df = spark.createDataFrame(rows, "html STRING, main_text STRING")
    result_df = main_text.extract_main_text(
        labelled_df, main_text.fit_content_model(labelled_df, [])
    )
    assert all(row.text == row.main_text for row in result_df.collect())


def test_page_main_text_extracts_article_text(spark, data_dir):
    expected = []
    for page_id, url, page in read_rows(
        data_dir / "sf0.1", "pages", "page_id", "url", "html"
    ):
        parts = re.split("<[^>]*>", re.search("<article>(.*)</article>", page, re.S)[1])
        text = "\n".join(
            filter(None, (" ".join(html.unescape(part).split()) for part in parts))
        )
        expected.append((page_id, url, text, len(text)))
    assert_same_rows(
        queries.page_main_text(spark, data_dir / "sf0.1").drop("confidence"), expected
    )
