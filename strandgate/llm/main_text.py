"""Extract the main text of web pages using a graphical model over the DOM tree.

Each node's state indicates whether it contains main text. Beliefs propagate up and down the tree,
so a one-word paragraph is kept with its article, and a long comment is dropped with its section.
"""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from strandgate.llm import dom
from strandgate.llm.batches import add_text_columns, sanitize_utf8
from strandgate.llm.page_features import Page
from strandgate.llm.page_layouts import generate_example_pages
from strandgate.llm.sampling import sample_by_hash
from strandgate.llm.tree_model import Forest
from strandgate.runtime import materialize


def sample_pages(
    pages: DataFrame, max_pages: int = 200, max_bytes: int = 256 << 10
) -> DataFrame:
    """Sample ``max_pages`` training pages by hash, skipping pages larger than ``max_bytes``."""
    eligible_pages = pages.where(f"octet_length(html) <= {max_bytes}")
    return materialize(
        sample_by_hash(eligible_pages, max_pages, "html", total=pages.count())
    )


def label_by_landmarks(pages: DataFrame) -> DataFrame:
    """Return the pages that have an article or main element, adding its text as ``main_text``.

    Labels come from tags only. A page is dropped if a name inside that element suggests boilerplate.
    """

    def extract_landmark_text(html: str) -> str:
        page = Page(dom.parse(html))
        is_content = page.in_landmark & ~page.within(page.is_tagged_furniture)
        return (
            ""
            if (is_content & page.is_named_furniture).any()
            else _join_text_blocks(page, is_content)
        )

    def label_batch(html_batch: pa.Array) -> list[list[str]]:
        return [list(map(extract_landmark_text, html_batch.to_pylist()))]

    labelled = add_text_columns(
        pages, sanitize_utf8("html"), label_batch, "main_text STRING"
    )
    return labelled.where("main_text <> ''")


def fit_content_model(
    labelled: DataFrame, examples: Iterable[tuple[str, str]] | None = None
) -> np.ndarray:
    """Fit the model's weights on (html, main_text) rows sampled with ``sample_pages``.

    ``main_text`` has one block per line. The training set also includes ``examples``, which
    defaults to the built-in layouts, so ``labelled`` may be empty.
    """
    sample = sample_pages(labelled).select(
        sanitize_utf8("html"), sanitize_utf8("main_text")
    )
    seed_examples = generate_example_pages() if examples is None else examples
    pages, labels = [], []
    for html, main_text in [*seed_examples, *sorted(sample.collect())]:
        page, content_blocks = Page(dom.parse(html)), set(main_text.split("\n")) - {""}
        pages.append(page)
        labels.append(
            page.from_below(
                np.array([node.text in content_blocks for node in page.nodes])
            )
            > 0
        )
    return _build_forest(pages).fit(np.concatenate(labels).astype(float))


def extract_main_text(pages: DataFrame, weights: np.ndarray) -> DataFrame:
    """Add the main ``text`` extracted from each page's full ``html``, with a ``confidence`` score.

    The text consists of the blocks with a content probability of at least 0.5, one per line in page
    order, with character references decoded and whitespace collapsed. Line breaks within a block
    count as whitespace. ``confidence`` is the mean probability that a block is classified correctly.

    Null HTML is treated as empty, and a page without main text gives an empty string. Page length
    and depth are unlimited. Rows are processed independently, including duplicates, and empty input
    gives empty output. Existing columns with the output names are overwritten. No shuffle is needed.
    """

    def extract_batch(html_batch: pa.Array) -> list[list]:
        parsed_pages = [Page(dom.parse(html)) for html in html_batch.to_pylist()]
        forest = _build_forest(parsed_pages)
        marginals = np.split(forest.marginals(weights)[:, 0], forest.offsets[1:-1])
        texts = [
            _join_text_blocks(page, probs >= 0.5)
            for page, probs in zip(parsed_pages, marginals)
        ]
        confidences = [
            np.abs(probs[page.is_text] - 0.5) + 0.5
            for page, probs in zip(parsed_pages, marginals)
        ]
        return [
            texts,
            [round(scores.mean(), 4) if len(scores) else 1.0 for scores in confidences],
        ]

    return add_text_columns(
        pages, sanitize_utf8("html"), extract_batch, "text STRING, confidence DOUBLE"
    )


def _build_forest(pages: list[Page]) -> Forest:
    return Forest([page.tree() for page in pages])


def _join_text_blocks(page: Page, mask: np.ndarray) -> str:
    return "\n".join(
        page.nodes[node_idx].text for node_idx in np.flatnonzero(mask & page.is_text)
    )
