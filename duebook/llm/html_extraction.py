"""Shuffle-free main text extraction from web pages.

Boosted trees predict, for every node of a page, the log-odds that its subtree contains main text.
Classifying nodes independently could give inconsistent labels, such as a selected paragraph inside
a dropped comment section, or a selected article with no content. The labels are therefore decoded
jointly, as the most probable labelling in which a node is selected if and only if some text in its
subtree is.
"""

from functools import partial
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import xxhash64

from duebook.llm.boosting import BoostedTrees
from duebook.llm.dom import Forest, parse_pages
from duebook.llm.dom_features import TreeAggregator, compute_node_features
from duebook.llm.layouts import generate_synthetic_pages
from duebook.llm.sampling import hashed_sample
from duebook.llm.tasks import Columns, with_computed_columns

TRAINING_PAGES = 2500

_BATCH_BYTES = 1 << 20


def train_extractor(
    annotated_pages: DataFrame, max_pages: int = TRAINING_PAGES
) -> BoostedTrees:
    """Train on up to ``max_pages`` pages whose ``html`` is labelled with ``markup.ANNOTATION_ATTRIBUTE``."""
    sample = hashed_sample(annotated_pages.select("html"), max_pages, xxhash64("html"))
    forest = _parse_html_batch(sample.toArrow()["html"])
    is_main_text = np.array(
        [
            bool(text) and annotated
            for text, annotated in zip(forest.texts, forest.annotated)
        ]
    )
    if not is_main_text.any():
        raise ValueError("no page has annotated main text")
    return BoostedTrees.fit(
        compute_node_features(forest), TreeAggregator(forest).below(is_main_text) > 0
    )


def train_general_extractor(spark: SparkSession) -> BoostedTrees:
    """Train a site-independent model on synthetic pages."""
    return train_extractor(generate_synthetic_pages(spark, TRAINING_PAGES))


def extract_main_text(pages: DataFrame, model: BoostedTrees) -> DataFrame:
    """Add the main ``text`` of each complete ``html`` document, and its length as ``n_chars``.

    The text consists of the selected blocks in document order, joined by blank lines, with character
    references decoded and whitespace collapsed. It is empty for null, empty or boilerplate-only
    pages. Pages may be of any size and nesting depth, and each row is processed independently.
    """
    output_schema = "text string, n_chars long"
    return with_computed_columns(
        pages, "html", partial(_extract_text_batch, model), output_schema, _BATCH_BYTES
    )


def decode(forest: Forest, log_odds: np.ndarray) -> list[bool]:
    """Return the consistent selection of nodes that maximizes the sum of ``log_odds``."""
    n_nodes = len(forest.parents)
    parents = forest.parents
    # Score bottom-up: add a node's positive-scoring children, or its best child if there are none.
    scores = log_odds.tolist()
    positive_child_sums = [0.0] * n_nodes
    best_child = [None] * n_nodes
    for node in reversed(range(n_nodes)):
        if best_child[node] is not None:
            scores[node] += positive_child_sums[node] or scores[best_child[node]]
        elif not forest.texts[node]:
            scores[node] = -np.inf
        if (parent := parents[node]) != node:
            if scores[node] > 0:
                positive_child_sums[parent] += scores[node]
            if best_child[parent] is None or scores[node] > scores[best_child[parent]]:
                best_child[parent] = node

    selected = [score > 0 for score in scores]
    for node, parent in enumerate(parents):
        selected[node] = selected[parent] and (
            selected[node] or best_child[parent] == node
        )
    return selected


def _parse_html_batch(column: pa.Array | pa.ChunkedArray) -> Forest:
    pages = column.cast(pa.large_binary()).fill_null(b"").to_pylist()
    return parse_pages([html.decode("utf-8-sig", "replace") for html in pages])


def _extract_text_batch(model: BoostedTrees, column: pa.Array) -> Columns:
    forest = _parse_html_batch(column)
    selected = decode(forest, model.log_odds(compute_node_features(forest)))
    page_slices = (slice(root, forest.ends[root]) for root in forest.roots)
    texts = [
        "\n\n".join(filter(None, compress(forest.texts[page], selected[page])))
        for page in page_slices
    ]
    return {"text": texts, "n_chars": [len(text) for text in texts]}
