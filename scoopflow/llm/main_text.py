"""Extract the main text of web pages with a graphical model over each page's tree.

Every node is boilerplate, content, or a wrapper around the content. Potentials between parents and
children couple their states, so a sentence inside a comment thread is classified with the thread,
and a one-word paragraph with its article. A text node is kept if its marginal probability of being
content is high enough. Pages are processed independently, without a shuffle.
"""

from collections.abc import Sequence
from difflib import SequenceMatcher
from functools import cache, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from scoopflow.functions.sql import with_sql_columns
from scoopflow.llm.batches import map_text_batches
from scoopflow.llm.page_features import PageBatch
from scoopflow.llm.page_layouts import labelled_page
from scoopflow.llm.page_tree import NODE_KINDS
from scoopflow.llm.tree_model import TreeModel

BOILERPLATE, WRAPPER, CONTENT = STATES = range(3)
# Indexed by parent state: boilerplate contains only boilerplate, and content contains no wrapper.
ALLOWED_TRANSITIONS = np.array(
    [[True, False, False], [True, True, True], [True, False, True]]
)
BLOCK_SEPARATOR = "\n\n"
SYNTHETIC_PAGE_COUNT = 500


def train_content_model(
    labelled_pages: DataFrame, max_pages: int = 1_000, max_bytes: int = 32 * 2**20
) -> TreeModel:
    """Train on pages with ``html`` and ``main_text``, whose blocks are separated by blank lines.

    Whole pages are sampled in hash order until the sample reaches ``max_pages`` or ``max_bytes``.
    Rows with a null in either column are skipped. Raises ``ValueError`` if no rows remain.
    """
    valid_pages = labelled_pages.select("html", "main_text").dropna()
    candidates = (
        with_sql_columns(valid_pages, turn="xxhash64(html, main_text)")
        .orderBy("turn")
        .limit(max_pages)
    )
    cumulative_bytes = (
        "sum(octet_length(html)) OVER (ORDER BY turn ROWS UNBOUNDED PRECEDING)"
    )
    with_offsets = with_sql_columns(
        candidates, bytes_before=f"{cumulative_bytes} - octet_length(html)"
    )
    sample = with_offsets.where(f"bytes_before < {max_bytes}").toArrow()
    if not sample.num_rows:
        raise ValueError("there is no labelled page to learn from")
    return _fit_model(sample["html"].to_pylist(), sample["main_text"].to_pylist())


@cache
def general_content_model() -> TreeModel:
    """Return a model for unlabelled corpora, trained on synthetic pages with common layouts."""
    return _fit_model(*zip(*map(labelled_page, range(SYNTHETIC_PAGE_COUNT))))


def extract_main_text(
    pages: DataFrame, model: TreeModel, threshold: float = 0.5
) -> DataFrame:
    """Return ``page_id``, ``url``, the main ``text`` and its ``n_chars`` for every page.

    Character references are decoded, whitespace within a block is collapsed to one space, and
    blocks are joined by a blank line. Null or empty HTML gives an empty text, and malformed or
    deeply nested HTML is parsed in full. Rows are processed independently, so null or duplicate
    ids do not matter. Other columns are ignored, and empty input returns no rows.
    """
    texts = pages.select(
        "page_id", "url", main_text("html", model, threshold).alias("text")
    )
    return texts.selectExpr("*", "BIGINT(length(text)) AS n_chars")


def main_text(html: Column | str, model: TreeModel, threshold: float = 0.5) -> Column:
    """Return the blocks whose content probability is at least ``threshold``, in page order."""
    return map_text_batches(
        partial(main_texts, model=model, threshold=threshold), html, "STRING"
    )


def main_texts(htmls: pa.Array, model: TreeModel, threshold: float = 0.5) -> pa.Array:
    """Compute ``main_text`` for one Arrow batch, which must not contain nulls."""
    pages = PageBatch(htmls.to_pylist())
    marginals = model.marginals(pages.forest, pages.feature_columns(), pages.kinds)
    is_content = marginals[:, CONTENT] >= threshold
    blocks = [[] for _ in htmls]
    for node in np.flatnonzero(pages.is_kind("text") & is_content):
        blocks[pages.forest.tree[node]].append(pages.block(node, is_content))
    return pa.array(map(BLOCK_SEPARATOR.join, blocks), pa.string())


def _fit_model(htmls: Sequence[str], target_texts: Sequence[str]) -> TreeModel:
    pages = PageBatch(htmls)
    features, n_states = pages.features(), len(STATES)
    node_weights = np.zeros((features.shape[1], n_states))
    initial_model = TreeModel(
        node_weights,
        np.zeros((len(NODE_KINDS), n_states, n_states)),
        ALLOWED_TRANSITIONS,
    )
    return initial_model.fitted(
        pages.forest, features, pages.kinds, _label_nodes(pages, target_texts)
    )


def _label_nodes(pages: PageBatch, target_texts: Sequence[str]) -> np.ndarray:
    """Align each page's text nodes with the target blocks, and derive a state for every node."""
    forest = pages.forest
    is_content = np.zeros(len(pages.texts), bool)
    is_full_match = np.zeros_like(is_content)
    is_insert = pages.is_kind("insert")
    for (start, stop), text in zip(
        pairwise([*forest.roots, len(is_content)]), target_texts
    ):
        blocks = [" ".join(block.split()) for block in text.split(BLOCK_SEPARATOR)]
        text_nodes = [node for node in range(start, stop) if pages.texts[node]]
        distinct_blocks = set(blocks)
        is_full_match[text_nodes] = [
            pages.block(node, is_insert) in distinct_blocks for node in text_nodes
        ]
        texts = [
            pages.block(node, is_insert) if is_full_match[node] else pages.texts[node]
            for node in text_nodes
        ]
        for match_start, _, length in SequenceMatcher(
            None, texts, blocks, False
        ).get_matching_blocks():
            is_content[text_nodes[match_start : match_start + length]] = True
    is_content |= is_insert & (is_content & is_full_match)[forest.parent]

    subtree_counts = forest.sum_up(is_content)
    has_all_content = (
        subtree_counts == forest.at_root(subtree_counts)
    ) & ~pages.is_kind("text", "paragraph", "title")
    is_wrapper = forest.sum_children(has_all_content) > 0
    return np.select([subtree_counts == 0, is_wrapper], [BOILERPLATE, WRAPPER], CONTENT)
