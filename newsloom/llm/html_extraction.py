"""Main text extraction from web pages using a graphical model over their DOM trees.

Each node is boilerplate, content or mixed. Parent-child potentials propagate evidence in both
directions between a container and its blocks, so a one-word paragraph in an article is kept and a
long reader comment is dropped. A text block is kept if its marginal favours content.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from difflib import SequenceMatcher
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64

from newsloom.llm.arrays import (
    Batches,
    chunks,
    load_arrays,
    lengths_to_offsets,
    save_arrays,
)
from newsloom.llm.documents import text_or_empty
from newsloom.llm.dom import HINTS, KIND, Node, Tree, parse_page
from newsloom.llm.page_layouts import generate_labelled_pages
from newsloom.llm.tree_model import Forest, edge_marginals, fit_weights

# The model is fitted on at most this many labelled pages, sampled by a hash of their HTML.
MAX_PAGES = 2_000

BOILERPLATE, CONTENT, MIXED = _STATES = range(3)

_BLOCK_SEPARATOR = "\n\n"
_SYNTHETIC_PAGE_COUNT = 1_200
_PAGES_PER_STEP = 50
_STEPS = 400
_WEIGHT_DECAY = 0.002
_CHUNK_BYTES = 2**19


@dataclass(frozen=True)
class ContentModel:
    """DOM node classifier with one weight per feature and (parent state, node state) pair."""

    weights: np.ndarray

    @classmethod
    def fit(cls, labelled_pages: DataFrame, max_pages: int = MAX_PAGES) -> ContentModel:
        """Fit on a sample of the rows where both ``html`` and the target ``text`` are non-null."""
        sample = (
            labelled_pages.select("html", "text")
            .dropna()
            .orderBy(xxhash64("html", "text"))
        )
        return cls.from_pages(sample.limit(max_pages).collect())

    @classmethod
    def from_pages(cls, pages: Sequence[tuple[str, str]]) -> ContentModel:
        """Fit on (HTML, main text) pairs, with text blocks separated by a blank line."""
        if not pages:
            raise ValueError("there is no labelled page to learn from")
        batches = []
        for start in range(0, len(pages), _PAGES_PER_STEP):
            htmls, texts = zip(*pages[start : start + _PAGES_PER_STEP])
            trees = list(map(parse_page, htmls))
            forest, features = _extract_features(trees)
            batches.append((forest, features, _label_nodes(forest, trees, texts)))
        return cls(fit_weights(batches, len(_STATES), _STEPS, _WEIGHT_DECAY))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> ContentModel:
        return cls(**load_arrays(spark, folder))

    def save(self, spark: SparkSession, folder: str) -> None:
        save_arrays(spark, folder, weights=self.weights)

    def main_texts(self, htmls: Sequence[str]) -> list[str]:
        trees = list(map(parse_page, htmls))
        forest, features = _extract_features(trees)
        marginals = edge_marginals(forest, features, self.weights).sum(axis=1)
        is_content = (marginals[:, CONTENT] > marginals[:, BOILERPLATE]).tolist()
        return [
            _BLOCK_SEPARATOR.join(
                text for node, text in tree.texts.items() if is_content[root + node]
            )
            for root, tree in zip(forest.roots.tolist(), trees)
        ]


@cache
def built_in_model() -> ContentModel:
    """Return a default model trained on ``page_layouts``, for use until real pages are labelled."""
    return ContentModel.from_pages(generate_labelled_pages(_SYNTHETIC_PAGE_COUNT))


def extract_main_text(pages: DataFrame, model: ContentModel | None = None) -> DataFrame:
    """Return ``page_id``, ``url`` and the main ``text`` for each (page_id, url, html) row.

    Character references are decoded, whitespace within a block is collapsed to one space, and
    blocks are joined in page order by a blank line. Null, empty or textless HTML yields an empty
    string. HTML of any length or depth is parsed in full, even if malformed. Null ids, null URLs
    and duplicate rows are preserved. Empty input returns no rows, and other columns are ignored.
    """
    model = model or built_in_model()

    def extract_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches, "html", _CHUNK_BYTES):
            htmls = [
                html.as_py().decode("utf-8-sig", "replace") for html in chunk["html"]
            ]
            texts = pa.array(model.main_texts(htmls))
            yield chunk.drop_columns("html").append_column("text", texts)

    keys = col("page_id").cast("long"), col("url").cast("string")
    htmls = pages.select(*keys, text_or_empty("html").cast("binary").alias("html"))
    return htmls.mapInArrow(extract_batches, "page_id long, url string, text string")


def _label_nodes(
    forest: Forest, trees: Sequence[Tree], texts: Sequence[str]
) -> np.ndarray:
    """Align each page's blocks with those of its main text, then label all nodes bottom-up."""
    is_block, is_content = np.zeros((2, len(forest.parent)), bool)
    for root, tree, text in zip(forest.roots, trees, texts):
        leaves = root + np.fromiter(tree.texts, int)
        is_block[leaves] = True
        matcher = SequenceMatcher(
            None, list(tree.texts.values()), text.split(_BLOCK_SEPARATOR), False
        )
        for start, _, size in matcher.get_matching_blocks():
            is_content[leaves[start : start + size]] = True
    content_counts = forest.below(is_content)
    block_counts = forest.below(is_block)
    return np.select(
        [content_counts == 0, content_counts == block_counts],
        [BOILERPLATE, CONTENT],
        MIXED,
    )


def _extract_features(trees: Sequence[Tree]) -> tuple[Forest, np.ndarray]:
    """Return the trees combined into one forest, and a feature matrix with one row per node."""
    values = chain.from_iterable(chain.from_iterable(tree.nodes for tree in trees))
    nodes = Node(*np.fromiter(values, np.int64).reshape(-1, len(Node._fields)).T)
    sizes = [len(tree.nodes) for tree in trees]
    roots = lengths_to_offsets(sizes)[:-1]
    forest = Forest(nodes.parent + np.repeat(roots, sizes), nodes.depth)
    controls = np.zeros(len(nodes.kind))
    controls[
        [root + node for root, tree in zip(roots, trees) for node in tree.controls]
    ] = 1

    kind_masks = {name: nodes.kind == kind_id for name, kind_id in KIND.items()}
    hint_masks = {name: nodes.hints >> bit & 1 > 0 for bit, name in enumerate(HINTS)}
    chars = forest.below(nodes.chars)
    link_chars = forest.below(nodes.link_chars)
    non_link_chars = chars - link_chars
    block_counts = forest.below(kind_masks["text"])
    features = [
        np.ones(len(chars)),
        *kind_masks.values(),
        *hint_masks.values(),
        chars == 0,
        _safe_divide(link_chars, chars),
        _safe_divide(forest.below(2 * nodes.link_chars > nodes.chars), block_counts),
        _safe_divide(
            forest.below(kind_masks["text"] & (nodes.chars < 20)), block_counts
        )
        * (block_counts > 1),
        np.minimum(np.log1p(non_link_chars) / 7, 1),
        _safe_divide(non_link_chars, non_link_chars[forest.root]),
        forest.below(controls) > 0,
        *_landmark_features(forest, nodes, kind_masks, hint_masks["content"]),
    ]
    return forest, np.array(features, float).T


def _landmark_features(
    forest: Forest,
    nodes: Node,
    kind_masks: dict[str, np.ndarray],
    has_content_hint: np.ndarray,
) -> list[np.ndarray]:
    """Encode node positions relative to the page's title, declared article and densest prose."""
    node_ids = np.arange(len(forest.parent))
    has_non_content_hint = nodes.hints > 1
    is_likely_boilerplate = (
        has_non_content_hint
        | kind_masks["menu"]
        | kind_masks["footer"]
        | kind_masks["aside"]
    )
    prose_scores = (nodes.chars - nodes.link_chars) * 0.05 ** np.minimum(
        forest.above(is_likely_boilerplate), 3
    )
    subtree_scores = forest.below(prose_scores)

    def is_page_max(scores: np.ndarray) -> np.ndarray:
        return (scores > 0) & (scores == forest.below(scores, np.maximum)[forest.root])

    # Attribute a block to its parent if the parent has multiple children, else to its grandparent.
    is_container = np.bincount(forest.parent, minlength=len(node_ids)) > 1
    container_ids = np.where(
        is_container[forest.parent], forest.parent, forest.parent[forest.parent]
    )
    is_title = is_page_max(kind_masks["title"] * (subtree_scores > 0) * node_ids)
    is_declared_content = (
        kind_masks["article"]
        | kind_masks["main"]
        | has_content_hint & ~has_non_content_hint
    )
    features = [_safe_divide(subtree_scores, subtree_scores[forest.root])]
    for landmark in (
        is_title,
        is_page_max(kind_masks["article"] * subtree_scores),
        is_page_max(is_declared_content * subtree_scores),
        is_page_max(np.bincount(container_ids, np.sqrt(prose_scores), len(node_ids))),
    ):
        contains_landmark = forest.below(landmark) > 0
        in_landmark = forest.above(landmark) > 0
        is_disjoint = contains_landmark[forest.root] & ~contains_landmark & ~in_landmark
        is_before = (
            node_ids < forest.below(landmark * node_ids, np.maximum)[forest.root]
        )
        features += [
            contains_landmark,
            in_landmark,
            is_disjoint & is_before,
            is_disjoint & ~is_before,
        ]
    return features


def _safe_divide(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return np.divide(
        numerator, denominator, np.zeros(len(numerator)), where=denominator > 0
    )
