"""Extract the main text of web pages using gradient-boosted trees over DOM nodes and tree decoding.

The model scores each element or text node with the log odds that its subtree contains main text.
Thresholding the scores independently could keep a paragraph but drop its container, so decoding
finds the most likely selection in which every selected node's parent is also selected.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentscope.llm.boosting import BoostedTrees, BoostingParams, fit_boosted_trees
from rentscope.llm.columns import text_of
from rentscope.llm.dom import Forest
from rentscope.llm.dom_features import node_features
from rentscope.llm.tables import checkpoint_workspace
from rentscope.llm.words import iter_text_blocks
from rentscope.llm.workers import use_small_batches

NODE_BOOSTING_PARAMS = BoostingParams(
    trees=90, depth=5, feature_share=0.3, max_examples=40_000
)
BLOCK_SEPARATOR = "\n\n"


def _parse_page_batches(pages: pa.Array) -> Iterator[Forest]:
    """Parse pages in batches of about one megabyte."""
    for data, offsets in iter_text_blocks(pages):
        bounds = offsets.tolist()
        yield Forest(
            data[start:end].decode(errors="replace")
            for start, end in zip(bounds, bounds[1:])
        )


def decode_tree(parents: list[int], log_odds: list[float]) -> list[bool]:
    """Return the node mask that maximises total log odds, selecting a node only with its parent.

    Parents must precede their children, and a root is its own parent.
    """
    gains = list(log_odds)
    for node in reversed(range(len(parents))):
        if gains[node] > 0 and parents[node] != node:
            gains[parents[node]] += gains[node]
    selected = [gain > 0 for gain in gains]
    for node, parent in enumerate(parents):
        selected[node] &= selected[parent]
    return selected


def label_nodes(pages: DataFrame) -> DataFrame:
    """Return a row of ``key``, ``has_main_text`` and features for each node with text in ``html``.

    A node is labelled positive if a text run in its subtree matches a block of ``main_text``.
    """
    feature_names = list(node_features(Forest([])))

    def label_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            target_texts, keys = (
                iter(batch["main_text"].to_pylist()),
                batch["key"].to_numpy(),
            )
            for forest in _parse_page_batches(batch["html"]):
                blocks = [
                    set(next(target_texts).split(BLOCK_SEPARATOR)) - {""}
                    for _ in forest.roots
                ]
                is_main_text = [
                    node.text in blocks[page]
                    for node, page in zip(forest.nodes, forest.page)
                ]
                page_keys, keys = np.split(keys, [len(forest.roots)])
                features = node_features(forest)
                columns = {
                    "key": page_keys[forest.page]
                    ^ (forest.index - forest.roots[forest.page]),
                    "has_main_text": forest.below(np.array(is_main_text)) > 0,
                    **{name: values.astype(float) for name, values in features.items()},
                }
                yield pa.record_batch(columns).filter(features["chars"] > 0)

    text_cols = [text_of(name).alias(name) for name in ("html", "main_text")]
    schema = ", ".join(
        [
            "key bigint",
            "has_main_text boolean",
            *(f"{name} double" for name in feature_names),
        ]
    )
    return pages.select(*text_cols, F.xxhash64("html").alias("key")).mapInArrow(
        label_batches, schema
    )


def fit_extractor(
    pages: DataFrame, params: BoostingParams = NODE_BOOSTING_PARAMS
) -> BoostedTrees:
    """Train the node classifier on pages with ``html`` and ground-truth ``main_text`` columns.

    Use ``page_layouts.generate_layout_pages``, manually labelled pages, or the union of both.
    Training uses at most ``params.max_examples`` nodes.
    """
    with checkpoint_workspace(pages.sparkSession) as checkpoint:
        nodes = checkpoint(label_nodes(pages))
        return fit_boosted_trees(
            nodes, nodes.columns[2:], "has_main_text", "key", params
        )


def extract_main_text(pages: DataFrame, model: BoostedTrees) -> DataFrame:
    """Extract the article from ``html`` into a ``main_text`` column, in one pass without a shuffle.

    Character references are decoded, whitespace and line breaks within a block collapse to a single
    space, and the selected blocks are joined in document order, separated by a blank line.

    Null or empty HTML and pages without an article produce an empty string. Pages are parsed in
    full regardless of length or depth, and malformed markup is repaired where possible. Duplicate
    rows are retained, and an empty input produces an empty result. All input columns are preserved,
    except that an existing ``main_text`` column is overwritten.
    """

    @F.arrow_udf("string")
    def extract_text(html: pa.Array) -> pa.Array:
        texts = []
        for forest in _parse_page_batches(html):
            features = node_features(forest)
            feature_matrix = np.column_stack(
                [features[name] for name in model.features]
            ).astype(float)
            log_odds = np.where(
                features["chars"] > 0, model.log_odds(feature_matrix), 0.0
            )
            selected = decode_tree(forest.parent.tolist(), log_odds.tolist())
            runs = [
                node.text if is_selected else ""
                for node, is_selected in zip(forest.nodes, selected)
            ]
            for start, end in zip(
                forest.roots.tolist(), forest.end[forest.roots].tolist()
            ):
                texts.append(BLOCK_SEPARATOR.join(filter(None, runs[start:end])))
        return pa.array(texts, pa.string())

    use_small_batches(pages.sparkSession)
    return pages.withColumn("main_text", extract_text(text_of("html")))
