"""Hard negative mining for contrastive training, pruned with score bounds along spanning trees of the anchors.

A good negative has a different label and a high score that is still clearly below a positive's score. A candidate that
scores as high as a positive is probably mislabelled. Each positive therefore defines a score window. Anchors are linked
into minimum spanning trees, and a candidate's score at a parent, plus or minus the edge length times the candidate's
norm, bounds its score at the child. Only candidates whose bounds overlap a window are rescored. The result is exact,
and the closer together the anchors are, the fewer scores are computed.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from homestock.llm.corpus import materialize_and_cleanup
from homestock.llm.embeddings import (
    BLOCK_COMPONENTS,
    QUERY_KEY_TYPE,
    QUANTIZATION_SCALE,
    WAVE_COMPONENTS,
    search_top_k,
    assign_waves,
    quantize_embeddings,
    rows_per_block,
)
from homestock.llm.kernels import anchor_trees
from homestock.llm.kernels.vectors import HIGHEST, LOWEST
from homestock.storage.workspace import materialize

POSITIVES, NEGATIVES = 5, 10
WINDOW_PERCENT = (30, 90)
# Building a spanning tree is quadratic in the number of anchors.
ANCHORS_PER_TREE = 512

_POSITIVE_TYPE = "struct<id: long, score: long>"
_WINDOWS_TYPE = f"array<struct<positive: {_POSITIVE_TYPE}, low: long, high: long>>"


def mine_hard_negatives(
    embeddings: DataFrame,
    is_anchor: Column,
    positives: int = POSITIVES,
    negatives: int = NEGATIVES,
    window_percent: tuple[int, int] = WINDOW_PERCENT,
    scale: float = QUANTIZATION_SCALE,
    wave_components: int = WAVE_COMPONENTS,
    block_components: int = BLOCK_COMPONENTS,
) -> DataFrame:
    """Return training triplets: anchor_id, positive_id, rank (1-based), negative_id, positive_score, negative_score.

    Input rows have a vec_id, an embedding and an integer label. A row's score is its inner product with the anchor,
    with each component x quantized to floor(`scale` * x). Rows are ranked by descending score, then ascending vec_id.
    An anchor's positives are the top-ranked other rows with the same label. For each positive, the negatives are the
    top-ranked rows with a different label that score within `window_percent` of its score, bounds inclusive. A positive
    with a score below zero therefore has no negatives.

    Rows with a null id, label or vector, or with a null or non-finite component, are skipped. Shorter vectors are
    zero-padded. Duplicate rows are separate candidates, but a row with the anchor's id is never its positive, and
    duplicate anchors and positives are listed once. Other columns are ignored, and empty input gives empty output. A
    component or score that overflows 64 bits raises an error. `wave_components` and `block_components` affect only
    speed and memory use.
    """
    if min(positives, negatives) < 1 or not 0 <= window_percent[0] <= window_percent[1]:
        raise ValueError("positives, negatives or window_percent is out of range")
    label = F.col("label").cast("long").alias("label")
    quantized_df = quantize_embeddings(
        embeddings.filter("label IS NOT NULL"),
        scale,
        label,
        is_anchor.alias("is_anchor"),
    )

    def build_triplets() -> DataFrame:
        vectors_df = materialize(quantized_df, "vectors")
        anchors_df = materialize(
            _build_anchor_trees(
                assign_waves(
                    vectors_df.filter("is_anchor").drop("is_anchor"), wave_components
                )
            ),
            "anchors",
        )
        block_rows = rows_per_block(vectors_df, block_components)

        def find_top_k(queries_df: DataFrame, k: int, same_label: bool) -> DataFrame:
            kernel = partial(anchor_trees.search, k, same_label, block_rows)
            group_fields = [f"key {QUERY_KEY_TYPE}", f"positive {_POSITIVE_TYPE}"]
            return search_top_k(
                queries_df, vectors_df.drop("is_anchor"), kernel, group_fields, k
            )

        unbounded_window = F.array(
            F.struct(F.lit(None).cast(_POSITIVE_TYPE), F.lit(LOWEST), F.lit(HIGHEST))
        ).cast(_WINDOWS_TYPE)
        positives_df = find_top_k(
            anchors_df.withColumn("windows", unbounded_window),
            positives,
            same_label=True,
        )
        # Left join so that anchors without positives stay in their tree and propagate bounds to their children.
        windowed_df = anchors_df.join(
            _compute_score_windows(positives_df, *window_percent), "key", "left"
        )
        windowed_df = materialize(
            windowed_df.withColumn("windows", F.coalesce("windows", F.array())),
            "windows",
        )
        return find_top_k(windowed_df, negatives, same_label=False).selectExpr(
            "key.id AS anchor_id",
            "positive.id AS positive_id",
            "rank",
            "id AS negative_id",
            "positive.score AS positive_score",
            "score AS negative_score",
        )

    return materialize_and_cleanup(embeddings.sparkSession, build_triplets)


def _build_anchor_trees(anchors_df: DataFrame) -> DataFrame:
    """Build spanning trees over each wave's anchors, ordered by label since same-label anchors tend to be close."""
    row_index = (
        F.row_number().over(Window.partitionBy("wave").orderBy("label", "key")) - 1
    )
    grouped_df = anchors_df.withColumn("tree", F.floor(row_index / ANCHORS_PER_TREE))
    schema = (
        f"{grouped_df.schema.toNullable().toDDL()}, step long, parent long, edge double"
    )
    return grouped_df.groupBy("wave", "tree").applyInArrow(anchor_trees.span, schema)


def _compute_score_windows(
    positives_df: DataFrame, min_percent: int, max_percent: int
) -> DataFrame:
    """Collect each anchor's positives with the integer score range allowed for their negatives.

    Decimal arithmetic keeps the bounds exact.
    """
    low = f"ceil(score * 0.01BD * {min_percent})"
    high = f"floor(score * 0.01BD * {max_percent})"
    window = F.expr(f"struct(struct(id, score), {low}, {high})")
    return positives_df.groupBy("key").agg(
        F.collect_set(window).cast(_WINDOWS_TYPE).alias("windows")
    )
