"""Tests for hard negative mining and anchor tree pruning, checked against brute-force pairwise scoring."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from homestock.llm.hard_negatives import mine_hard_negatives
from homestock.llm.kernels import anchor_trees
from tests.llm.support import (
    EDGE_CASE_VECTORS,
    embeddings,
    quantize_rows,
    rank_by_similarity,
)
from tests.support import collect_sorted_tuples


def brute_force_triples(rows, anchor_interval, num_positives=5, num_negatives=10):
    rows, triples = quantize_rows(rows), []
    for anchor_id, vector, label in {
        row for row in rows if row[0] % anchor_interval == 0
    }:
        negatives = rank_by_similarity(vector, [row for row in rows if row[2] != label])
        for positive_id, positive_score in set(
            rank_by_similarity(
                vector, [r for r in rows if r[2] == label and r[0] != anchor_id]
            )[:num_positives]
        ):
            in_window = [
                (vec_id, score)
                for vec_id, score in negatives
                if 30 * positive_score <= 100 * score <= 90 * positive_score
            ]
            triples += [
                (anchor_id, positive_id, rank, negative_id, positive_score, score)
                for rank, (negative_id, score) in enumerate(
                    in_window[:num_negatives], 1
                )
            ]
    return sorted(triples)


def run_mining(spark, rows, anchor_interval, *args, **kwargs):
    df = embeddings(spark, rows).repartition(2)
    return collect_sorted_tuples(
        mine_hard_negatives(df, F.col("vec_id") % anchor_interval == 0, *args, **kwargs)
    )


def build_anchor_tree(vectors):
    ids = np.arange(len(vectors))
    anchors = {"id": ids, "vector": vectors.tolist(), "label": 0 * ids, "tree": 0 * ids}
    return anchor_trees.span(pa.table(anchors))


def test_builds_minimum_spanning_tree_in_topological_order():
    tree = build_anchor_tree(np.array([[30, 0], [10, 0], [0, 50], [30, 4], [20, 0]]))
    ids = tree["id"].to_pylist()
    edges = {
        row["id"]: (ids[row["parent"]] if row["parent"] >= 0 else None, row["edge"])
        for row in tree.to_pylist()
    }
    expected = {1: (None, 10), 4: (1, 10), 0: (4, 10), 3: (0, 4), 2: (1, 2600**0.5)}
    assert edges == {
        anchor_id: (parent, pytest.approx(distance))
        for anchor_id, (parent, distance) in expected.items()
    }
    assert all(
        row["parent"] < row["step"] == step for step, row in enumerate(tree.to_pylist())
    )


def test_clustered_anchors_prune_most_scoring_without_losing_recall():
    rng = np.random.default_rng(0)
    anchors = (100 * rng.normal(size=(5, 16))).repeat(40, axis=0) + rng.normal(
        size=(200, 16)
    )
    tree = build_anchor_tree(anchors.astype(np.int64))
    candidates = (100 * rng.normal(size=(4000, 16))).astype(np.int64)
    windows = pa.array([[{"positive": 0, "low": 20_000, "high": 90_000}]] * len(tree))
    forest = anchor_trees.AnchorForest(
        tree.append_column("windows", windows), count=3, same_label=False
    )
    for block in np.split(np.arange(4000), 8):
        forest.meet(block, np.ones(len(block)), candidates[block])
    scores = np.array(tree["vector"].to_pylist()) @ candidates.T
    top_scores = np.sort(np.where(scores <= 90_000, scores, 0))[:, :-4:-1]
    np.testing.assert_array_equal(forest.leaders.scores.reshape(-1, 3), top_scores)
    assert forest.rescored < 0.15 * scores.size


def test_handles_ties_edge_cases_and_duplicates_across_blocks_and_waves(spark):
    rng = random.Random(0)
    rows = [
        (n, [rng.randint(-4, 4) / 256 for _ in range(3)], n % 3)
        for n in range(-20, 200)
    ]
    rows += [(n, [0.01, -0.01, 0.01], n % 2) for n in range(300, 200, -1)]
    rows += [(400 + 10 * n, vector, 0) for n, vector in enumerate(EDGE_CASE_VECTORS)]
    rows += [
        (None, [1.0], 0),
        (500, [1.0], None),
        (510, [1.0], 77),
        rows[0],
        rows[1],
        rows[1],
        (0, [0.02], 1),
    ]
    expected = brute_force_triples(rows, 10, 3, 4)
    assert len(expected) > 200
    assert (
        run_mining(
            spark, rows, 10, 3, 4, wave_components=1500, block_components=300 * 30
        )
        == expected
    )


def test_window_bounds_are_exact_for_small_and_large_scores(spark):
    def make_axis_vector(axis, units):
        return [0.0] * axis + [units / 256]

    rows = [
        (0, make_axis_vector(0, 1), 0),
        (1, make_axis_vector(0, 100), 0),
        (2, make_axis_vector(0, -100), 0),
        (3, make_axis_vector(0, 0), 0),
    ]
    rows += [
        (10 + n, make_axis_vector(0, units), 1)
        for n, units in enumerate([29, 30, 90, 91, -50])
    ]
    rows += [
        (100, make_axis_vector(1, 2**31 - 1), 2),
        (101, make_axis_vector(1, 10**9), 2),
    ]
    rows += [
        (110 + n, make_axis_vector(1, units), 3)
        for n, units in enumerate([3e8 - 1, 3e8, 9e8, 9e8 + 1])
    ]
    actual = run_mining(spark, rows, 100)
    assert actual == brute_force_triples(rows, 100)
    assert [row[1:4] for row in actual if row[1] != 3] == [
        (1, 1, 12),
        (1, 2, 11),
        (101, 1, 112),
        (101, 2, 111),
    ]


@pytest.mark.parametrize(
    "rows", [[], [(0, [1.0], 0), (1, [0.5], 1)]], ids=["no rows", "no positives"]
)
def test_returns_no_triples_without_positives(spark, rows):
    assert run_mining(spark, rows, 100) == []
