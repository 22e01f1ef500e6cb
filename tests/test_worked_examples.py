"""Test queries against hand-computed results on small synthetic tables."""

from kinwatch.queries import evaluation, exposure, structure
from tests.compare import assert_same_rows
from tests.datasets import write_tables

# (score, label) pairs for six users, sorted by descending fraud score.
SCORE_LABEL_PAIRS = [(0.95, 1), (0.9, 0), (0.65, 1), (0.6, 1), (0.15, 0), (0.1, 0)]
SCORE_ROWS = [
    (node, 1, label, 0.0, score)
    for node, (score, label) in enumerate(SCORE_LABEL_PAIRS)
]


def test_bursts_count_distinct_contacts(spark, tmp_path):
    contacts = [(1, 2, 0, 5)] * 30 + [(2, 2, 0, day) for day in range(7)]
    contacts += [(3, dst, 0, 10 + dst) for dst in (4, 5, 6, 7, 8)]
    contacts += [(4, 1, 0, 1), (4, 2, 0, 8), (4, 1, 0, 9), (4, 1, 1, 10), (4, 3, 0, 14)]
    contacts += [(4, 5, 0, None), (4, 99, 0, 9)]
    nodes = [(node, None, 0) for node in range(9)]
    data_dir = write_tables(tmp_path, user_nodes=nodes, contact_edges=contacts)
    expected = [(1, 1, 1, 5), (3, 5, 5, 14), (4, 3, 3, 8)]
    assert_same_rows(structure.contact_bursts(spark, data_dir).collect(), expected)


def test_exposure_of_held_out_users(spark, tmp_path):
    labels = {1: 1, 2: 0, 3: 1, 4: 0, 5: 0, 6: 1}
    data_dir = write_tables(
        tmp_path,
        user_nodes=[(node, None, label) for node, label in labels.items()],
        contact_edges=[
            (*pair, 0, 1) for pair in [(3, 1), (1, 4), (4, 2), (5, 2), (6, 3)]
        ],
        split_masks=[(node, "train" if node <= 2 else "test") for node in labels],
    )
    expected = [
        ("test", "fraud_neighbor", 2, 1, 0.5),
        ("test", "normal_neighbors", 1, 0, 0.0),
        ("test", "no_known_neighbor", 1, 1, 1.0),
    ]
    assert_same_rows(exposure.held_out_exposure(spark, data_dir).collect(), expected)


def test_best_threshold_flags_top_four_users(spark, tmp_path):
    result = evaluation.best_thresholds(
        spark, write_tables(tmp_path, model_scores=SCORE_ROWS)
    )
    assert_same_rows(
        result.collect(), [(1, 0.6, 4, 1.0, 0.75, 6 / 7, (1 + 2 / 3 + 3 / 4) / 3)]
    )


def test_calibration_groups_scores_into_three_bins(spark, tmp_path):
    result = evaluation.score_calibration(
        spark, write_tables(tmp_path, model_scores=SCORE_ROWS)
    )
    expected = [
        (1, 9, 2, 1, 0.925, 0.5),
        (1, 6, 2, 2, 0.625, 1.0),
        (1, 1, 2, 0, 0.125, 0.0),
    ]
    assert_same_rows(result.collect(), expected)
