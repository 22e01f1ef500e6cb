"""Drift is detected only in the features where it was injected."""

import math

import numpy as np
import pytest

from kinwatch.queries import deliveries
from tests.datasets import write_tables


def stability_index(old, new):
    non_missing = old[old != -1]
    bin_edges = np.quantile(non_missing, np.arange(1, 11) / 10, method="inverted_cdf")
    bins = [
        np.select(
            [values == -1, values < non_missing.min()],
            [11, 12],
            np.searchsorted(bin_edges, values),
        )
        for values in (old, new)
    ]
    counts = np.array([np.bincount(bin_ids, minlength=13) for bin_ids in bins])
    smoothed = counts[:, counts.any(axis=0)] + 0.5
    old_shares, new_shares = smoothed / smoothed.sum(axis=1, keepdims=True)
    return ((new_shares - old_shares) * np.log(new_shares / old_shares)).sum()


def test_detects_mean_shift_and_increase_in_missing_values(spark, tmp_path):
    rng = np.random.default_rng(1)
    old, new = (
        rng.normal(size=(n_users, 17)).astype(np.float32) for n_users in (601, 500)
    )
    new[:, 3] += 1
    new[:300, 8] = -1
    old[:, 12] = new[:, 12] = 4
    invalid = [None, [], [math.nan] * 17]
    nodes = [
        (node, features, 0) for node, features in enumerate(old.tolist() + invalid)
    ]
    updates = [
        (1000 + n, n, values, 0, None)
        for n, values in enumerate(new.tolist() + invalid)
    ]
    superseded = [(node, node, [9.0] * 17, 0, None) for node in range(200)]
    data_dir = write_tables(
        tmp_path, user_nodes=nodes, node_updates=updates * 2 + superseded
    )

    rows = sorted(deliveries.feature_drift(spark, data_dir).collect())

    assert {(row.n_baseline, row.n_current) for row in rows} == {(601, 500)}
    assert [row.psi for row in rows] == pytest.approx(
        list(map(stability_index, old.T, new.T))
    )
    assert [row.feature_index for row in rows if row.psi > 0.25] == [3, 8]
    assert (rows[8].baseline_blank_share, rows[8].current_blank_share) == (0.0, 0.6)


def test_psi_for_out_of_range_values_matches_manual_calculation(spark, tmp_path):
    # Feature 0 is 92% missing and its other values shift by 100. Feature 1 drops from 4 to 0.
    def make_profile(user, shift, constant):
        return [float(user + shift if user < 80 else -1), constant, *[-1.0] * 15]

    nodes = [(user, make_profile(user, 0, 4.0), 0) for user in range(1000)]
    updates = [
        (user, user, make_profile(user, 100, 0.0), 0, None) for user in range(1000)
    ]
    data_dir = write_tables(tmp_path, user_nodes=nodes, node_updates=updates)

    def psi_term(n_old, n_new, n_bins):
        return (
            (n_new - n_old)
            / (1000 + n_bins / 2)
            * math.log((n_new + 0.5) / (n_old + 0.5))
        )

    shift_psi = 10 * psi_term(8, 0, 12) + psi_term(0, 80, 12)
    drop_psi = 2 * psi_term(0, 1000, 2)
    actual = [
        row.psi for row in sorted(deliveries.feature_drift(spark, data_dir).collect())
    ]
    assert (
        actual == pytest.approx([shift_psi, drop_psi, *[0] * 15])
        and min(shift_psi, drop_psi) > 0.25
    )


def test_psi_is_null_without_updates(spark, tmp_path):
    data_dir = write_tables(tmp_path, user_nodes=[(1, [0.5] * 17, 0)])
    assert [row.psi for row in deliveries.feature_drift(spark, data_dir).collect()] == [
        None
    ] * 17


def test_returns_no_rows_without_a_baseline(spark, empty_dir):
    assert deliveries.feature_drift(spark, empty_dir).collect() == []
