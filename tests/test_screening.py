"""Check that the neighbor search prefilter has no false negatives and few false positives."""

import numpy as np
import pytest

from tests import brute_force
from txn_analytics.models import shards
from txn_analytics.models.screening import DistancePrefilter, principal_axes


@pytest.mark.parametrize(
    ("scale", "offset"), [(1, 0), (1, 1e6), (1e-25, 0), (1e14, 0), (1e25, 0)]
)
def test_prefilter_keeps_all_pairs_within_radius(scale, offset):
    x = (
        np.random.default_rng(3).standard_t(3, (1000, 12))
        * np.geomspace(1, 1e-3, 12)
        * scale
        + offset
    )
    queries, candidates = x[:301], x[299:]
    distances = np.linalg.norm(queries[:, None] - candidates, axis=2)
    query_indices = np.arange(0, 301, 2)
    radii = np.sort(distances)[:, 6]
    radii[0], radii[300] = np.inf, 0
    for axes in (None, principal_axes(queries, candidates)):
        pair_counts = np.zeros(distances.shape, int)
        for pairs in DistancePrefilter(queries, axes).passing(
            query_indices, radii[query_indices], candidates
        ):
            np.add.at(pair_counts, pairs, 1)
        assert pair_counts.max() == 1 and not pair_counts[1::2].any()
        assert (pair_counts >= (distances <= radii[:, None]))[query_indices].all()


def test_duplicate_and_constant_features_add_no_principal_axes():
    x = np.random.default_rng(4).normal(size=(3000, 5))
    x = np.column_stack((x, x, np.ones(len(x))))
    x[0] = 1e25
    assert principal_axes(x[:1500], x[1500:]).shape == (11, 5)


def test_computes_few_exact_distances_when_training_rows_drift_toward_queries(
    monkeypatch,
):
    x = np.column_stack(
        (np.linspace(0, 100, 8242), np.random.default_rng(5).normal(size=(8242, 3)))
    )
    row_ids = np.arange(len(x))
    exact_distances = shards._exact_distances
    computed = []
    rows = shards.Rows(x, row_ids, row_ids, row_ids % 2)
    monkeypatch.setattr(
        shards,
        "_exact_distances",
        lambda *args: computed.append(exact_distances(*args)) or computed[-1],
    )
    layout = shards.ShardLayout(np.zeros((1, 4)), np.array([0, 8192]), 8192)
    query_batch = shards.QueryBatch(rows.take(row_ids[8192:]), 8192, layout, 7)
    query_batch.visit(shards.Shard(rows.take(row_ids[:8192]), np.zeros(8192, int)))
    indices, _ = brute_force.neighbors(x[:8192], row_ids[:8192], x[8192:])
    assert (
        query_batch.pairs()["neighbor_row_id"].to_pylist() == indices.ravel().tolist()
    )
    assert sum(distances.size for distances in computed) < 50 * 100
