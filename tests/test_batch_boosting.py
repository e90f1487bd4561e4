import numpy as np
import pytest

from tillcast.models import batch_boosting
from tillcast.models.batch_boosting import Pool, boost_all
from tillcast.models.boosting import boost


def pool_of(size: int) -> Pool:
    rng = np.random.default_rng(size)
    features = np.column_stack(
        [rng.normal(size=(size, 4)), rng.integers(0, 3, (size, 2)), np.ones(size)]
    )
    return features, features[:, 0] * features[:, 4] + features[:, 5] + rng.normal(
        size=size
    )


@pytest.mark.parametrize("depth, bins", [(6, 32), (1, 2), (3, 256), (8, 8)])
def test_batched_training_matches_single_pool_training(depth, bins):
    constant_pool = (np.ones((50, 7)), np.ones(50))
    duplicate_features_pool = (pool_of(90)[0][:, [0, 0, 1, 1, 4, 4, 5]], pool_of(90)[1])
    pools = [
        *map(pool_of, (1, 3, 20, 400, 700, 860)),
        constant_pool,
        duplicate_features_pool,
    ]
    for pool, batched in zip(pools, boost_all(pools, 20, depth, 0.05, bins)):
        reference = boost(*pool, 20, depth, 0.05, bins)
        np.testing.assert_array_equal(batched.features, reference.features)
        np.testing.assert_array_equal(batched.thresholds, reference.thresholds)
        np.testing.assert_allclose(
            batched.predict(pool[0]), reference.predict(pool[0]), rtol=0, atol=1e-9
        )


def test_small_pools_without_ties_do_not_fall_back_to_single_pool_training(monkeypatch):
    monkeypatch.setattr(
        batch_boosting, "boost", lambda *_: pytest.fail("boosted alone")
    )
    assert len(boost_all([pool_of(size) for size in range(800, 808)], 20, 6, 0.05)) == 8


def test_leaf_values_are_identical_regardless_of_other_pools_in_batch():
    pool = pool_of(500)
    other_pools = [pool_of(size) for size in (30, 600, 900)]
    unbatched, batched_with_one, batched_with_all = (
        boost_all([pool, *other_pools[:n]], 20, 6, 0.05)[0] for n in (0, 1, 3)
    )
    np.testing.assert_array_equal(unbatched.leaves, batched_with_one.leaves)
    np.testing.assert_array_equal(unbatched.leaves, batched_with_all.leaves)


@pytest.mark.parametrize("depth, bins", [(6, 32), (1, 2), (2, 128), (9, 8)])
@pytest.mark.parametrize("more_features", [0, 7])
def test_large_pool_with_paired_feature_histograms_matches_reference(
    monkeypatch, depth, bins, more_features
):
    features, target = pool_of(12_000)
    extra_features = np.random.default_rng(3).normal(
        size=(len(features), more_features)
    )
    pool = np.hstack([features, extra_features]), target + extra_features.sum(axis=1)
    monkeypatch.setattr(
        batch_boosting, "boost", lambda *_: pytest.fail("tallied feature by feature")
    )
    (paired,), reference = boost_all([pool], 20, depth, 0.05, bins), boost(
        *pool, 20, depth, 0.05, bins
    )
    np.testing.assert_array_equal(paired.features, reference.features)
    np.testing.assert_array_equal(paired.thresholds, reference.thresholds)
    np.testing.assert_allclose(paired.leaves, reference.leaves, rtol=0, atol=1e-7)


def test_large_pool_leaf_values_match_reference_exactly():
    pool = pool_of(12_000)
    np.testing.assert_array_equal(
        boost_all([pool], 20, 6, 0.05)[0].leaves, boost(*pool, 20, 6, 0.05).leaves
    )


def test_large_pool_with_tied_splits_matches_reference_exactly():
    features, target = pool_of(12_000)
    for pool in (
        (features[:, [0, 0, 4, 4, 5, 5]], target),
        (features, np.ones(len(features))),
        (np.ones_like(features), target),
    ):
        np.testing.assert_equal(
            boost_all([pool], 5, 6, 0.05)[0], boost(*pool, 5, 6, 0.05)
        )


def test_binary_features_with_few_distinct_combinations_share_one_code():
    features, target = pool_of(12_000)
    one_hot = np.eye(8)[np.random.default_rng(5).integers(0, 8, len(features))]
    pool = np.hstack([features[:, :1], one_hot]), target + one_hot @ np.arange(8)
    assert len(batch_boosting._BinnedRows([pool], 32).codes) == 2
    np.testing.assert_equal(
        batch_boosting._fit_large_pool(pool, 20, 3, 0.05, 32), boost(*pool, 20, 3, 0.05)
    )


def test_split_row_indices_are_cached_across_trees(monkeypatch):
    mask_lengths = []
    original_flatnonzero = np.flatnonzero
    pool = pool_of(12_000)
    monkeypatch.setattr(
        np,
        "flatnonzero",
        lambda mask: mask_lengths.append(len(mask)) or original_flatnonzero(mask),
    )
    (model,) = boost_all([pool], 40, 6, 0.05)
    assert (
        mask_lengths.count(12_000)
        == len(model.questions()[0])
        < model.features.size / 2
    )


@pytest.mark.parametrize(
    "size, n_features", [(65_535, 7), (65_537, 7), (12_000, 1), (12_000, 2)]
)
def test_pools_with_many_rows_or_few_features_match_reference(size, n_features):
    features, target = pool_of(size)
    pool = features[:, :n_features], target
    paired = batch_boosting._fit_large_pool(pool, 10, 4, 0.05, 32)
    reference = boost(*pool, 10, 4, 0.05)
    np.testing.assert_equal(
        (paired.features, paired.thresholds), (reference.features, reference.thresholds)
    )
    np.testing.assert_allclose(paired.leaves, reference.leaves, rtol=0, atol=1e-7)
