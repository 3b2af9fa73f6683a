"""Compare regression subtrees grown from shortlisted split candidates against an exhaustive split search."""

import numpy as np
import pytest

from tamiz.learning import bagging, shortlists, subtrees
from tamiz.learning.trees import NO_SPLIT, Binning, Buckets

N_ROWS, STEPS = 4000, 2**28 - 1

LABEL_GENERATORS = {
    "spread": lambda rng: rng.integers(STEPS + 1, size=N_ROWS),
    "extreme": lambda rng: STEPS * rng.integers(2, size=N_ROWS),
    "nearly equal": lambda rng: STEPS - rng.integers(3, size=N_ROWS),
    "equal": lambda rng: np.full(N_ROWS, 7),
}


def _grow_subtrees(
    n_numeric: int, n_categories: list[int], label_distribution: str, max_draws: int = 3
) -> list[list]:
    """Grow four subtrees (large, depth-limited, small and empty) and return their nodes level by level."""
    rng = np.random.default_rng(8)
    numeric_features = rng.integers(
        np.array([900, 1, 4, 60])[:n_numeric], size=(N_ROWS, n_numeric)
    ).astype(float)
    x = np.hstack(
        [
            numeric_features,
            *(
                np.eye(n + 1)[rng.integers(n + 1, size=N_ROWS), 1:]
                for n in n_categories
            ),
        ]
    )
    x[:200] = x[200:400]
    binning = Binning.of(
        [Buckets.of(values, 2) for values in numeric_features.T], n_categories
    )
    row_nodes = rng.choice(3, N_ROWS, p=[0.8, 0.19, 0.01])
    draws = rng.integers(max_draws, size=N_ROWS) + 1
    sample = bagging.BootstrapSample(
        rng.permutation(N_ROWS),
        row_nodes,
        draws,
        LABEL_GENERATORS[label_distribution](rng),
    )
    config = bagging.Bagging(binning, 1, 0, 1, STEPS, None)
    node_ids = np.arange(4)
    levels = []
    nodes = subtrees.grow_sample(
        config, node_ids, node_ids + 7, np.array([30, 2, 30, 30]), binning(x), sample
    )
    while len(node_ids):
        levels.append(nodes[["split", "vote", "rows"]][node_ids].tolist())
        node_ids = (
            nodes["left"][node_ids[nodes["split"][node_ids] != NO_SPLIT], None]
            + np.arange(2)
        ).ravel()
    return levels


def _disable_shortlists(monkeypatch) -> None:
    monkeypatch.setattr(shortlists, "MOST_ROWS", 0)
    monkeypatch.setattr(shortlists, "SORTED_ROWS", 0)


@pytest.mark.parametrize("labels", LABEL_GENERATORS)
@pytest.mark.parametrize(
    ("n_numbers", "n_categories", "most_draws"),
    [(4, [2, 6], 3), (4, [], 1), (0, [3, 20], 3), (1, [260], 15)],
)
def test_shortlist_subtrees_match_exhaustive_search(
    monkeypatch, n_numbers, n_categories, most_draws, labels
):
    actual = _grow_subtrees(n_numbers, n_categories, labels, most_draws)
    _disable_shortlists(monkeypatch)
    assert actual == _grow_subtrees(n_numbers, n_categories, labels, most_draws)


def test_shortlists_reduce_exact_gain_computations(monkeypatch):
    n_gains, split_gains = [0], bagging.split_gains

    def split_gains_spy(left_weight, *totals):
        n_gains[-1] += len(left_weight)
        return split_gains(left_weight, *totals)

    monkeypatch.setattr(bagging, "split_gains", split_gains_spy)
    _grow_subtrees(4, [2, 6], "spread")
    n_gains.append(0)
    _disable_shortlists(monkeypatch)
    _grow_subtrees(4, [2, 6], "spread")
    assert n_gains[0] < n_gains[1] / 5


def test_histogram_sums_are_exact_at_max_node_size():
    binning = Binning([np.array([0.5])], [])
    bins = np.arange(shortlists.MOST_ROWS) % 2
    packed_labels = shortlists.pack_weighted_labels(
        np.ones_like(bins), STEPS * (1 - bins)
    )
    histograms = binning.tables(bins[None], 0 * bins, 1, packed_labels)
    n_left = len(bins) // 2 + 1
    (candidates,) = shortlists.candidates_from_histograms(
        binning, histograms, np.array([len(bins)]), np.array([STEPS * n_left])
    )
    assert np.concatenate(candidates).tolist() == [
        0,
        binning.first_splits[0],
        n_left,
        STEPS * n_left,
    ]
