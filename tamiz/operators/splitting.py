"""Random splits, folds and samples of exact sizes.

Rows are ordered by a seeded hash of a unique key, so the result doesn't depend on row order or
file layout. Split boundaries are found from histograms of hash prefixes, and each row is then
assigned by comparing its hash with the boundaries, which avoids sorting or shuffling the rows.
"""

import math
from collections import defaultdict
from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tamiz.functions import sql

# Each histogram scan extends the hash prefix by this many bits.
_BITS_PER_SCAN = 10
# Buckets with at most this many rows have their individual hashes collected.
LISTED_HASHES = 4096

StratumCounts = dict[int, int]
SplitSizes = dict[int, list[int]]


@dataclass(frozen=True)
class SplitAssignment:
    """`part` is SQL for a row's zero-based split index; `sizes` holds each split's row count by stratum."""

    part: str
    sizes: SplitSizes

    @property
    def n_rows(self) -> int:
        return sum(map(sum, self.sizes.values()))

    def size(self, part: int) -> int:
        return sum(sizes[part] for sizes in self.sizes.values())


def random_order(key: str, seed: int) -> str:
    return f"xxhash64(bigint({seed}), {key})"


def uniform(key: str, seed: int) -> str:
    """Return SQL for a reproducible random number in [0, 1) that increases with `random_order`."""
    return (
        f"(shiftright({random_order(key, seed)}, 11) / {sql.literal(2.0**53)} + 0.5D)"
    )


def train_test_split(
    df: DataFrame,
    key: str,
    test_share: float,
    seed: int,
    stratum: str | None = None,
    folds: int = 1,
) -> SplitAssignment:
    """Assign ceil(n * test_share) test rows to split 0 and divide the rest evenly among splits 1 to `folds`.

    `stratum` is SQL for a low-cardinality integer class label. Each split preserves the class proportions.
    """

    def compute_sizes(counts: StratumCounts) -> SplitSizes:
        test_sizes = allocate_proportionally(
            counts, math.ceil(sum(counts.values()) * Fraction(str(test_share)))
        )
        train_sizes = balanced_split_sizes(
            {group: n - test_sizes[group] for group, n in counts.items()}, folds
        )
        return {group: [test_sizes[group], *train_sizes[group]] for group in counts}

    return assign_splits(df, key, compute_sizes, seed, stratum)


def k_fold_split(
    df: DataFrame, key: str, folds: int, seed: int, stratum: str | None = None
) -> SplitAssignment:
    """Assign rows to folds whose sizes differ by at most 1, both per stratum and overall."""
    return assign_splits(
        df, key, lambda counts: balanced_split_sizes(counts, folds), seed, stratum
    )


def allocate_proportionally(counts: StratumCounts, seats: int) -> StratumCounts:
    """Allocate `seats` rows in proportion to `counts` by the largest remainder method; ties go to the lower group."""
    total = sum(counts.values())
    allocation = {group: seats * n // total for group, n in counts.items()}
    by_remainder = sorted(
        counts, key=lambda group: (-(seats * counts[group] % total), group)
    )
    for group in by_remainder[: seats - sum(allocation.values())]:
        allocation[group] += 1
    return allocation


def balanced_split_sizes(counts: StratumCounts, n_splits: int) -> SplitSizes:
    """Compute round-robin split sizes per group, carrying the offset over from one group to the next."""
    sizes, offset = {}, 0
    for group, n in sorted(counts.items()):
        sizes[group] = [
            n // n_splits + ((part - offset) % n_splits < n % n_splits)
            for part in range(n_splits)
        ]
        offset += n
    return sizes


def assign_splits(
    df: DataFrame,
    key: str,
    compute_sizes: Callable[[StratumCounts], SplitSizes],
    seed: int,
    stratum: str | None = None,
) -> SplitAssignment:
    """Randomly assign each stratum's rows to splits, sized by applying `compute_sizes` to the stratum counts."""
    hash_expr, stratum = random_order(key, seed), f"int({stratum or 0})"
    hashes = df.selectExpr(f"{stratum} AS stratum", f"{hash_expr} AS draw")
    shift = 64 - _BITS_PER_SCAN
    histograms = _count_hash_prefixes(hashes, "0", shift)
    sizes = compute_sizes(
        {
            group: sum(n for _, n in histogram)
            for (group, _), histogram in histograms.items()
        }
    )

    # A boundary identifies the first row of a split as (stratum, hash prefix, rank within the prefix).
    boundaries = [
        (group, 0, rank)
        for group, counts in sizes.items()
        for rank in accumulate(counts)
        if rank < sum(counts)
    ]
    while boundaries:
        buckets = [
            (group, *_locate(histograms[group, prefix], rank))
            for group, prefix, rank in boundaries
        ]
        boundaries = [bucket[:3] for bucket in buckets]
        if shift == 0:
            break
        parent_expr = f"shiftright(draw, {shift})"
        shift = (
            0
            if max(bucket[3] for bucket in buckets) <= LISTED_HASHES
            else max(0, shift - _BITS_PER_SCAN)
        )
        predicate = " OR ".join(
            f"(stratum = {group} AND {parent_expr} = {prefix})"
            for group, prefix, _ in boundaries
        )
        histograms = _count_hash_prefixes(hashes.where(predicate), parent_expr, shift)
    return SplitAssignment(
        sql.count_true(
            f"{stratum} = {group} AND {hash_expr} >= {start_hash}L"
            for group, start_hash, _ in boundaries
        ),
        sizes,
    )


def _count_hash_prefixes(
    hashes: DataFrame, parent_expr: str, shift: int
) -> dict[tuple[int, int], list[tuple[int, int]]]:
    """Return sorted (hash prefix, row count) pairs, keyed by stratum and parent prefix."""
    prefixes = hashes.selectExpr(
        "stratum", f"{parent_expr} AS parent", f"shiftright(draw, {shift}) AS prefix"
    )
    histograms = defaultdict(list)
    for group, parent_prefix, prefix, n in sorted(
        prefixes.groupBy(*prefixes.columns).count().collect()
    ):
        histograms[group, parent_prefix].append((prefix, n))
    return histograms


def _locate(histogram: list[tuple[int, int]], rank: int) -> tuple[int, int, int]:
    """Find the bucket containing `rank` and return its prefix, the rank within it, and its row count."""
    for prefix, n in histogram:
        if rank < n:
            return prefix, rank, n
        rank -= n
    raise RuntimeError("The table changed while it was being split.")


def oversampling_fraction(size: int, n_rows: int) -> float:
    """Return a sampling fraction that yields at least `size` rows with high probability.

    The margin of ten standard deviations gives a failure probability of about 1e-20.
    """
    return (size + 10 * math.sqrt(size) + 100) / max(1, n_rows)


def exact_sample(
    df: DataFrame, key: str, size: int, n_rows: int, seed: int
) -> DataFrame:
    """Return a uniform sample of exactly min(size, n_rows) of the table's `n_rows` rows."""
    candidates = df.where(
        f"{uniform(key, seed)} < {sql.literal(oversampling_fraction(size, n_rows))}"
    )
    return candidates.orderBy(F.expr(random_order(key, seed))).limit(size)
