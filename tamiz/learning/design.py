"""Convert labelled records into feature vectors for model training.

Records have a unique bigint `id` and a `label`; the remaining columns are features. Numeric columns are imputed
and standardised; all other features are imputed and one-hot encoded.
"""

import logging
import math
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from enum import StrEnum
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tamiz.functions import numeric, sql, text, vectors
from tamiz.operators import columns, profiling
from tamiz.operators.blocks import Blocks
from tamiz.operators.quantiles import Summary, summarize
from tamiz.runtime import run_concurrently, materialize, task_count, union_all

log = logging.getLogger(__name__)

# Vectors are dense, so cardinality is capped. If a column exceeds `MAX_CATEGORIES`, only its `FREQUENT_CATEGORIES`
# most frequent values get an indicator, and the rest are encoded as unseen values.
MAX_CATEGORIES = 2048
FREQUENT_CATEGORIES = 255

# Record columns that aren't features.
_RESERVED_COLUMNS = ("id", "label", "held_out_in")

# Minimum and maximum number of rows per task, for a single fold.
FEWEST_PER_TASK = 6000
MOST_PER_TASK = 250_000


class Task(StrEnum):
    CLASSIFICATION = "classification"
    REGRESSION = "regression"


@dataclass(frozen=True)
class Preprocessor:
    """Fitted parameters for imputation, scaling and one-hot encoding.

    `numbers` maps each numeric column to its median, mean and standard deviation, or to None to encode it as 0.
    `categories` maps each categorical column to its mode and vocabulary. Values not seen in training are
    encoded as all zeros.
    """

    numbers: dict[str, tuple[float, float, float] | None]
    categories: dict[str, tuple[str, list[str]]]

    def vector(self) -> str:
        """Return the SQL expression that builds the feature vector from a raw row."""
        scaled = [
            _impute_and_scale(name, *params) if params else "0D"
            for name, params in self.numbers.items()
        ]
        indicators = [
            _one_hot(name, *params) for name, params in self.categories.items()
        ]
        return (
            f"concat({sql.array(scaled)}, {', '.join(indicators)})"
            if indicators
            else sql.array(scaled or ["0D"])
        )

    def scaled_medians(self) -> list[float]:
        """Return the standardised median of each vector entry, excluding one-hot indicators."""
        medians = [
            (params[0] - params[1]) / (params[2] or 1) if params else 0.0
            for params in self.numbers.values()
        ]
        return medians if medians or self.categories else [0.0]


def _impute_and_scale(column: str, median: float, mean: float, stddev: float) -> str:
    imputed = f"coalesce({numeric.finite(f'double({sql.name(column)})')}, {sql.literal(median)})"
    return numeric.standardize(imputed, mean, stddev)


def _one_hot(column: str, mode: str, values: list[str]) -> str:
    """Return the SQL expression that imputes and one-hot encodes a column.

    Slices a constant array of zeros with a 1 in the middle, so the generated code doesn't grow with cardinality.
    """
    imputed = (
        f"coalesce({text.trimmed(f'string({sql.name(column)})')}, {sql.literal(mode)})"
    )
    position = f"int(array_position(array({sql.listed(values)}), {imputed}))"
    zeros = f"array_repeat(0D, {len(values)})"
    return f"slice(concat({zeros}, array(1D), {zeros}), {len(values) + 2} - {position}, {len(values)})"


@dataclass(frozen=True)
class Fold:
    """A training fold's preprocessor, label summary, and per-feature means and variances."""

    preprocessor: Preprocessor
    label: Summary
    means: np.ndarray
    variances: np.ndarray

    @property
    def n_rows(self) -> int:
        return self.label.n

    @property
    def width(self) -> int:
        return len(self.means)

    def objection(self, task: Task) -> str | None:
        """Return an error message if this fold can't be used for training, otherwise None."""
        if not self.n_rows:
            return "There are no labelled rows to train on."
        if task is Task.CLASSIFICATION and self.label.low == self.label.high:
            return "Both labels must occur in the training rows."
        return None

    def balanced_weights(self, labels: np.ndarray) -> np.ndarray:
        """Return sample weights of n / (2 * class count), which give both classes the same total weight."""
        return 0.5 / np.where(labels == 1, self.label.mean, 1 - self.label.mean)


@dataclass(frozen=True)
class Design:
    """The training rows of all folds, as a DataFrame of (`fold`, `id`, `label`, `x`) and as cached blocks."""

    task: Task
    seed: int
    folds: list[Fold]
    rows: DataFrame
    blocks: Blocks

    def sample(self, size: int) -> list[np.ndarray]:
        """Uniformly sample up to `size` feature vectors from each fold, for landmark selection."""
        samples = self.blocks.sample(
            size, min(fold.n_rows for fold in self.folds), self.seed
        )
        return [samples[fold] for fold in range(len(self.folds))]


def feature_aliases(names: Sequence[str]) -> dict[str, str]:
    """Return an unused alias for each feature whose name collides with a reserved column."""
    used_names = {name.lower() for name in (*names, *_RESERVED_COLUMNS)}
    aliases = {}
    for name in (name for name in names if name.lower() in _RESERVED_COLUMNS):
        aliases[name] = f"{name}_feature"
        while aliases[name].lower() in used_names:
            aliases[name] += "_"
    return aliases


def as_records(
    table: DataFrame, key: str, label: str, features: Sequence[str], *extra_exprs: str
) -> DataFrame:
    """Build records from the `key` and `label` SQL expressions, aliasing any features that have reserved names."""
    aliases = feature_aliases(features)
    feature_exprs = (
        f"{sql.name(name)} AS {sql.name(aliases.get(name, name))}" for name in features
    )
    return table.selectExpr(
        f"{key} AS id", f"{label} AS label", *feature_exprs, *extra_exprs
    )


def fit_folds(
    records: DataFrame, n_folds: int = 1, zero_constants: bool = False
) -> list[Fold]:
    """Fit each fold's preprocessor on its training rows only; all folds share the same scans.

    With multiple folds, the `held_out_in` column identifies the fold that excludes a record from training.
    If `zero_constants` is set, columns that are constant in training are also encoded as 0 for all other rows.
    """
    features_df = records.drop(*_RESERVED_COLUMNS)
    numeric_cols = columns.columns_of_type(features_df, NumericType)
    categorical_cols = [
        name for name in features_df.columns if name not in numeric_cols
    ]
    if n_folds == 1:
        records = columns.assign(records, {"held_out_in": "-1"})
    fold_columns = [
        (fold, name) for fold in range(n_folds) for name in ("label", *numeric_cols)
    ]
    training_exprs = [
        f"IF(held_out_in != {fold}, {sql.name(name)}, NULL)"
        for fold, name in fold_columns
    ]
    summaries, categories = run_concurrently(
        records.sparkSession,
        lambda: summarize(records, training_exprs, [0.5]),
        lambda: _count_categories(records, categorical_cols, n_folds),
    )
    stats = dict(zip(fold_columns, summaries))
    return [
        _build_fold(
            stats[fold, "label"],
            {name: stats[fold, name] for name in numeric_cols},
            categories[fold],
            zero_constants,
        )
        for fold in range(n_folds)
    ]


def _count_categories(
    records: DataFrame, names: Sequence[str], n_folds: int
) -> list[dict[str, Counter]]:
    """Count training rows per category for each fold and column. Missing values count towards the mode."""
    counts = [{} for _ in range(n_folds)]
    if not names:
        return counts
    trimmed_df = columns.transform_columns(
        records, names, lambda column: text.trimmed(f"string({column})")
    )
    fold_expr = (
        f"explode(array_remove(sequence(0, {n_folds - 1}), held_out_in)) AS fold"
    )
    counts_df = profiling.count_text_values(
        trimmed_df, names, ["held_out_in"]
    ).selectExpr("*", fold_expr)
    rank_expr = "row_number() OVER (PARTITION BY fold, series ORDER BY value IS NOT NULL, n DESC, value) AS rank"
    ranked_df = (
        counts_df.groupBy("fold", "series", "value")
        .agg(*sql.columns(n="sum(n)"))
        .selectExpr("*", rank_expr)
    )
    top_rows = (
        ranked_df.where(f"rank <= {MAX_CATEGORIES + 2}")
        .select("fold", "series", "rank", "value", "n")
        .collect()
    )
    for (fold, col_idx), rows in groupby(sorted(top_rows), key=lambda row: row[:2]):
        value_counts = Counter({row.value: row.n for row in rows})
        n_missing = value_counts.pop(None, 0)
        if len(value_counts) > MAX_CATEGORIES:
            log.warning(
                "Only the %d most frequent values of %s get an indicator",
                FREQUENT_CATEGORIES,
                names[col_idx],
            )
            value_counts = Counter(dict(value_counts.most_common(FREQUENT_CATEGORIES)))
        if value_counts:
            counts[fold][names[col_idx]] = value_counts + Counter(
                {next(iter(value_counts)): n_missing}
            )
    return counts


def _build_fold(
    label: Summary,
    summaries: dict[str, Summary],
    categories: dict[str, Counter],
    zero_constants: bool,
) -> Fold:
    scaling, moments = dict.fromkeys(summaries), []
    for name, summary in summaries.items():
        has_variance = summary.low != summary.high
        if has_variance or (summary.n and not zero_constants):
            (median,) = summary.quantiles
            imputed = summary.filled(median, label.n)
            scaling[name] = (median, imputed.mean, math.sqrt(imputed.variance))
        moments.append((0.0, float(has_variance)))
    encoding = {}
    for name, counts in categories.items():
        values = sorted(counts)
        mode = max(values, key=counts.get)
        encoding[name] = (mode, values)
        frequencies = [counts[value] / label.n for value in values]
        moments += [(freq, freq * (1 - freq)) for freq in frequencies]
    return Fold(
        Preprocessor(scaling, encoding), label, *np.array(moments or [(0.0, 0.0)]).T
    )


def vectorize(
    records: DataFrame,
    preprocessor: Preprocessor,
    fold: int = 0,
    keep: Sequence[str] = ("label",),
) -> DataFrame:
    return records.selectExpr(
        f"{fold} AS fold", "id", *keep, f"{preprocessor.vector()} AS x"
    )


def _vectorize_by_fold(
    records: DataFrame, folds: Sequence[Fold], held_out: bool
) -> DataFrame:
    return union_all(
        vectorize(
            records.where(f"(held_out_in = {fold_idx}) = {held_out}"),
            fold.preprocessor,
            fold_idx,
        )
        for fold_idx, fold in enumerate(folds)
    )


def held_out_rows(records: DataFrame, folds: Sequence[Fold]) -> DataFrame:
    """Vectorise each record once, using the preprocessor of the fold in which it is held out."""
    return _vectorize_by_fold(records, folds, held_out=True)


@contextmanager
def training_design(
    records: DataFrame, folds: list[Fold], task: Task, seed: int
) -> Iterator[Design]:
    """Yield the training data for all folds, partitioned and sorted by id hash so fits don't depend on input order."""
    for fold in folds:
        if error_message := fold.objection(task):
            raise ValueError(error_message)
    n_partitions = task_count(
        records.sparkSession, folds[0].n_rows, FEWEST_PER_TASK, MOST_PER_TASK
    )
    records = records.repartition(n_partitions, "id").sortWithinPartitions(
        F.xxhash64("id")
    )
    if len(folds) == 1:
        training_df = vectorize(records, folds[0].preprocessor)
    else:
        training_df = _vectorize_by_fold(materialize(records), folds, held_out=False)
    with Blocks.of(training_df) as blocks:
        yield Design(task, seed, folds, training_df, blocks)


def append_predictions(
    rows: DataFrame, predict: Callable[[int, np.ndarray], np.ndarray]
) -> DataFrame:
    """Replace `x` with a `predictions` array computed by `predict(fold, vectors)`, which returns one column per setting."""

    def predict_batch(batch: pa.RecordBatch) -> list[np.ndarray]:
        indices_by_fold = list(vectors.positions_by_value(batch["fold"].to_numpy()))
        fold_predictions = [
            predict(fold, vectors.to_matrix(batch["x"].take(idx)))
            for fold, idx in indices_by_fold
        ]
        return [
            np.vstack(fold_predictions)[
                np.concatenate([idx for _, idx in indices_by_fold]).argsort()
            ]
        ]

    return vectors.append_columns(
        rows, predict_batch, "predictions array<double>", drop=["x"]
    )
