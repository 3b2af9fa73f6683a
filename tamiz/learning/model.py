"""Training, persistence and prediction for a model and its preprocessing."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field, fields, is_dataclass
from functools import partial
from typing import Protocol

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tamiz.functions import sql
from tamiz.learning import bagging, boosting, crowns, forest, knn, linear, svm, trees
from tamiz.learning.design import (
    Design,
    Preprocessor,
    Task,
    fit_folds,
    training_design,
    vectorize,
)
from tamiz.operators import cleaning, columns
from tamiz.operators.fitted import ClipBounds
from tamiz.sources import files
from tamiz.sources.tables import write_parquet


class Fit(Protocol):
    """The fitted models of one family, for every fold and hyperparameter setting."""

    def predict(self, df: DataFrame) -> DataFrame:
        """Given rows with `fold`, a unique `id` and `x`, replace `x` with `predictions`, one per setting."""


FAMILIES: dict[Task, dict[str, Callable[[Design, Sequence[dict]], Fit]]] = {
    Task.CLASSIFICATION: {
        "logreg": linear.fit_logistic,
        "rf": forest.fit_forest,
        "gb": boosting.fit_boosting,
        "svc": svm.fit_support_vectors,
        "knn": knn.fit_neighbours,
    },
    Task.REGRESSION: {
        "linreg": linear.fit_ridge,
        "ridge": linear.fit_ridge,
        "lasso": linear.fit_lasso,
        "rf": forest.fit_forest,
        "gb": boosting.fit_boosting,
        "gbr": boosting.fit_boosting,
        "knn": knn.fit_neighbours,
        "svr": svm.fit_support_vectors,
    },
}


# Supported hyperparameters for each model family.
PARAMETERS = {
    "logreg": {"C"},
    "linreg": set(),
    "ridge": {"alpha"},
    "lasso": {"alpha"},
    "rf": {"trees", "depth", "min_rows"},
    "gb": {"trees", "depth", "rate"},
    "gbr": {"trees", "depth", "rate"},
    "svc": {"C", "kernel"},
    "svr": {"C", "kernel", "epsilon"},
    "knn": {"k", "weights"},
}


def objection(family: str, setting: dict, n_rows: int) -> str | None:
    """Return an error message if the setting is invalid for this model family and row count, otherwise None."""
    validators = {
        "C": lambda cost: cost > 0,
        "alpha": lambda alpha: alpha >= 0,
        "epsilon": lambda epsilon: epsilon >= 0,
        "rate": lambda rate: rate > 0,
        "trees": lambda n_trees: n_trees >= 1,
        "depth": lambda depth: (depth or 0) >= (family != "rf"),
        "min_rows": lambda min_rows: min_rows >= 2,
        "k": lambda k: 1 <= k <= n_rows,
        "kernel": lambda kernel: kernel in ("rbf", "linear"),
        "weights": lambda weights: weights in ("uniform", "distance"),
    }
    invalid = [
        f"{parameter} = {value!r}"
        for parameter, value in setting.items()
        if not validators[parameter](value)
    ]
    return (
        f"{' and '.join(invalid)} can't be used on {n_rows} rows" if invalid else None
    )


def make_fitter(
    task: Task, family: str, settings: Sequence[dict]
) -> Callable[[Design], Fit]:
    """Return a function that fits a model family with these settings. Fail fast on an unknown family or parameter."""
    if family not in FAMILIES[task]:
        raise ValueError(
            f"Unknown {task} model {family}; choose from {', '.join(FAMILIES[task])}."
        )
    if unknown := set().union(*settings) - PARAMETERS[family]:
        raise ValueError(
            f"Unknown parameters of {family}: {', '.join(sorted(unknown))}"
        )
    return partial(FAMILIES[task][family], settings=settings)


@dataclass(frozen=True)
class Model:
    """A model family fitted with one or more settings on the same data, with everything needed to score raw rows.

    Classifiers predict the probability of label 1. `bounds` clip the raw values first, and
    `threshold`, if set, is the minimum probability for a referral. `aliases` maps features
    called `id` or `label` to the names used for them in training.
    """

    family: str
    settings: list[dict]
    preprocessor: Preprocessor
    fit: Fit
    bounds: ClipBounds = field(default_factory=lambda: ClipBounds({}))
    threshold: float | None = None
    aliases: dict[str, str] = field(default_factory=dict)

    def predict(
        self,
        df: DataFrame,
        output_cols: Sequence[str] = ("prediction",),
        keep: Sequence[str] = (),
        key: str = "id",
    ) -> DataFrame:
        """Return the unique `key` column as `id`, the columns in `keep`, and one prediction column per setting.

        Linear, support vector and boosted models also accept streaming DataFrames.
        """
        alias_exprs = {
            alias: sql.name(name)
            for name, alias in self.aliases.items()
            if alias not in df.columns
        }
        df = columns.assign(df, alias_exprs).withColumn("id", F.col(sql.name(key)))
        if self.bounds.bounds:
            df = self.bounds.apply(cleaning.nullify_non_finite(df))
        predictions_df = self.fit.predict(vectorize(df, self.preprocessor, keep=keep))
        output_exprs = [
            f"predictions[{i}] AS {sql.name(name)}"
            for i, name in enumerate(output_cols)
        ]
        return predictions_df.selectExpr("id", *keep, *output_exprs)

    def save(self, spark: SparkSession, model_dir: str) -> "Model":
        """Write the model as JSON, with Parquet for parts that grow with the data, and return the saved copy."""
        files.write_json(
            spark, f"{model_dir}/model.json", _encode(self, model_dir, "model")
        )
        return Model.load(spark, model_dir)

    @staticmethod
    def load(spark: SparkSession, model_dir: str) -> "Model":
        return _decode(
            files.read_json(spark, f"{model_dir}/model.json"), spark, model_dir
        )


def fit_model(
    df: DataFrame, task: Task, family: str, settings: Sequence[dict], seed: int
) -> Model:
    """Fit the preprocessor and model on rows with `id`, `label` and features. The input is scanned several times."""
    fitter = make_fitter(task, family, settings)
    folds = fit_folds(df)
    with training_design(df, folds, task, seed) as design:
        for setting in settings:
            if reason := objection(family, setting, folds[0].n_rows):
                raise ValueError(f"Can't fit {family}: {reason}.")
        return Model(family, list(settings), folds[0].preprocessor, fitter(design))


# Deserialization is restricted to these types, so a model file can't execute arbitrary code.
_SERIALIZABLE_TYPES = {
    cls.__name__: cls
    for cls in (
        Model,
        Preprocessor,
        ClipBounds,
        linear.LinearFit,
        svm.SupportVectorFit,
        svm.Machines,
        svm.RadialFeatures,
        boosting.BoostedFit,
        boosting.Ensemble,
        forest.ForestFit,
        forest.Wave,
        bagging.Bagging,
        crowns.Crowns,
        trees.Binning,
        knn.NeighbourFit,
    )
}


def _encode(value, model_dir: str, name: str):
    if isinstance(value, DataFrame):
        write_parquet(value, f"{model_dir}/{name}.parquet")
        return {"table": name}
    if isinstance(value, np.ndarray):
        return {
            "array": value.ravel().tolist(),
            "dtype": value.dtype.name,
            "shape": value.shape,
        }
    if is_dataclass(value):
        encoded_fields = {
            f.name: _encode(getattr(value, f.name), model_dir, f.name)
            for f in fields(value)
        }
        return {"type": type(value).__name__, "fields": encoded_fields}
    if isinstance(value, dict):
        return {
            "entries": {
                key: _encode(entry, model_dir, name) for key, entry in value.items()
            }
        }
    if isinstance(value, list | tuple):
        return [_encode(entry, model_dir, name) for entry in value]
    return value


def _decode(value, spark: SparkSession, model_dir: str):
    match value:
        case {"table": name}:
            return spark.read.parquet(f"{model_dir}/{name}.parquet")
        case {"array": entries, "dtype": dtype, "shape": shape}:
            return np.array(entries, dtype).reshape(shape)
        case {"type": type_name, "fields": encoded_fields}:
            return _SERIALIZABLE_TYPES[type_name](
                **{
                    name: _decode(encoded, spark, model_dir)
                    for name, encoded in encoded_fields.items()
                }
            )
        case {"entries": entries}:
            return {
                key: _decode(entry, spark, model_dir) for key, entry in entries.items()
            }
        case list():
            return [_decode(entry, spark, model_dir) for entry in value]
    return value
