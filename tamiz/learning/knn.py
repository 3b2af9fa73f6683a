"""Exact k-nearest-neighbour classification and regression."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tamiz.functions import sql
from tamiz.learning.design import Design
from tamiz.operators.neighbours import DECIMALS, nearest_neighbours

# Distances below this round to 0 at the precision used to rank neighbours.
_ZERO_DISTANCE_TOLERANCE = sql.literal(10.0**-DECIMALS / 2)


def neighbour_mean(k: int | str, weights: str = "uniform") -> str:
    """Build a SQL expression for the mean label of the first k `neighbours`, weighted uniformly or by 1 / distance.

    With distance weighting, if any neighbours are at distance 0, only those are used.
    """

    def weighted_mean_sql(weight: str) -> str:
        sum_template = f"aggregate(slice(neighbours, 1, {k}), 0D, (total, other) -> total + {weight}{{}})"
        return f"try_divide({sum_template.format(' * other.label')}, {sum_template.format('')})"

    if weights == "uniform":
        return weighted_mean_sql("1")
    if weights == "distance":
        return weighted_mean_sql(
            f"IF(neighbours[0].distance < {_ZERO_DISTANCE_TOLERANCE}, double(other.distance < {_ZERO_DISTANCE_TOLERANCE}), 1 / other.distance)"
        )
    raise ValueError(f"Unknown neighbour weights {weights}.")


@dataclass(frozen=True)
class NeighbourFit:
    """Fitted k-NN models, represented by the training DataFrame itself."""

    training: DataFrame
    settings: list[dict]

    def predict(self, df: DataFrame) -> DataFrame:
        neighbours_df = nearest_neighbours(
            df, self.training, max(setting["k"] for setting in self.settings)
        )
        means_sql = sql.array(neighbour_mean(**setting) for setting in self.settings)
        return neighbours_df.selectExpr("*", f"{means_sql} AS predictions").drop(
            "neighbours"
        )


def fit_neighbours(design: Design, settings: Sequence[dict]) -> NeighbourFit:
    """Fit a k-NN model for each setting of `k` and, optionally, `weights` (uniform or distance)."""
    return NeighbourFit(design.rows, list(settings))
