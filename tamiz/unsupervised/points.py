"""Feature vectors assembled from rows with no missing measurements."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tamiz.functions import sql
from tamiz.operators import columns
from tamiz.operators.fitted import Scaling
from tamiz.operators.quantiles import summarize_columns
from tamiz.operators.splitting import exact_sample
from tamiz.runtime import task_count

# Bounds on the rows per task when repartitioning a table across the available cores.
_MIN_POINTS_PER_TASK = 4000
_MAX_POINTS_PER_TASK = 1_000_000


@dataclass(frozen=True)
class Points:
    """`rows` holds a unique `id`, the feature vector `x` of the columns in `names`, and any passthrough columns."""

    rows: DataFrame
    names: list[str]
    n_rows: int

    @classmethod
    def of(
        cls,
        df: DataFrame,
        id_col: str,
        standardize: bool,
        passthrough_cols: Sequence[str] = (),
    ) -> "Points":
        """Assemble vectors, dropping rows with a null measurement. Non-finite values must already be null."""
        feature_cols = columns.measurement_columns(df.drop(id_col, *passthrough_cols))
        if not feature_cols:
            raise ValueError("The table has no numeric measurements.")
        quoted_cols = [sql.name(name) for name in feature_cols]
        complete_df = df.dropna(subset=quoted_cols)
        summaries = summarize_columns(complete_df, feature_cols)
        if standardize:
            complete_df = Scaling.of(summaries).apply(complete_df)
        vector_expr = f"CAST({sql.array(quoted_cols)} AS ARRAY<DOUBLE>) AS x"
        return cls(
            complete_df.selectExpr(
                f"{sql.name(id_col)} AS id", vector_expr, *passthrough_cols
            ),
            feature_cols,
            summaries[feature_cols[0]].n,
        )

    @property
    def width(self) -> int:
        return len(self.names)

    def required(self) -> "Points":
        if not self.n_rows:
            raise ValueError(f"No row has all of {', '.join(self.names)}.")
        return self

    def spread(self) -> DataFrame:
        """Repartition for expensive per-row work, but only if the table is too small to give each core a file split."""
        spark = self.rows.sparkSession
        n_tasks = task_count(
            spark, self.n_rows, _MIN_POINTS_PER_TASK, _MAX_POINTS_PER_TASK
        )
        if n_tasks > spark.sparkContext.defaultParallelism:
            return self.rows
        return self.rows.repartition(n_tasks, "id").sortWithinPartitions("id")

    def sample(self, size: int, seed: int) -> DataFrame:
        return exact_sample(self.rows, "id", size, self.n_rows, seed)
