"""Mix sources to target weights by Poisson resampling, using only native Spark expressions."""

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame

from tamiz import runtime
from tamiz.functions import sql
from tamiz.llm.joins import restore_columns, salted_join, stash_columns

# A document's copies are generated in chunks of this size, so array sizes stay bounded at any rate.
_LOT = 4096


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    temperature: float = 2.0,
    epochs: float = 1.0,
    size: str = "length(text)",
    seed: int = 42,
) -> DataFrame:
    """Resample documents so each `source` matches its target weight in expectation, in a seeded random order.

    See `repetition_rates` for the arguments up to `size`. Each document's copy count is drawn from a Poisson
    distribution at its source's rate, by inverse transform sampling on a hash of its id and text, so reruns and
    task retries are deterministic.

    The result has all input columns, followed by `copy` (zero-based) and the `shuffle_key` it is sorted by. These
    replace any columns with the same names. Null and empty texts are sampled like any other. Duplicate rows are
    counted separately and get the same number of copies. Empty input produces empty output.
    """
    rates = repetition_rates(docs, weights, temperature, epochs, size)
    rates = rates.selectExpr("struct(source) AS origin", "n_docs", "rate")
    rows = stash_columns(
        docs, "struct(source) AS origin", f"xxhash64({seed}L, doc_id, text) AS draw"
    )
    if rates.count() <= runtime.BROADCAST_ROWS:
        with_rates = rows.join(rates.hint("broadcast"), "origin")
    else:
        with_rates = salted_join(rows, rates, "origin", "n_docs", "draw")

    uniform_expr = f"(shiftrightunsigned(draw, 12) + 0.5D) / {2**52}"
    copies = (
        with_rates.selectExpr("*", f"{poisson_quantile('rate', uniform_expr)} AS n")
        .selectExpr("*", f"explode(IF(n > 0, sequence(0, n - 1, {_LOT}), NULL)) AS lot")
        .selectExpr("*", f"explode(sequence(lot, least(lot + {_LOT}, n) - 1)) AS copy")
    )
    mixture = restore_columns(
        copies, docs, copy="copy", shuffle_key="xxhash64(draw, copy)"
    )
    return mixture.orderBy("shuffle_key", "doc_id", "copy")


def repetition_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    temperature: float = 2.0,
    epochs: float = 1.0,
    size: str = "length(text)",
) -> DataFrame:
    """Return each `source` with its `n_docs`, total `size`, target `share` and the mean repetition `rate` required.

    The mixture is `epochs` times the size of the corpus, as measured by the SQL expression `size`; null sizes count
    as 0. If `weights` is not given, a source's weight is its size raised to the power 1 / `temperature`. Null is
    treated as a source of its own. Sources that are missing from `weights` or have size 0 get a share of 0, and
    the remaining shares sum to 1.
    """
    if temperature <= 0 or not all(
        0 <= value < math.inf for value in [epochs, *(weights or {}).values()]
    ):
        raise ValueError(
            "The temperature must be positive; epochs and weights must be finite and not negative."
        )
    source_sizes = docs.groupBy("source").agg(
        *sql.columns(n_docs="count(*)", size=f"sum(greatest({size}, 0))")
    )
    source_sizes = runtime.materialize(source_sizes)
    total_size, max_size = source_sizes.selectExpr(
        "double(sum(size))", "double(max(size))"
    ).first()
    if weights is None:
        weight_expr = f"pow(size / {sql.literal(max_size or 1.0)}, {sql.literal(1 / temperature)})"
    else:
        scaled_weights = {
            source: value / (max(weights.values()) or 1)
            for source, value in weights.items()
        }
        weight_expr = f"IF(source IS NULL, {sql.literal(scaled_weights.pop(None, 0.0))}, {sql.lookup('source', scaled_weights)})"
    # Weights are scaled to a maximum of 1. Cast them to decimal so the sum doesn't depend on aggregation order.
    with_weights = source_sizes.selectExpr(
        "*", f"cast(IF(size > 0, {weight_expr}, 0) AS decimal(26, 25)) AS weight"
    )
    (total_weight,) = with_weights.selectExpr("double(sum(weight))").first()
    share_expr = (
        f"nvl(try_divide(double(weight), {sql.literal(total_weight or 0.0)}), 0)"
    )
    rate_expr = f"nvl(try_divide({share_expr} * {sql.literal(epochs * (total_size or 0.0))}, size), 0)"
    return with_weights.select(
        "source", "n_docs", "size", *sql.columns(share=share_expr, rate=rate_expr)
    )


def poisson_quantile(rate: str, probability: str) -> str:
    """Build a SQL expression for the smallest count at which the Poisson(`rate`) CDF reaches `probability`.

    Sums the PMF within nine standard deviations of the mean; the remaining tail mass is below double precision.
    When exp(-rate) is close to underflow, the first term is computed with Stirling's series.
    """
    min_count = f"IF({rate} < 500, 0L, bigint({rate} - 9 * sqrt({rate})))"
    max_count = f"bigint({rate} + 9 * sqrt({rate}) + 20)"
    stirling_log_pmf = f"k - {rate} + k * ln({rate} / k) - ln(2 * pi() * k) / 2 - 1 / (12 * k) + 1 / (360 * pow(k, 3))"
    pmf = f"CASE WHEN k = 0 THEN exp(-{rate}) WHEN k = {min_count} THEN exp({stirling_log_pmf}) ELSE s.mass * {rate} / k END"
    initial_state = f"named_struct('mass', 0D, 'below', 0D, 'count', {min_count})"
    next_state = f"IF(s.below >= {probability}, s, named_struct('mass', {pmf}, 'below', s.below + {pmf}, 'count', k))"
    return f"aggregate(sequence({min_count}, {max_count}), {initial_state}, (s, k) -> {next_state}, s -> s.count)"
