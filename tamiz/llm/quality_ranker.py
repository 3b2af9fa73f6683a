"""Document quality scoring with a Bradley-Terry model trained on pairwise preferences.

A document's strength is a sum of piecewise linear functions of document-level text features. The probability that
one document is preferred to another is the logistic function of their difference in strength, so training is
logistic regression on feature differences. Strengths are only defined up to an additive constant, so the acceptance
threshold is a quantile of the strengths of all documents.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tamiz.functions import sql, vectors
from tamiz.llm import texts
from tamiz.llm.joins import anti_join
from tamiz.llm.labelled import (
    ROWS_PER_CLASS,
    clean_labels,
    minimize_logistic_loss,
    sample_labels,
)
from tamiz.llm.texts import ROW_KEY_EXPR, TEXT_EXPR, Words, map_texts
from tamiz.runtime import materialize, materialize_lookup, stage
from tamiz.sources.files import JsonSerializable

# Score assigned to a document whose strength equals the threshold.
PASS_SCORE = 0.7

# Maximum number of preference pairs used for training.
MAX_PAIRS = 40_000

_KNOT_QUANTILES = (0.001, 0.02, 0.1, 0.3, 0.7, 0.9, 0.98, 0.999)

# Quantization step for strengths. Features lie between 0 and 1, so quantized strengths have low cardinality.
_STRENGTH_STEP = 1e-3


@dataclass(frozen=True)
class Ranker(JsonSerializable):
    """Piecewise linear model storing, per `extract_features` column, the `knots` and the strength added at each."""

    knots: list[list[float]]
    strengths: list[list[float]]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        pairs: DataFrame,
        max_pairs: int = MAX_PAIRS,
        penalty: float = 1.0,
    ) -> "Ranker":
        """Fit on a hash-based sample of at most `max_pairs` (winner, loser) document id pairs.

        Pairs with a null or unknown id are ignored. If there are no pairs, all documents get the same strength.
        """
        pairs = pairs.select("winner", "loser").dropna()
        pairs = materialize(
            pairs.orderBy(F.xxhash64("winner", "loser")).limit(max_pairs)
        )
        doc_ids = materialize_lookup(
            pairs.selectExpr("explode(array(winner, loser)) AS doc_id").distinct()
        )
        train_docs = docs.selectExpr(
            "doc_id", "xxhash64(text) AS content", TEXT_EXPR
        ).join(doc_ids, "doc_id", "semi")
        features_df = map_texts(
            train_docs, lambda column: [extract_features(column)], "x array<double>"
        )
        feature_table = (
            features_df.groupBy("doc_id")
            .agg(*sql.columns(x="min_by(x, content)"))
            .toArrow()
        )
        pair_table = pairs.toArrow()
        indices = pa.table(
            {
                side: pc.index_in(pair_table[side], feature_table["doc_id"])
                for side in pair_table.column_names
            }
        ).drop_null()
        if not len(indices):
            return cls([], [])

        x = vectors.to_matrix(feature_table["x"])
        knots = [np.unique(np.quantile(column, _KNOT_QUANTILES)) for column in x.T]
        basis = np.hstack(
            [
                np.clip((v[:, None] - k[:-1]) / np.diff(k), 0, 1)
                for v, k in zip(x.T, knots)
            ]
        )
        weights = minimize_logistic_loss(
            basis[indices["winner"].to_numpy()] - basis[indices["loser"].to_numpy()],
            penalty,
        )
        weights_by_feature = np.split(
            weights, np.cumsum([len(k) - 1 for k in knots[:-1]])
        )
        return cls(
            [k.tolist() for k in knots],
            [[0.0, *np.cumsum(w).tolist()] for w in weights_by_feature],
        )

    def strength(self, column: pa.Array) -> np.ndarray:
        terms = zip(extract_features(column).T, self.knots, self.strengths)
        return sum((np.interp(*term) for term in terms), np.zeros(len(column)))

    def score(self, docs: DataFrame, quantile: float) -> DataFrame:
        """Score `docs` as in `score_quality`, rejecting documents below the given strength `quantile`."""
        return _score_documents(_compute_strengths(docs, self), quantile)


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    quantile: float | None = None,
    rows_per_class: int = ROWS_PER_CLASS,
) -> DataFrame:
    """Return each row's `doc_id`, `score` (0 to 1), `accepted` (score >= `PASS_SCORE`), `strength` and `row` key.

    The ranker is trained on pairs drawn from at most `rows_per_class` documents per `label` (1 for good) in
    `labels`. Documents below the `quantile` of all documents' strengths are rejected; ties are accepted.
    The default quantile minimizes misclassified labelled documents; unless both classes are present,
    everything is accepted. Null and empty texts have all-zero features and are scored normally.
    Rows with null or duplicate ids are also scored. Empty input returns no rows.
    """
    strengths_df = _compute_strengths(
        docs, Ranker.fit(docs, preference_pairs(labels, rows_per_class))
    )
    return _score_documents(
        strengths_df,
        _best_quantile(strengths_df, labels) if quantile is None else quantile,
    )


def drop_low_quality(
    docs: DataFrame, labels: DataFrame, quantile: float | None = None
) -> DataFrame:
    """Filter `docs` to the rows accepted by `score_quality`, preserving all columns."""
    return anti_join(
        docs,
        ROW_KEY_EXPR,
        score_quality(docs, labels, quantile).where("NOT accepted").select("row"),
    )


def preference_pairs(
    labels: DataFrame, rows_per_class: int = ROWS_PER_CLASS, pairs_per_doc: int = 2
) -> DataFrame:
    """Build (winner, loser) rows pairing each sampled document with at least `pairs_per_doc` of the other class."""
    sample = sample_labels(labels, rows_per_class)
    n_good, n_bad = sample.selectExpr(
        "count_if(label = 1)", "count_if(label = 0)"
    ).first()
    indexed = sample.selectExpr(
        "*",
        "row_number() OVER (PARTITION BY label ORDER BY xxhash64(doc_id)) - 1 AS seat",
    )
    n_majority = max(n_good, n_bad, 1)
    pair_indices = labels.sparkSession.range(
        0, n_majority * min(pairs_per_doc, n_good, n_bad), numPartitions=1
    ).selectExpr(
        f"id % {n_majority} % {max(n_good, 1)} AS good_seat",
        f"(id % {n_majority} + id div {n_majority}) % {max(n_bad, 1)} AS bad_seat",
    )
    winners = indexed.where("label = 1").selectExpr(
        "seat AS good_seat", "doc_id AS winner"
    )
    losers = indexed.where("label = 0").selectExpr(
        "seat AS bad_seat", "doc_id AS loser"
    )
    return (
        pair_indices.join(winners, "good_seat")
        .join(losers, "bad_seat")
        .select("winner", "loser")
    )


def extract_features(column: pa.Array) -> np.ndarray:
    """Return one feature row per text: length, character class and word length distributions, and repetition."""
    words = Words.of(column)
    char_counts = texts.character_histograms(column)
    n_words = np.maximum(words.counts, 1)
    n_chars = np.maximum(char_counts.sum(axis=1), 1)
    n_lines, n_repeated_lines = texts.count_repeated_lines(column)
    lengths = pc.utf8_length(words.vocabulary).to_numpy()
    text_indices, _, term_counts = words.tally()
    max_term_counts = np.zeros(len(column), np.int64)
    np.maximum.at(max_term_counts, text_indices, term_counts)
    word_features = [
        words.total(lengths),
        words.total(lengths == 1),
        words.total((lengths > 1) & (lengths <= 3)),
        words.total(lengths > 15),
        words.total(
            pc.match_substring_regex(words.vocabulary, r"\pL").to_numpy(
                zero_copy_only=False
            )
        ),
        words.counts - np.bincount(text_indices, minlength=len(column)),
        np.maximum(max_term_counts - 1, 0),
        words.in_repeated_ngrams(4),
    ]
    return np.column_stack(
        [
            np.log1p(words.counts),
            np.log1p(words.counts / np.maximum(n_lines, 1)),
            n_repeated_lines / np.maximum(n_lines, 1),
            np.column_stack(word_features) / n_words[:, None],
            char_counts / n_chars[:, None],
        ]
    )


def _compute_strengths(docs: DataFrame, ranker: Ranker) -> DataFrame:
    """Compute each row's quantized strength as the `steps` column."""

    def quantize_strengths(column: pa.Array) -> list[np.ndarray]:
        return [np.rint(ranker.strength(column) / _STRENGTH_STEP).astype(np.int64)]

    return stage(
        map_texts(
            docs.selectExpr("doc_id", ROW_KEY_EXPR, TEXT_EXPR),
            quantize_strengths,
            "steps bigint",
        )
    )


def _best_quantile(strengths_df: DataFrame, labels: DataFrame) -> float:
    """Return the quantile that misclassifies the fewest labelled documents, breaking ties by widest strength gap."""
    labelled = strengths_df.join(clean_labels(labels), "doc_id").selectExpr(
        "steps", "0 AS n", "2 * label - 1 AS merit"
    )
    combined = strengths_df.selectExpr("steps", "1 AS n", "0 AS merit").unionByName(
        labelled
    )
    histogram = (
        combined.groupBy("steps")
        .agg(*sql.columns(n="sum(n)", merit="sum(merit)"))
        .toArrow()
        .sort_by("steps")
    )
    steps, counts, net_positives = (column.to_numpy() for column in histogram)
    if not len(steps):
        return 0.0
    best_index = np.lexsort(
        [
            -np.diff(steps, prepend=steps[0]),
            texts.lengths_to_offsets(net_positives)[:-1],
        ]
    )[0]
    return counts[:best_index].sum() / counts.sum()


def _threshold(strengths_df: DataFrame, quantile: float) -> float:
    """Return the midpoint between the strength at `quantile` and the next lower one, in quantization steps."""
    if not 0 <= quantile < 1:
        raise ValueError("The quantile must be at least 0 and below 1.")
    steps, counts = (
        column.to_numpy()
        for column in strengths_df.groupBy("steps").count().toArrow().sort_by("steps")
    )
    if not len(steps):
        return 0.0
    index = (
        np.searchsorted(
            texts.lengths_to_offsets(counts)[:-1] / counts.sum(), quantile, "right"
        )
        - 1
    )
    return (steps[index] + (steps[index - 1] if index else steps[0] - 1)) / 2


def _score_documents(strengths_df: DataFrame, quantile: float) -> DataFrame:
    threshold = _threshold(strengths_df, quantile)
    logit_expr = f"(steps - {sql.literal(threshold)}) * {_STRENGTH_STEP}D + {sql.literal(math.log(PASS_SCORE / (1 - PASS_SCORE)))}"
    scored = strengths_df.selectExpr("*", f"1 / (1 + exp(-({logit_expr}))) AS score")
    accepted_expr = f"score >= {PASS_SCORE}D AS accepted"
    return scored.selectExpr(
        "doc_id",
        "score",
        accepted_expr,
        f"steps * {_STRENGTH_STEP}D AS strength",
        "row",
    )
