"""Detect toxic passages as maximal-scoring segments of token log-odds, and compute calibrated document scores.

A token's log-odds compares its frequency in toxic and clean documents, under a mixture of two Dirichlet priors:
a narrow one at the corpus base rate for the neutral majority of words, and a wide one for the few toxic ones.
A word is more likely to be toxic if others with the same stem are, which also catches rare and unseen forms.

All maximal segments are found in linear time (Ruzzo and Tompa, 1999). In clean text the maximum segment score
follows an extreme-value distribution (Karlin and Altschul, 1990). It is fitted on clean documents and gives the
E-value: the expected number of segments that score at least as high by chance in a text of the same length.
"""

import math
import string
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tamiz.functions import sql, vectors
from tamiz.llm.labelled import ROWS_PER_CLASS, minimize_logistic_loss, sample_labels
from tamiz.llm.texts import (
    TEXT_EXPR,
    Words,
    map_texts,
    lengths_to_offsets,
    slice_batches,
)
from tamiz.runtime import stage
from tamiz.sources import files

# Prefix lengths used as a word's candidate stems. Words longer than `WORD_LENGTH` are truncated.
STEM_LENGTHS = (3, 4, 5, 6, 7, 8)
WORD_LENGTH = 32

# Pseudo-counts of (clean, toxic) documents for a toxic word and a toxic stem, and their total for a neutral one.
TOXIC_WORD_PRIOR = (0.3, 3.0)
TOXIC_STEM_PRIOR = (1.0, 3.0)
NEUTRAL_STRENGTH = 200

# Prior probability of being toxic: for any word or stem, and for a word with a toxic stem.
TOXIC_PROBABILITY = 1e-4
INHERITANCE_PROBABILITY = 0.4

# Subtracted from every token's score, so that a long enough run of neutral text ends a passage.
GAP_PENALTY = 0.02

# Maximum E-value for a passage to be significant.
SIGNIFICANCE = 0.01

# Maximum number of prefixes in the model. The most frequent in the labelled sample are kept.
LEXICON_SIZE = 300_000

_FOLDS = 5
# Scores are quantized to integer multiples of this, so that sums don't depend on how texts are batched.
_SCORE_UNIT = 1e-3
_PUNCTUATION = string.punctuation + "¡¿«»‘’“”„…"
_PASSAGE = pa.struct(
    dict.fromkeys(["first_word", "n_words", "start", "length"], pa.int32())
    | dict.fromkeys(["log_odds", "e_value"], pa.float64())
)
_SCHEMA = """evidence double, passages array<
    struct<first_word: int, n_words: int, start: int, length: int, log_odds: double, e_value: double>>"""


@dataclass(frozen=True)
class Lexicon:
    """Clean and toxic document frequencies per prefix (`counts[prefix, label]`), and the overall toxic rate."""

    prefixes: pa.Array
    counts: np.ndarray
    base_rate: float

    def token_scores(self, words: Words) -> np.ndarray:
        """Return each word's log-odds minus the gap penalty, in multiples of `_SCORE_UNIT`."""
        prefixes, prefix_indices = _prefixes(words)
        lexicon_indices = pc.index_in(prefixes, self.prefixes).fill_null(-1).to_numpy()
        word_counts, *stem_counts = np.vstack([self.counts, [0, 0]]).take(
            lexicon_indices[prefix_indices], axis=0
        )
        neutral_prior = NEUTRAL_STRENGTH * np.array(
            [1 - self.base_rate, self.base_rate]
        )

        def toxic_posterior(
            counts: np.ndarray, prior: tuple[float, float], prior_prob
        ) -> np.ndarray:
            return vectors.sigmoid(
                _log_marginal(counts, prior)
                - _log_marginal(counts, neutral_prior)
                + _logit(prior_prob)
            )

        max_stem_toxicity = np.zeros(len(word_counts))
        for sibling_counts in (counts - word_counts for counts in stem_counts):
            candidates = np.flatnonzero(
                sibling_counts[:, 1] * (1 - self.base_rate)
                > 2 * sibling_counts[:, 0] * self.base_rate
            )
            stem_toxicity = toxic_posterior(
                sibling_counts[candidates], TOXIC_STEM_PRIOR, TOXIC_PROBABILITY
            )
            stem_toxicity *= _toxic_share(sibling_counts[candidates] + TOXIC_STEM_PRIOR)
            max_stem_toxicity[candidates] = np.maximum(
                max_stem_toxicity[candidates], stem_toxicity
            )
        posterior = toxic_posterior(
            word_counts,
            TOXIC_WORD_PRIOR,
            TOXIC_PROBABILITY + INHERITANCE_PROBABILITY * max_stem_toxicity,
        )
        toxic_rate = (
            posterior * _toxic_share(word_counts + TOXIC_WORD_PRIOR)
            + (1 - posterior) * self.base_rate
        )
        log_odds = _logit(toxic_rate) - _logit(self.base_rate)
        return np.rint((log_odds - GAP_PENALTY) / _SCORE_UNIT).astype(np.int64)[
            words.codes
        ]


@dataclass(frozen=True)
class ToxicityModel:
    """A toxicity classifier based on the E-values of high-scoring segments.

    The E-value of score s is exp(`log_rate` - `decay` * s) * n, the expected number of segments scoring at least s
    in n words of clean text. A document's evidence is the sum of -log(E-value) over its best segment and all other
    significant ones. `slope` and `intercept` calibrate evidence to a probability.
    """

    lexicon: Lexicon
    decay: float
    log_rate: float
    slope: float = 0.0
    intercept: float = 0.0

    @classmethod
    def fit(
        cls, docs: DataFrame, labels: DataFrame, rows_per_class: int = ROWS_PER_CLASS
    ) -> "ToxicityModel":
        """Train on at most `rows_per_class` documents per `label` (1 for toxic) in `labels`.

        Exact and near duplicates count once, so that their incidental words don't look toxic. Both calibrations
        use out-of-fold scores. If there are no toxic labels, no text scores above 0.5.
        """
        sample_df = _deduplicate_by_minhash(
            docs.selectExpr("doc_id", TEXT_EXPR).join(
                sample_labels(labels, rows_per_class), "doc_id"
            )
        )
        lexicon, counts_by_fold = _count_prefixes(sample_df)
        lexicon_broadcast = docs.sparkSession.sparkContext.broadcast(
            (lexicon, counts_by_fold)
        )

        def score_out_of_fold(score_fn, schema: str) -> list[np.ndarray]:
            def score_partition(batches):
                full_lexicon, fold_counts = lexicon_broadcast.value
                for batch in slice_batches(batches):
                    for fold, rows in vectors.positions_by_value(
                        batch["fold"].to_numpy()
                    ):
                        train_lexicon = replace(
                            full_lexicon,
                            counts=full_lexicon.counts - fold_counts[:, fold],
                        )
                        held_out = batch.take(rows)
                        yield pa.record_batch(
                            {
                                "label": held_out["label"],
                                **score_fn(train_lexicon, held_out["text"]),
                            }
                        )

            table = vectors.map_batches(
                sample_df, score_partition, f"label int, {schema}"
            ).toArrow()
            return [
                column.to_numpy()
                for column in table.sort_by(
                    [(name, "ascending") for name in table.column_names]
                )
            ]

        def score_best_segments(train_lexicon: Lexicon, texts: pa.Array) -> dict:
            words = _tokenize(texts)
            return {
                "best": max_segment_scores(
                    train_lexicon.token_scores(words), words.counts
                )
                * _SCORE_UNIT,
                "n_words": words.counts,
            }

        label, max_scores, n_words = score_out_of_fold(
            score_best_segments, "best double, n_words bigint"
        )
        gumbel_params = fit_gumbel_tail(max_scores[label == 0], n_words[label == 0])
        label, evidence = score_out_of_fold(
            lambda train_lexicon, texts: {
                "evidence": cls(train_lexicon, *gumbel_params).search(texts)[0]
            },
            "evidence double",
        )
        signed_features = np.column_stack(
            [np.arcsinh(evidence), np.ones(len(label))]
        ) * (2 * label[:, None] - 1)
        slope, intercept = minimize_logistic_loss(signed_features, 0.01)
        if not label.any():
            return cls(lexicon, *gumbel_params)
        # Correct the intercept for downsampling of the majority class.
        class_counts = labels.selectExpr(
            "count_if(int(label) = 0)", "count_if(int(label) = 1)"
        ).first()
        n_clean, n_toxic = np.maximum(class_counts, rows_per_class)
        return cls(
            lexicon,
            *gumbel_params,
            max(slope, 0.0),
            intercept + math.log(n_toxic / n_clean),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ToxicityModel":
        params = files.read_json(spark, path)
        prefixes = pa.array(params.pop("prefixes"), pa.string())
        counts = np.array(params.pop("counts"), np.int64)
        return cls(
            Lexicon(prefixes, counts.reshape(-1, 2), params.pop("base_rate")), **params
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a single JSON file, so it can be reused to score unlabelled corpora."""
        lexicon = {
            "prefixes": self.lexicon.prefixes.to_pylist(),
            "counts": self.lexicon.counts.tolist(),
        }
        calibration = {
            name: value for name, value in vars(self).items() if name != "lexicon"
        }
        files.write_json(
            spark, path, {**calibration, "base_rate": self.lexicon.base_rate, **lexicon}
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each row's `doc_id`, `score` from 0 to 1, `evidence`, and significant `passages` in text order.

        Each passage has `first_word` (zero-based, splitting on whitespace) and `n_words`, `start` (zero-based)
        and `length` in code points, `log_odds` and `e_value`. A null or empty text has no passages and scores the
        same as a single neutral word. Every row is scored, including those with null or duplicate ids, and identical
        texts get identical scores. An empty DataFrame produces no rows.
        """
        model_broadcast = docs.sparkSession.sparkContext.broadcast(self)
        evidence_df = map_texts(
            docs.selectExpr("doc_id", TEXT_EXPR),
            lambda texts: model_broadcast.value.search(texts),
            _SCHEMA,
        )
        margin_expr = f"{sql.literal(self.slope)} * asinh(evidence) + {sql.literal(self.intercept)}"
        return evidence_df.selectExpr(
            "doc_id",
            f"1 / (1 + exp(-({margin_expr}))) AS score",
            "evidence",
            "passages",
        )

    def search(self, texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
        """Return the evidence and the significant passages for each text."""
        words = _tokenize(texts)
        scores = self.lexicon.token_scores(words)
        offsets = lengths_to_offsets(words.counts)
        log_expected_counts = self.log_rate + np.log(_effective_length(words.counts))
        evidence = (
            self.decay * _SCORE_UNIT * max_segment_scores(scores, words.counts)
            - log_expected_counts
        )
        threshold = -np.log(SIGNIFICANCE)
        passages = [[] for _ in range(len(texts))]
        for row in np.flatnonzero(evidence >= threshold):
            evidence[row], spans = 0, _word_spans(texts[row].as_py())
            for start, end, segment_score in maximal_segments(
                scores[offsets[row] : offsets[row + 1]]
            ):
                if (
                    segment_evidence := self.decay * _SCORE_UNIT * segment_score
                    - log_expected_counts[row]
                ) >= threshold:
                    evidence[row] += segment_evidence
                    char_span = spans[start, 0], spans[end - 1, 1] - spans[start, 0]
                    passages[row].append(
                        (
                            start,
                            end - start,
                            *char_span,
                            segment_score * _SCORE_UNIT,
                            np.exp(-segment_evidence),
                        )
                    )
        return evidence, pa.array(passages, pa.list_(_PASSAGE))


def maximal_segments(scores: np.ndarray) -> list[tuple[int, int, int]]:
    """Return the start, end and total score of every maximal-scoring segment, in linear time."""
    prefix_sums = lengths_to_offsets(scores)
    positive_indices = np.flatnonzero(scores > 0)
    # Each entry stores its bounds, the prefix sums at both, and the index of the last earlier entry that starts lower.
    stack = []
    for start, low, high in zip(
        positive_indices.tolist(),
        prefix_sums[positive_indices].tolist(),
        prefix_sums[positive_indices + 1].tolist(),
    ):
        end, lower_index = start + 1, len(stack) - 1
        while lower_index >= 0:
            prev_start, _, prev_low, prev_high, prev_lower_index = stack[lower_index]
            if prev_low < low:
                if prev_high >= high:
                    break
                start, low = prev_start, prev_low
                del stack[lower_index:]
            lower_index = prev_lower_index
        stack.append((start, end, low, high, lower_index))
    return [(start, end, high - low) for start, end, low, high, _ in stack]


def max_segment_scores(scores: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Split `scores` into documents by `lengths` and return each one's best segment score, or 0 if none is positive."""
    doc_indices = np.repeat(np.arange(len(lengths)), lengths)
    # Shift each document's sums below all earlier ones, so a single running minimum works for every document.
    prefix_sums = np.cumsum(scores) - doc_indices * (np.abs(scores).sum() + 1)
    max_scores = np.zeros(len(lengths), np.int64)
    np.maximum.at(
        max_scores,
        doc_indices,
        prefix_sums - np.minimum.accumulate(prefix_sums - scores),
    )
    return max_scores


def fit_gumbel_tail(max_scores: np.ndarray, n_words: np.ndarray) -> tuple[float, float]:
    """Estimate the Gumbel decay and log rate by maximum likelihood on the top 10% of `max_scores`."""
    threshold = np.quantile(max_scores, 0.9, method="lower") if len(max_scores) else 0
    if not (in_tail := max_scores > threshold).any():
        return 1.0, 0.0
    decays = np.geomspace(0.05, 50, 400)
    excess = np.maximum(max_scores - threshold, 0)
    log_rates = np.log(in_tail.sum()) - np.log(
        [_effective_length(n_words) @ np.exp(-decay * excess) for decay in decays]
    )
    best_index = np.argmax(np.log(decays) + log_rates - decays * excess[in_tail].mean())
    return float(decays[best_index]), float(
        log_rates[best_index] + decays[best_index] * threshold
    )


def _effective_length(n_words: np.ndarray) -> np.ndarray:
    """Clamp lengths to a minimum, as the asymptotic distribution overstates significance for very short texts."""
    return np.maximum(n_words, 100)


def _deduplicate_by_minhash(labelled_df: DataFrame) -> DataFrame:
    """Keep one document per label and word 5-gram MinHash, which near duplicates likely share, and stage the result."""

    def compute_minhash(texts: pa.Array) -> list:
        hashes, counts = Words.of(texts).ngrams(5)
        return [
            np.minimum.reduceat(hashes, lengths_to_offsets(counts)[:-1]).view(np.int64),
            texts,
        ]

    grouped = map_texts(
        labelled_df, compute_minhash, "family bigint, text string"
    ).groupBy("label", "family")
    deduplicated_df = grouped.agg(*sql.columns(text="min(struct(doc_id, text)).text"))
    return stage(
        deduplicated_df.selectExpr(
            f"pmod(family, {_FOLDS}) AS fold", "label", "text"
        ).sortWithinPartitions("fold")
    )


def _count_prefixes(sample_df: DataFrame) -> tuple[Lexicon, np.ndarray]:
    """Return the sample's lexicon and its document counts by prefix, fold and label."""
    count_cols = [f"n{index}" for index in range(2 * _FOLDS)]

    def count_documents(batches):
        for batch in slice_batches(batches):
            words = _tokenize(batch["text"])
            col_indices = 2 * batch["fold"].to_numpy() + batch["label"].to_numpy()
            (rows, codes, _), (prefixes, prefix_indices) = words.tally(), _prefixes(
                words
            )
            prefix_doc_keys, _ = np.unique(
                prefix_indices[:, codes] * len(batch) + rows, return_counts=True
            )
            prefix_ids, rows = np.divmod(prefix_doc_keys, len(batch))
            counts = np.bincount(
                prefix_ids * len(count_cols) + col_indices[rows],
                minlength=len(prefixes) * len(count_cols),
            )
            yield pa.record_batch(
                [prefixes, *counts.reshape(-1, len(count_cols)).T],
                ["prefix", *count_cols],
            )

    counts_df = vectors.map_batches(
        sample_df,
        count_documents,
        ", ".join(["prefix string", *(f"{name} bigint" for name in count_cols)]),
    )
    sum_exprs = {name: f"int(sum({name}))" for name in count_cols}
    counts_df = counts_df.groupBy("prefix").agg(
        *sql.columns(**sum_exprs, n=" + ".join(sum_exprs.values()))
    )
    table = (
        counts_df.where("n > 1")
        .orderBy(F.desc("n"), "prefix")
        .limit(LEXICON_SIZE)
        .toArrow()
    )
    counts_by_fold = np.column_stack(
        [table[name].to_numpy() for name in count_cols]
    ).reshape(len(table), _FOLDS, 2)
    n_clean, n_toxic = counts_by_fold.sum(axis=(0, 1)) + 1
    return (
        Lexicon(
            table["prefix"].combine_chunks(),
            counts_by_fold.sum(axis=1),
            n_toxic / (n_clean + n_toxic),
        ),
        counts_by_fold,
    )


def _tokenize(texts: pa.Array) -> Words:
    return Words.of(texts).folded(_PUNCTUATION)


def _word_spans(text: str) -> np.ndarray:
    """Return one row per word with its start and end offsets in code points."""
    code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
    in_word = (code_points != 32) & ((code_points < 9) | (code_points > 13))
    return np.flatnonzero(np.diff(in_word, prepend=False, append=False)).reshape(-1, 2)


def _prefixes(words: Words) -> tuple[pa.Array, np.ndarray]:
    """Return the distinct words and stems, and indices into them: one row for whole words and one per stem length."""
    # A trailing space distinguishes a whole word from a stem with the same letters.
    terminated_words = pc.binary_join_element_wise(words.vocabulary, " ", "")
    prefixes_by_length = [
        pc.utf8_slice_codeunits(terminated_words, 0, length)
        for length in (WORD_LENGTH, *STEM_LENGTHS)
    ]
    encoded = pa.concat_arrays(prefixes_by_length).dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy().astype(np.int64).reshape(
        len(prefixes_by_length), len(terminated_words)
    )


def _log_marginal(counts: np.ndarray, prior) -> np.ndarray:
    """Return the log marginal likelihood of each row's sequence of clean and toxic labels under a Dirichlet prior."""

    def log_rising_factorial(start: float, n: np.ndarray) -> np.ndarray:
        unique_counts = np.unique(n)
        log_values = np.array(
            [
                math.lgamma(start + k) - math.lgamma(start)
                for k in unique_counts.tolist()
            ]
        )
        return log_values[unique_counts.searchsorted(n)]

    n_clean, n_toxic = counts.T
    return (
        log_rising_factorial(prior[0], n_clean)
        + log_rising_factorial(prior[1], n_toxic)
        - log_rising_factorial(sum(prior), n_clean + n_toxic)
    )


def _toxic_share(counts: np.ndarray) -> np.ndarray:
    return counts[:, 1] / (counts[:, 0] + counts[:, 1])


def _logit(p):
    return np.log(p / (1 - p))
