"""Rule-based quality filtering against per-language character and common word distributions.

Each language's reference is built from all its documents that pass the base rules: the median share of each
character class, which is robust to outliers, and the relative frequencies of its most common words. A text is
compared with the nearest language by Jensen-Shannon distance. Short texts have more sampling noise, so their
thresholds are looser, and a histogram check is skipped below a minimum length.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tamiz.functions import sql, vectors
from tamiz.llm import texts
from tamiz.llm.texts import CHARACTER_CLASSES, TEXT_EXPR, Words, map_texts
from tamiz.runtime import stage
from tamiz.sources.files import JsonSerializable

# Base rules: minimum word count, and maximum percentage of words in repeated trigrams.
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

SYMBOLS = "#*$%&|<>"

_WORD_PUNCTUATION = ".,;:!?¡¿'\"()«»‘’“”„…"
_SHARE_STEPS = 1000
_SCHEMA = """n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint,
    base_failed boolean, kept boolean, nearest_lang string, char_distance double, word_distance double"""


@dataclass(frozen=True)
class QualityThresholds:
    """Maximum distances for long texts, the sampling noise multiplier, and the minimum length for each check."""

    char_distance: float = 0.2
    word_distance: float = 0.22
    chance_factor: float = 1.8
    min_chars: int = 150
    min_words: int = 60


@dataclass(frozen=True)
class References(JsonSerializable):
    """Per-language character class distributions, common words, and those words' relative frequencies."""

    languages: list[str]
    char_shares: list[list[float]]
    common_words: list[list[str]]
    word_shares: list[list[float]]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        n_common: int = 24,
        min_docs: int = 5,
        max_languages: int = 512,
    ) -> "References":
        """Fit reference distributions per `lang` from all documents that pass the base rules.

        A null language is treated as "und". A language needs `min_docs` passing documents, and only the
        `max_languages` largest get a reference. Texts in other languages are compared with the nearest reference.
        """
        text_df = docs.selectExpr("nvl(string(lang), 'und') AS lang", TEXT_EXPR)
        counts = vectors.map_batches(
            text_df, _count_slices, "lang string, word string, cell bigint, n bigint"
        )
        counts = stage(
            counts.groupBy("lang", "word", "cell").agg(*sql.columns(n="sum(n)"))
        )
        n_docs_expr = f"sum(IF(word IS NULL, n, 0)) / {len(CHARACTER_CLASSES)}"
        sizes = counts.groupBy("lang").agg(
            *sql.columns(n_docs=n_docs_expr, n_words="sum(IF(word IS NULL, 0, n))")
        )
        top_languages = (
            sizes.where(f"n_docs >= {min_docs}")
            .orderBy(F.desc("n_docs"), "lang")
            .take(max_languages)
        )
        counts = counts.where(F.col("lang").isin([row.lang for row in top_languages]))
        rank_expr = (
            "row_number() OVER (PARTITION BY lang ORDER BY n DESC, word) AS rank"
        )
        ranked_words = counts.where(
            "length(word) BETWEEN 1 AND 40 AND word RLIKE r'^[\\p{L}\\p{M}]+$'"
        ).selectExpr("*", rank_expr)
        top_words = ranked_words.where(f"rank <= {n_common}").toArrow().sort_by("rank")
        char_bins = counts.where("word IS NULL").toArrow()

        references = cls([], [], [], [])
        for lang, _, n_words in top_languages:
            lang_words, lang_bins = (
                table.filter(pc.field("lang") == lang)
                for table in (top_words, char_bins)
            )
            references.languages.append(lang)
            references.char_shares.append(
                _median_shares(lang_bins["cell"].to_numpy(), lang_bins["n"].to_numpy())
            )
            references.common_words.append(lang_words["word"].to_pylist())
            references.word_shares.append(
                (lang_words["n"].to_numpy() / n_words).tolist()
            )
        return references


def apply_rules(
    docs: DataFrame,
    references: References | None = None,
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return each row's `doc_id`, base metrics, `base_failed` and `kept` flags, and reference distances.

    Words are split on ASCII whitespace. The base metrics are `n_words`, `word_chars`, `n_symbols`,
    `n_dup_lines` (non-blank lines that duplicate an earlier one) and `n_repeat_words` (words in repeated
    trigrams). A text is kept if it passes the base rules and is within both distance thresholds for its
    `nearest_lang`. References are fitted on `docs` by default; if there are none, only the base rules apply
    and the distances are null. A null or empty text has no words and fails the base rules. Rows with null or
    duplicate ids are also evaluated. Ties go to the language with more documents. Empty input returns no rows.
    """
    broadcast_refs = docs.sparkSession.sparkContext.broadcast(
        references or References.fit(docs)
    )

    def evaluate_rules(column: pa.Array) -> list:
        words = Words.of(column)
        n_repeated = words.in_repeated_ngrams(3)
        base_failed = _fails_base_rules(words.counts, n_repeated)
        ratio, *nearest = _nearest_language(
            texts.character_histograms(column), words, broadcast_refs.value, thresholds
        )
        word_chars = words.total(pc.utf8_length(words.vocabulary).to_numpy())
        base_metrics = [
            words.counts,
            word_chars,
            _count_symbols(column),
            texts.count_repeated_lines(column)[1],
            n_repeated,
        ]
        return [*base_metrics, base_failed, ~base_failed & (ratio <= 1), *nearest]

    return map_texts(docs.selectExpr("doc_id", TEXT_EXPR), evaluate_rules, _SCHEMA)


def jensen_shannon(counts: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Return the Jensen-Shannon distance (0 to 1) between each row of `counts` and the `reference` distribution."""
    shares = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)

    def entropy(p: np.ndarray) -> np.ndarray:
        return -(p * np.log2(np.where(p > 0, p, 1))).sum(axis=-1)

    return np.sqrt(
        np.clip(
            entropy((shares + reference) / 2)
            - (entropy(shares) + entropy(reference)) / 2,
            0,
            1,
        )
    )


def _nearest_language(
    char_counts: np.ndarray,
    words: Words,
    references: References,
    thresholds: QualityThresholds,
) -> tuple:
    """Return (max distance-to-threshold ratio, language, char distance, word distance) for each text's best match."""
    n_texts = len(char_counts)
    if not references.languages:
        return (
            np.zeros(n_texts),
            pa.nulls(n_texts),
            pa.nulls(n_texts),
            pa.nulls(n_texts),
        )

    def compare_to_reference(
        counts: np.ndarray, shares: list[float], tolerance: float, min_count: int
    ) -> tuple:
        n = counts.sum(axis=1)
        distance = jensen_shannon(counts, np.array(shares))
        # Expected squared distance for a sample of size n drawn from the reference itself.
        noise = (len(shares) - 1) / (8 * np.log(2) * np.maximum(n, 1))
        return distance, (n >= min_count) * distance / np.sqrt(
            tolerance**2 + thresholds.chance_factor * noise
        )

    words = words.folded(_WORD_PUNCTUATION)
    common_vocab = pa.array(
        sorted({word for common in references.common_words for word in common}),
        pa.string(),
    )
    vocab_indices = (
        pc.index_in(words.vocabulary, common_vocab)
        .fill_null(-1)
        .to_numpy()[words.codes]
    )
    text_indices = words.owners[vocab_indices >= 0]
    vocab_indices = vocab_indices[vocab_indices >= 0]
    results = []
    for char_shares, common, shares in zip(
        references.char_shares, references.common_words, references.word_shares
    ):
        n_bins = len(common) + 1
        bins = (
            pc.index_in(common_vocab, pa.array(common, pa.string()))
            .fill_null(n_bins - 1)
            .to_numpy()
        )
        counts = np.bincount(
            text_indices * n_bins + bins[vocab_indices], minlength=n_texts * n_bins
        ).reshape(n_texts, n_bins)
        counts[:, -1] = words.counts - counts[:, :-1].sum(axis=1)
        char_distance, char_ratio = compare_to_reference(
            char_counts, char_shares, thresholds.char_distance, thresholds.min_chars
        )
        word_distance, word_ratio = compare_to_reference(
            counts,
            [*shares, 1 - sum(shares)],
            thresholds.word_distance,
            thresholds.min_words,
        )
        results.append(
            [np.maximum(char_ratio, word_ratio), char_distance, word_distance]
        )

    ratio, char_distance, word_distance = np.transpose(results, (1, 0, 2))
    nearest = np.where(
        (ratio <= 1).any(axis=0), word_distance + (ratio > 1), ratio
    ).argmin(axis=0)
    index = nearest, np.arange(n_texts)
    return (
        ratio[index],
        pa.array(references.languages).take(nearest),
        char_distance[index],
        word_distance[index],
    )


def _count_slices(batches):
    """Yield word counts and document counts by (character class, share) bin, for each slice and language."""
    names = ["lang", "word", "cell", "n"]
    for batch in texts.slice_batches(batches):
        words = Words.of(batch["text"])
        passed = ~_fails_base_rules(words.counts, words.in_repeated_ngrams(3))
        languages = batch["lang"].dictionary_encode()
        lang_indices = languages.indices.to_numpy().astype(np.int64)

        def count_by_language(
            rows: np.ndarray, items: np.ndarray
        ) -> tuple[pa.Array, np.ndarray, np.ndarray]:
            keys, n = np.unique(
                (items * len(languages.dictionary) + lang_indices[rows])[passed[rows]],
                return_counts=True,
            )
            return (
                languages.dictionary.take(keys % len(languages.dictionary)),
                keys // len(languages.dictionary),
                n,
            )

        words = words.folded(_WORD_PUNCTUATION)
        lang, codes, n = count_by_language(words.owners, words.codes)
        yield pa.record_batch(
            [lang, words.vocabulary.take(codes), pa.nulls(len(n), pa.int64()), n], names
        )

        char_counts = texts.character_histograms(batch["text"])
        quantized_shares = np.rint(
            _SHARE_STEPS
            * char_counts
            / np.maximum(char_counts.sum(axis=1, keepdims=True), 1)
        )
        bins = quantized_shares.astype(np.int64) + (_SHARE_STEPS + 1) * np.arange(
            len(CHARACTER_CLASSES)
        )
        lang, bins, n = count_by_language(
            np.repeat(np.arange(len(batch)), len(CHARACTER_CLASSES)), bins.ravel()
        )
        yield pa.record_batch([lang, pa.nulls(len(n), pa.string()), bins, n], names)


def _median_shares(bins: np.ndarray, n_docs: np.ndarray) -> list[float]:
    histograms = np.bincount(
        bins, n_docs, len(CHARACTER_CLASSES) * (_SHARE_STEPS + 1)
    ).reshape(-1, _SHARE_STEPS + 1)
    cumulative_counts = histograms.cumsum(axis=1)
    medians = (2 * cumulative_counts < cumulative_counts[:, -1:]).sum(axis=1) + 0.5
    return (medians / medians.sum()).tolist()


def _fails_base_rules(n_words: np.ndarray, n_repeated: np.ndarray) -> np.ndarray:
    return (n_words < MIN_WORDS) | (100 * n_repeated > MAX_REPEATED_PERCENT * n_words)


def _count_symbols(column: pa.Array) -> np.ndarray:
    data, offsets = texts.flatten_bytes(column)
    is_symbol = np.isin(np.arange(256), list(SYMBOLS.encode()))
    return np.diff(np.searchsorted(np.flatnonzero(is_symbol.take(data)), offsets))
