"""Language identification: predict the language whose character model has the lowest cross-entropy.

Spark counts the character n-grams of all labelled texts. The resulting models are bounded in size and are
broadcast, so inference is a single pass without a shuffle. Only letters matter: texts are lowercased, and each
run of digits, punctuation or whitespace collapses to one word boundary.
"""

import unicodedata
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_distinct,
    count_if,
    desc,
    expr,
    lit,
    pmod,
    xxhash64,
)

from trendscore.llm.frames import (
    Columns,
    append_batch_columns,
    map_batches,
    slice_batches,
    materialize,
)
from trendscore.llm.kneser_ney import CharacterModel, NgramCounts, hash_ngrams
from trendscore.llm.ragged import (
    code_points,
    list_sums,
    lengths_to_offsets,
    concat_ranges,
)

UNDETERMINED = "und"
MAX_LANGUAGES = 500

_SLICE_BYTES = 2 << 20
_SPACE = ord(" ")
_CALIBRATION_FRACTION = 0.2
_HASH_RANGE = 1 << 40
_COUNT_COLUMNS = ("count", "blind_count")
_INVERSE_TEMPERATURE_GRID = np.geomspace(0.05, 5, 41)
# Outlier thresholds, in median absolute deviations (MADs) above the median. The training filter is stricter
# because training can afford to lose a few clean texts.
_TYPICAL_SPREAD = 4.5
_CLEAN_SPREAD = 9
# Floor on the MAD as a fraction of the median, since a small sample can have near-identical scores by chance.
_MIN_DEVIATION = 0.01
# Mixed-language texts are scored in segments of this many characters, about a short sentence.
_SEGMENT_CHARS = 50

# Returns a mask of the rows to keep in a batch whose texts all have the same label.
_BatchFilter = Callable[[pa.RecordBatch], np.ndarray]


@dataclass(frozen=True)
class LanguageIdentifier:
    """Per-language models and cross-entropy rejection thresholds, with an inverse temperature to calibrate scores."""

    order: int
    languages: list[str]
    models: list[CharacterModel]
    limits: np.ndarray
    sharpness: float
    accepts_mixed: bool = False

    def predict(self, texts: pa.Array) -> Columns:
        ngrams = _Ngrams(texts, self.order)
        no_letters = ~ngrams.has_letter
        if not self.languages:
            return (
                [UNDETERMINED] * len(texts),
                np.zeros(len(texts)),
                pa.nulls(len(texts)),
                no_letters,
            )
        entropies = ngrams.cross_entropies(self.models)
        best_idx = entropies.argmin(axis=1)
        min_entropy = entropies.min(axis=1)
        rejected = min_entropy > self.limits[best_idx]
        if self.accepts_mixed and rejected.any():
            mixed_entropies = _Ngrams(
                texts.filter(rejected), self.order
            ).mixed_cross_entropies(self.models)
            rejected[np.flatnonzero(rejected)] = (
                mixed_entropies > self.limits[best_idx[rejected]]
            )
        return (
            np.where(
                no_letters, UNDETERMINED, np.array(self.languages, object)[best_idx]
            ),
            np.where(
                no_letters,
                0.0,
                _posteriors(entropies, ngrams.lengths, self.sharpness).max(axis=1),
            ),
            pa.array(min_entropy, mask=no_letters),
            no_letters | rejected,
        )


def fit_language_identifier(
    docs: DataFrame,
    *,
    order: int = 4,
    max_ngrams: int = 2_000_000,
    max_calibration_texts: int = 10_000,
    false_rejection_rate: float = 0.002,
    trust_labels: bool = True,
    text_col: str = "text",
    lang_col: str = "lang",
) -> LanguageIdentifier:
    """Train on every row that has a language label and at least one letter. Rows are not deduplicated.

    Smoothing statistics use all n-grams. Each model is then pruned to its most frequent n-grams, with at most
    ``max_ngrams`` per order across all languages, which bounds the total size to ``24 * order * max_ngrams`` bytes.

    A fifth of the distinct texts, capped at ``max_calibration_texts``, form a calibration set that is scored by
    models trained without it. Texts that score near their language's median are considered clean. Each language's
    threshold rejects at most ``false_rejection_rate`` of its clean texts, and no text that scores closer to them
    than to texts in other languages. A language with no calibration texts rejects nothing.

    A model accepts any kind of text it was trained on. With ``trust_labels=False``, training therefore excludes
    texts whose letter frequencies are outliers for their label, such as gibberish or another script. This also
    excludes texts that mix known languages, so these are accepted at inference if they pass when scored by segment.
    """
    labelled = docs.select(
        col(lang_col).cast("string"), col(text_col).cast("string")
    ).toDF("lang", "text")
    n_rows, n_languages = labelled.agg(F.count("lang"), count_distinct("lang")).first()
    if n_languages > MAX_LANGUAGES:
        raise ValueError(
            f"{lang_col} has {n_languages} values; at most {MAX_LANGUAGES} languages can be learned"
        )
    calibration_fraction = min(
        _CALIBRATION_FRACTION, max_calibration_texts / max(n_rows, 1)
    )
    # Split by text hash so that duplicates cannot leak across the split.
    labelled = labelled.dropna().withColumn(
        "draw", pmod(xxhash64("text"), lit(_HASH_RANGE))
    )
    is_calibration = col("draw") < calibration_fraction * _HASH_RANGE

    training = labelled.select("lang", "text", is_calibration.alias("calibrates"))
    max_per_language = max_ngrams // max(n_languages, 1)
    batch_filter = None
    if not trust_labels:
        batch_filter = _build_inlier_filter(
            training,
            labelled.filter(is_calibration),
            max_per_language,
            max_calibration_texts,
        )
    languages, models, holdout_models = _learn(
        training, order, max_per_language, batch_filter
    )

    held_out = labelled.filter(is_calibration & col("lang").isin(languages))
    labels, lengths, entropies = _score_held_out(
        held_out, languages, holdout_models, order, max_calibration_texts
    )
    thresholds = [
        _rejection_threshold(bits[labels == i], bits[labels != i], false_rejection_rate)
        for i, bits in enumerate(entropies.T)
    ]
    inverse_temperature = _fit_inverse_temperature(labels, lengths, entropies)
    return LanguageIdentifier(
        order,
        languages,
        models,
        np.array(thresholds),
        inverse_temperature,
        accepts_mixed=not trust_labels,
    )


def identify_languages(
    docs: DataFrame, identifier: LanguageIdentifier, *, text_col: str = "text"
) -> DataFrame:
    """Classify each full text, appending ``lang_pred``, its probability ``score``, ``cross_entropy`` and ``rejected``.

    ``lang_pred`` is the best-matching trained language, with ties broken alphabetically. ``rejected`` is true if
    the text exceeds that language's rejection threshold. Null texts and texts without letters are labelled ``und``
    with score 0 and rejected. An identifier trained on no data labels every text ``und``, but rejects only those
    that are null or have no letters.
    """
    identifier_bc = docs.sparkSession.sparkContext.broadcast(identifier)
    schema = "lang_pred string, score double, cross_entropy double, rejected boolean"
    return append_batch_columns(
        docs,
        [text_col],
        lambda texts: identifier_bc.value.predict(texts),
        schema,
        _SLICE_BYTES,
    )


class _Ngrams:
    """Dictionary-encoded n-grams of a batch of texts, one ending at each character. ``codes`` indexes ``distinct``."""

    def __init__(self, texts: pa.Array, order: int):
        characters, offsets = code_points(
            [f"{' ' * order}{text or ''} " for text in texts.to_pylist()]
        )
        alphabet = np.flatnonzero(np.bincount(characters))
        char_map = np.full(alphabet[-1] + 1, _SPACE, np.uint32)
        is_letter = np.zeros(alphabet[-1] + 1, bool)
        for code_point in alphabet:
            category = unicodedata.category(chr(code_point))[0]
            if category in "LM":
                char_map[code_point], is_letter[code_point] = (
                    ord(chr(code_point).lower()[0]),
                    category == "L",
                )
        self.has_letter = np.logical_or.reduceat(
            is_letter.take(characters), offsets[:-1]
        )

        characters = char_map.take(characters)
        in_word = characters != _SPACE
        is_scored = in_word | np.roll(in_word, 1)
        keep_mask = is_scored.copy()
        keep_mask[concat_ranges(offsets[:-1], np.full(len(texts), order))] = True
        self.lengths = list_sums(is_scored, offsets)
        windows = sliding_window_view(characters[keep_mask], order)
        window_idx = np.flatnonzero(is_scored[keep_mask][order - 1 :])
        encoded = pa.array(hash_ngrams(windows)[window_idx]).dictionary_encode()
        self.codes = encoded.indices.to_numpy().astype(np.intp)
        representative_idx = np.empty(len(encoded.dictionary), np.intp)
        representative_idx[self.codes] = window_idx
        self.distinct = windows[representative_idx]

    def cross_entropies(self, models: Sequence[CharacterModel]) -> np.ndarray:
        """Return cross-entropies in bits per character, with one row per text and one column per model."""
        offsets = lengths_to_offsets(self.lengths)
        bits = [
            list_sums(
                (-np.log2(model.probabilities(self.distinct)))[self.codes], offsets
            )
            for model in models
        ]
        return np.column_stack(bits) / np.maximum(self.lengths, 1)[:, None]

    def mixed_cross_entropies(self, models: Sequence[CharacterModel]) -> np.ndarray:
        """Return each text's bits per character, using the best-scoring model for each segment."""
        offsets = lengths_to_offsets(self.lengths)
        n_segments = -(-self.lengths // _SEGMENT_CHARS)
        bounds = np.append(
            np.repeat(offsets[:-1], n_segments)
            + _SEGMENT_CHARS * concat_ranges(0, n_segments),
            offsets[-1],
        )
        bits = [
            list_sums(
                (-np.log2(model.probabilities(self.distinct)))[self.codes], bounds
            )
            for model in models
        ]
        return list_sums(
            np.min(bits, axis=0), lengths_to_offsets(n_segments)
        ) / np.maximum(self.lengths, 1)


def _build_inlier_filter(
    training: DataFrame, sample: DataFrame, max_per_language: int, max_texts: int
) -> _BatchFilter:
    """Build a filter that drops each label's outliers using unigram models.

    Higher-order models would fit a minority of foreign texts as well as they fit the labelled language.
    """
    languages, models, _ = _learn(training, 1, max_per_language)
    labels, _, entropies = _score_held_out(sample, languages, models, 1, max_texts)
    thresholds = [
        _outlier_threshold(bits[labels == i], _TYPICAL_SPREAD)
        for i, bits in enumerate(entropies.T)
    ]
    models_bc = training.sparkSession.sparkContext.broadcast(
        dict(zip(languages, zip(models, thresholds)))
    )

    def is_inlier(batch: pa.RecordBatch) -> np.ndarray:
        model, threshold = models_bc.value[batch["lang"][0].as_py()]
        return _Ngrams(batch["text"], 1).cross_entropies([model])[:, 0] <= threshold

    return is_inlier


def _slice_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    by_language = (
        batch.filter(pc.equal(batch["lang"], lang))
        for batch in batches
        for lang in batch["lang"].unique()
    )
    return slice_batches(by_language, "text", _SLICE_BYTES)


def _learn(
    training: DataFrame,
    order: int,
    max_per_language: int,
    batch_filter: _BatchFilter | None = None,
) -> tuple[list[str], list[CharacterModel], list[CharacterModel]]:
    """Return the languages, their trained models, and holdout models trained without the calibration set."""
    counts = materialize(
        _with_lower_order_ngrams(
            materialize(_count_ngrams(training, order, batch_filter)), order
        )
    )
    rare_aggs = (
        count_if(col(name) == freq).alias(f"{name}_{freq}")
        for name in _COUNT_COLUMNS
        for freq in (1, 2)
    )
    rare_counts = {
        (row.lang, row.length): row
        for row in counts.groupBy("lang", "length").agg(*rare_aggs).collect()
    }
    counts = counts.withColumn("context", expr("left(gram, length - 1)"))
    totals = counts.groupBy("lang", "context").agg(
        *(F.sum(name).alias(f"{name}_total") for name in _COUNT_COLUMNS)
    )
    top_ngrams = materialize(
        _keep_most_frequent_ngrams(counts, max_per_language)
        .join(totals, ["lang", "context"])
        .drop("context")
    )

    languages = sorted({language for language, _ in rare_counts})
    levels = {(language, name): [] for language in languages for name in _COUNT_COLUMNS}
    for length in range(1, order + 1):
        level_table = top_ngrams.filter(col("length") == length).toArrow()
        for language in languages:
            lang_table = level_table.filter(pc.field("lang") == language)
            ngrams = code_points(lang_table["gram"].to_pylist())[0].reshape(-1, length)
            for name in _COUNT_COLUMNS:
                n1, n2 = (
                    rare_counts[language, length][f"{name}_{freq}"] for freq in (1, 2)
                )
                level = NgramCounts(
                    ngrams,
                    lang_table[name].to_numpy(),
                    lang_table[f"{name}_total"].to_numpy(),
                    n1,
                    n2,
                )
                levels[language, name].append(level)
    models, holdout_models = (
        [CharacterModel.from_counts(levels[lang, name]) for lang in languages]
        for name in _COUNT_COLUMNS
    )
    return languages, models, holdout_models


def _count_ngrams(
    labelled: DataFrame, order: int, batch_filter: _BatchFilter | None
) -> DataFrame:
    """Count n-grams per language: ``count`` covers all texts and ``blind_count`` excludes the calibration set.

    ``batch_filter`` is applied here because a separate step would need a second Python worker per task.
    """

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in _slice_by_language(batches):
            batch = batch.filter(batch_filter(batch)) if batch_filter else batch
            if not batch.num_rows:
                continue
            ngrams = _Ngrams(batch["text"], order)
            n_distinct = len(ngrams.distinct)
            count = np.bincount(ngrams.codes, minlength=n_distinct)
            is_calibration = np.repeat(
                batch["calibrates"].to_numpy(zero_copy_only=False), ngrams.lengths
            )
            train_count = count - np.bincount(
                ngrams.codes[is_calibration], minlength=n_distinct
            )
            yield pa.repeat(batch["lang"][0], n_distinct), ngrams.distinct.ravel().view(
                f"<U{order}"
            ), count, train_count

    partial_counts = map_batches(
        labelled,
        count_batches,
        "lang string, gram string, count long, blind_count long",
    )
    return partial_counts.groupBy("lang", "gram").agg(
        *(F.sum(name).alias(name) for name in _COUNT_COLUMNS)
    )


def _with_lower_order_ngrams(counts: DataFrame, order: int) -> DataFrame:
    """Add lower-order n-grams with continuation counts (distinct preceding characters), and a ``length`` column."""
    levels = [counts]
    for _ in range(order - 1):
        by_suffix = levels[-1].groupBy("lang", expr("substring(gram, 2)").alias("gram"))
        levels.append(
            by_suffix.agg(
                *(count_if(col(name) > 0).alias(name) for name in _COUNT_COLUMNS)
            )
        )
    return reduce(DataFrame.unionByName, levels).withColumn("length", F.length("gram"))


def _keep_most_frequent_ngrams(counts: DataFrame, max_per_language: int) -> DataFrame:
    """Keep at most ``max_per_language`` of the most frequent n-grams per language and order.

    Cutoffs come from a histogram of the counts, which avoids sorting a language's n-grams in a single task.
    """
    histogram = counts.groupBy("lang", "length", "count").agg(
        F.count("*").alias("grams")
    )
    running_total = F.sum("grams").over(
        Window.partitionBy("lang", "length").orderBy(desc("count"))
    )
    within_limit = histogram.withColumn("grams", running_total).filter(
        col("grams") <= max_per_language
    )
    cutoffs = within_limit.groupBy("lang", "length").agg(F.min("count").alias("least"))
    # Safe to broadcast: there are at most MAX_LANGUAGES cutoffs per order.
    return (
        counts.join(broadcast(cutoffs), ["lang", "length"])
        .filter("count >= least")
        .drop("least")
    )


def _score_held_out(
    held_out: DataFrame,
    languages: list[str],
    models: list[CharacterModel],
    order: int,
    max_texts: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the label indices, lengths and cross-entropies of at most ``max_texts`` distinct texts."""
    models_bc = held_out.sparkSession.sparkContext.broadcast(models)

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in slice_batches(batches, "text", _SLICE_BYTES):
            ngrams = _Ngrams(batch["text"], order)
            entropies = list(ngrams.cross_entropies(models_bc.value))
            yield batch["draw"], batch[
                "lang"
            ], ngrams.lengths * ngrams.has_letter, entropies

    scores = map_batches(
        held_out,
        score_batches,
        "draw long, lang string, length long, bits array<double>",
    )
    sample = (
        scores.filter("length > 0")
        .dropDuplicates(["draw", "lang"])
        .orderBy("draw", "lang")
        .limit(max_texts)
        .toArrow()
    )
    models_bc.destroy()
    labels = pc.index_in(
        sample["lang"], pa.array(languages, sample["lang"].type)
    ).to_numpy()
    entropies = (
        pc.list_flatten(sample["bits"]).to_numpy().reshape(len(labels), len(languages))
    )
    return labels, sample["length"].to_numpy(), entropies


def _outlier_threshold(entropies: np.ndarray, n_mads: float) -> float:
    """Return the median plus ``n_mads`` MADs. This is robust as long as outliers are a minority."""
    if not len(entropies):
        return np.inf
    median = np.median(entropies)
    return median + n_mads * max(
        np.median(np.abs(entropies - median)), _MIN_DEVIATION * median
    )


def _rejection_threshold(
    positives: np.ndarray, negatives: np.ndarray, false_rejection_rate: float
) -> float:
    if not len(positives):
        return np.inf
    # Without samples from other languages, assume that they have twice the cross-entropy.
    midpoint = (
        np.median(positives)
        + (np.median(negatives) if len(negatives) else 2 * np.median(positives))
    ) / 2
    inliers = positives[positives <= _outlier_threshold(positives, _CLEAN_SPREAD)]
    return max(
        midpoint, np.quantile(inliers, 1 - false_rejection_rate, method="higher")
    )


def _fit_inverse_temperature(
    labels: np.ndarray, lengths: np.ndarray, entropies: np.ndarray
) -> float:
    """Grid search for the inverse temperature with the lowest Brier score, which is robust to a few wrong labels."""
    if not len(labels):
        return 1.0
    one_hot = np.eye(entropies.shape[1])[labels]
    errors = [
        np.square(_posteriors(entropies, lengths, value) - one_hot).sum()
        for value in _INVERSE_TEMPERATURE_GRID
    ]
    return float(_INVERSE_TEMPERATURE_GRID[np.argmin(errors)])


def _posteriors(
    entropies: np.ndarray, lengths: np.ndarray, inverse_temperature: float
) -> np.ndarray:
    """Return language posteriors. Logits scale with sqrt(length) because adjacent characters are highly correlated."""
    odds = np.exp2(
        -inverse_temperature
        * np.sqrt(lengths)[:, None]
        * (entropies - entropies.min(axis=1, keepdims=True))
    )
    return odds / odds.sum(axis=1, keepdims=True)
