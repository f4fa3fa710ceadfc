"""Language identification for monolingual and mixed-language documents.

Each document is modelled as a mixture in which every word comes from one language, following Lui,
Lau and Baldwin (2014). Word likelihoods are computed from character n-grams.
Expectation-maximisation (EM) estimates the language proportions, and an additional language is
selected only if it improves the log likelihood by more than a penalty.
"""

import unicodedata
from collections.abc import Collection, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col

from chartline.llm.arrays import (
    to_byte_buffers,
    lengths_to_offsets,
    lengths_to_run_ids,
    concat_ranges,
    slices_by_bytes,
)
from chartline.llm.frames import share, with_struct_fields
from chartline.llm.memory import release_unused_memory

UNDETERMINED = "und"

# Each language adds 1 MB to the model, which is broadcast to every worker.
MAX_LANGUAGES = 250

_NGRAM_ORDERS = 4
_BUCKET_BITS = 18
_EM_STEPS = 20
# Likelihood floor that limits one word's influence, since names and loanwords fit no language.
_MIN_LIKELIHOOD = 1e-3
# Working set budget: bytes of text processed at once, multiplied by the number of languages.
_WORK_BYTES = 8 * 1024 * 1024
# Maximum number of languages whose counts a task buffers between batches, at 2 MB each.
_HELD_LANGUAGES = 32

_PREDICTION_SCHEMA = "lang_pred string, score double, lang_shares map<string, double>"


@dataclass(frozen=True)
class LanguageModel:
    """Log priors by language, and log likelihoods by hashed n-gram and language."""

    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_likelihoods: np.ndarray


def fit_language_model(
    labelled_df: DataFrame, language_column: str = "lang", text_column: str = "text"
) -> LanguageModel:
    """Fit a model from per-language character n-gram counts over the full text of every row.

    Rows with a null language or no letters contribute no n-grams, and duplicates are all counted.
    With no usable training data, the model has no languages and labels every text undetermined.
    """
    examples = labelled_df.select(col(language_column).cast("string"), text_column)
    examples = examples.toDF("lang", "text").dropna()
    class_sizes = dict(examples.groupBy("lang").count().take(MAX_LANGUAGES + 1))
    if len(class_sizes) > MAX_LANGUAGES:
        raise ValueError(f"{language_column} has more than {MAX_LANGUAGES} values")

    partial_df = examples.mapInArrow(
        _count_ngrams, "lang string, bucket long, occurrences double"
    )
    totals = (
        partial_df.groupBy("lang", "bucket")
        .agg(F.sum("occurrences").alias("total"))
        .toArrow()
    )
    languages = sorted(totals["lang"].unique().to_pylist())
    counts = np.zeros((1 << _BUCKET_BITS, len(languages)), np.float32)
    lang_ids = pc.index_in(
        totals["lang"], pa.array(languages, totals["lang"].type)
    ).to_numpy()
    counts[totals["bucket"].to_numpy(), lang_ids] = totals["total"].to_numpy()

    doc_counts = np.array([class_sizes[language] for language in languages], float)
    return LanguageModel(
        tuple(languages),
        np.log(doc_counts / doc_counts.sum()),
        _smoothed_log_probs(counts),
    )


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    penalty: float = 2.0,
    text_column: str = "text",
) -> DataFrame:
    """Add lang_pred, score (0 to 1) and lang_shares (the proportion of words per language).

    Prediction uses only the text, in full, and needs no shuffle. Each additional language must
    improve the log likelihood by `penalty` times the log of the word count. lang_pred is the
    language with the largest share, with ties broken alphabetically. The score is that share for
    a mixed-language text, or the language's posterior probability for a monolingual one. Both are
    discounted by the proportion of words in scripts unknown to the model.

    Null texts and texts with no letters get `und`, score 0 and no shares. All rows, including
    duplicates, and all columns are preserved; existing columns with an output name are
    overwritten. Empty input returns an empty DataFrame.
    """
    prediction = _prediction_column(docs.sparkSession, model, penalty, text_column)
    return with_struct_fields(docs, prediction, "lang_pred", "score", "lang_shares")


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    languages: Collection[str] | None = None,
    penalty: float = 2.0,
    text_column: str = "text",
) -> DataFrame:
    """Filter to rows predicted as one of `languages` (default: any) with at least `min_score`.

    A model with no languages can only filter out texts that contain no letters.
    """
    if not model.languages and languages is None:
        return docs.filter(col(text_column).rlike(r"\p{L}"))
    prediction = _prediction_column(docs.sparkSession, model, penalty, text_column)
    is_allowed = prediction["lang_pred"].isin(
        list(model.languages if languages is None else languages)
    )
    return docs.filter(is_allowed & (prediction["score"] >= min_score))


def _prediction_column(
    spark: SparkSession, model: LanguageModel, penalty: float, text_column: str
) -> Column:
    broadcast_model = share(spark, model)
    slice_bytes = _WORK_BYTES // max(len(model.languages), 4)

    @arrow_udf(_PREDICTION_SCHEMA)
    def predict_languages(texts: pa.Array) -> pa.Array:
        release_unused_memory()
        slices = slices_by_bytes(texts, slice_bytes)
        return pa.concat_arrays(
            [predict(texts[rows], broadcast_model.value, penalty) for rows in slices]
        )

    return predict_languages(text_column)


def predict(texts: pa.Array, model: LanguageModel, penalty: float) -> pa.StructArray:
    """Return lang_pred, score and lang_shares for each text."""
    labels = pa.array([*model.languages, UNDETERMINED])
    shares = np.zeros((len(texts), len(labels)))
    scores = np.zeros(len(texts))
    words = _Words(texts)
    valid_rows = np.flatnonzero(words.distinct_by_text)
    if model.languages and len(valid_rows):
        likelihoods, is_known = (
            array.take(words.spelling, axis=-1) for array in words.judged(model)
        )
        evidence = _Evidence(
            likelihoods, words.occurrences, words.distinct_by_text[valid_rows]
        )
        shares[valid_rows, :-1], scores[valid_rows] = _best_mixture(
            evidence, model.log_priors, penalty
        )
        scores[valid_rows] *= evidence.total(is_known) / evidence.total(1)

    predicted_ids = np.where(
        shares.any(axis=1), shares.argmax(axis=1), len(model.languages)
    )
    rows, lang_ids = shares.nonzero()
    offsets = lengths_to_offsets(np.bincount(rows, minlength=len(texts))).astype(
        np.int32
    )
    lang_shares = pa.MapArray.from_arrays(
        offsets, labels.take(lang_ids), pa.array(shares[rows, lang_ids])
    )
    fields = [labels.take(predicted_ids), pa.array(scores.clip(0, 1)), lang_shares]
    return pa.StructArray.from_arrays(fields, ["lang_pred", "score", "lang_shares"])


class _Words:
    """Bag-of-words representation of a batch of texts, excluding words with no letters.

    N-grams are computed once per vocabulary entry. `spelling` (the vocabulary index) and
    `occurrences` (the term frequency) have one entry per distinct word of each text.
    """

    def __init__(self, texts: pa.Array):
        words_by_text = pc.ascii_split_whitespace(texts.cast(pa.string()).fill_null(""))
        words = words_by_text.flatten().dictionary_encode()
        vocab_bytes, _ = to_byte_buffers(
            pc.binary_join_element_wise(words.dictionary, "", " ")
        )
        vocab_text = vocab_bytes.tobytes().decode(errors="replace")
        code_points = np.frombuffer(vocab_text.encode("utf-32-le"), "<u4")
        self._offsets = np.append(0, np.flatnonzero(code_points == ord(" ")) + 1)
        self._characters, is_letter = _normalize_code_points(code_points)

        word_ids = words.indices.to_numpy()
        vocab_size = len(words.dictionary)
        has_letter = np.diff(lengths_to_offsets(is_letter)[self._offsets]) > 0
        pair_keys = (
            lengths_to_run_ids(words_by_text.value_lengths().to_numpy()) * vocab_size
            + word_ids
        )
        pair_keys, occurrences = np.unique(
            pair_keys[has_letter[word_ids]], return_counts=True
        )
        self.spelling = pair_keys % vocab_size
        self.occurrences = occurrences.astype(np.float32)
        self.distinct_by_text = np.bincount(
            pair_keys // vocab_size, minlength=len(texts)
        )

    def ngram_counts(self) -> np.ndarray:
        """Count n-grams per hash bucket across all texts."""
        word_counts = np.bincount(
            self.spelling, self.occurrences, len(self._offsets) - 1
        )
        weights = np.repeat(word_counts, np.diff(self._offsets))
        counts = sum(
            np.bincount(buckets, weights, 1 << _BUCKET_BITS)
            for buckets in self._buckets()
        )
        counts[0] = 0
        return counts

    def judged(self, model: LanguageModel) -> tuple[np.ndarray, np.ndarray]:
        """Return relative likelihoods by language and word, and a mask of words with known n-grams."""
        by_position = sum(
            model.log_likelihoods.take(buckets, axis=0) for buckets in self._buckets()
        )
        # Average over the n-gram orders, since they all cover the same characters.
        log_probs = (
            np.add.reduceat(by_position.T.copy(), self._offsets[:-1], axis=1)
            / _NGRAM_ORDERS
        )
        return np.exp(log_probs - log_probs.max(axis=0)) + np.float32(
            _MIN_LIKELIHOOD
        ), log_probs.any(axis=0)

    def _buckets(self) -> Iterator[np.ndarray]:
        """Yield, per order, the hash bucket of the n-gram ending at each position, or 0 if none.

        An n-gram may start or end with a word boundary, but cannot cross one.
        """
        in_word = self._characters != 0
        hashes = np.zeros(len(in_word), np.uint32)
        valid = in_word
        for order in range(1, _NGRAM_ORDERS + 1):
            hashes = (np.roll(hashes, 1) + self._characters + np.uint32(1)) * np.uint32(
                0x9E3779B1
            )
            if order == 2:
                contiguous = np.roll(in_word, 1)
                valid = in_word | contiguous
            elif order > 2:
                valid = contiguous
                contiguous = contiguous & np.roll(contiguous, 1)
            yield (hashes >> np.uint32(32 - _BUCKET_BITS)) * valid


def _normalize_code_points(code_points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lowercase letters, keep combining marks and map the rest to 0. Also return a letter mask."""
    counts = np.bincount(code_points, minlength=1)
    normalized = np.zeros(len(counts), np.uint32)
    is_letter = np.zeros(len(counts), bool)
    for code in np.flatnonzero(counts).tolist():
        category = unicodedata.category(chr(code))[0]
        if category in "LM":
            normalized[code], is_letter[code] = (
                ord(chr(code).lower()[0]),
                category == "L",
            )
    return normalized[code_points], is_letter[code_points]


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate a task's n-gram counts, flushing the least recently used language first."""
    release_unused_memory()
    buffered_counts = {}
    for batch in batches:
        for language in batch["lang"].unique().to_pylist():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            slices = slices_by_bytes(texts, _WORK_BYTES // 2)
            counts = sum(_Words(texts[rows]).ngram_counts() for rows in slices).astype(
                float
            )
            buffered_counts[language] = buffered_counts.pop(language, 0) + counts
            if len(buffered_counts) > _HELD_LANGUAGES:
                lru_language = next(iter(buffered_counts))
                yield _counts_to_batch(lru_language, buffered_counts.pop(lru_language))
    for language, counts in buffered_counts.items():
        yield _counts_to_batch(language, counts)


def _counts_to_batch(language: str, counts: np.ndarray) -> pa.RecordBatch:
    buckets = np.flatnonzero(counts)
    columns = [pa.repeat(language, len(buckets)), buckets, counts[buckets]]
    return pa.record_batch(columns, ["lang", "bucket", "occurrences"])


def _smoothed_log_probs(counts: np.ndarray) -> np.ndarray:
    """Return log probabilities with Witten-Bell smoothing towards the mean of all languages.

    An n-gram unseen in training gets 0 for every language, so it does not favour any of them.
    """
    log_probs = np.zeros_like(counts)
    seen = counts.any(axis=1)
    if seen.any():
        totals = counts.sum(axis=0, dtype=float)
        distinct_counts = np.count_nonzero(counts, axis=0)
        backoff_probs = counts[seen] @ (1 / totals).astype(np.float32) / len(totals)
        for lang_id, (total, num_distinct) in enumerate(zip(totals, distinct_counts)):
            smoothed_counts = counts[seen, lang_id] + num_distinct * backoff_probs
            log_probs[seen, lang_id] = np.log(smoothed_counts / (total + num_distinct))
    return log_probs


@dataclass(frozen=True)
class _Evidence:
    """Likelihoods by language and entry. Each text has contiguous entries, one per distinct word."""

    likelihoods: np.ndarray
    occurrences: np.ndarray
    lengths: np.ndarray

    def of(self, text_indices: np.ndarray) -> "_Evidence":
        entries = concat_ranges(
            lengths_to_offsets(self.lengths)[text_indices], self.lengths[text_indices]
        )
        likelihoods = self.likelihoods.take(entries, axis=1)
        return _Evidence(
            likelihoods, self.occurrences[entries], self.lengths[text_indices]
        )

    def total(self, values: np.ndarray | int) -> np.ndarray:
        """Sum per-entry values within each text, weighted by term frequency."""
        starts = lengths_to_offsets(self.lengths)[:-1]
        return np.add.reduceat(values * self.occurrences, starts, axis=-1)

    def mixture(self, language_mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Run EM over the allowed languages and return each text's shares and log likelihood."""
        shares = (language_mask / language_mask.sum(axis=0)).astype(np.float32)
        for _ in range(_EM_STEPS):
            joint = self._joint(shares)
            expected_counts = self.total(joint / joint.sum(axis=0))
            # Clamp vanishing shares to avoid slow arithmetic on subnormal floats.
            shares = (
                np.maximum(expected_counts / expected_counts.sum(axis=0), 1e-12)
                * language_mask
            )
        return shares, self.total(np.log(self._joint(shares).sum(axis=0)))

    def _joint(self, shares: np.ndarray) -> np.ndarray:
        return np.repeat(shares, self.lengths, axis=1) * self.likelihoods


def _best_mixture(
    evidence: _Evidence, log_priors: np.ndarray, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Select the best language set for each text and return the language shares and scores.

    The candidates are each single language and the top k languages by share in the full mixture,
    for k >= 2. The full mixture's likelihood is also an upper bound used to prune larger sets.
    """
    monolingual = evidence.total(np.log(evidence.likelihoods)) + log_priors[:, None]
    best_objective = monolingual.max(axis=0)
    scores = 1 / np.exp(monolingual - best_objective).sum(axis=0)
    shares = np.eye(len(log_priors))[monolingual.argmax(axis=0)]

    full_shares, upper_bound = evidence.mixture(np.ones(monolingual.shape, bool))
    ranks = np.argsort(np.argsort(-full_shares, axis=0, kind="stable"), axis=0)
    penalties = penalty * np.log1p(evidence.total(1))
    for k in range(2, len(log_priors) + 1):
        active_rows = np.flatnonzero(
            upper_bound + log_priors.max() - (k - 1) * penalties > best_objective
        )
        if len(active_rows) == 0:
            break
        top_k_shares, log_likelihood = evidence.of(active_rows).mixture(
            ranks[:, active_rows] < k
        )
        objective = (
            log_likelihood
            + log_priors[top_k_shares.argmax(axis=0)]
            - (k - 1) * penalties[active_rows]
        )
        improved = objective > best_objective[active_rows]
        improved_rows = active_rows[improved]
        best_objective[improved_rows], shares[improved_rows] = (
            objective[improved],
            top_k_shares.T[improved],
        )
        scores[improved_rows] = shares[improved_rows].max(axis=1)
    return shares, scores
