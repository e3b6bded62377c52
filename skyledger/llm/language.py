"""Language identification with span detection for multilingual texts.

A word is a run of letters in a single script. The script determines the candidate languages, which are scored with
naive Bayes on character n-grams. Viterbi decoding over the words, with a penalty for each language switch, produces
the spans. Each text is labelled with the language that covers the most letters.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm import arrays
from skyledger.llm.columns import uniform
from skyledger.llm.viterbi import viterbi_decode

UNDETERMINED = "und"

SAMPLE_TEXTS = 5000
MAX_LANGUAGES = 256
SWITCH_PENALTY = 10.0
MIN_SCORE = 0.5

# Recognized Unicode scripts. Letters from all other scripts share one catch-all script.
SCRIPTS = (
    "Latin Greek Cyrillic Armenian Hebrew Arabic Devanagari Bengali Gurmukhi Gujarati Oriya Tamil Telugu Kannada "
    "Malayalam Sinhala Thai Lao Tibetan Myanmar Georgian Hangul Ethiopic Khmer Hiragana Katakana Han"
).split()

# A script is associated with a language if at least this fraction of the language's words use it.
SCRIPT_SHARE = 0.01

_ORDER = 4
_BUCKET_BITS = 17
_BUCKETS = 1 << _BUCKET_BITS
_N_SCRIPTS = len(SCRIPTS) + 2
_UNITS_PER_NAT = 64
_IMPOSSIBLE_SCORE = -(1 << 24)
_RESULT_SCHEMA = "struct<lang: string, score: double, spans: array<struct<start: long, end: long, lang: string>>>"


@dataclass(frozen=True)
class Alphabet:
    """Lookup tables by code point: the `script` id (0 for non-word characters) and a `letter` flag (false for marks)."""

    script: np.ndarray
    letter: np.ndarray


class WordFeatures:
    """The words in a chunk of texts, and the hashed n-grams ending at each of their characters."""

    def __init__(self, texts: pa.Array, alphabet: Alphabet):
        code_points, self.offsets = arrays.to_code_points(
            arrays.append_newlines(pc.utf8_lower(texts))
        )
        scripts = alphabet.script[code_points]
        run_starts = arrays.find_run_starts(scripts)
        letter_counts = np.add.reduceat(
            alphabet.letter[code_points], run_starts, dtype=np.int64
        )
        word_runs = np.flatnonzero(letter_counts)
        self.start = run_starts[word_runs]
        self.end = run_starts[word_runs + 1]
        self.letters = letter_counts[word_runs]
        self.script = scripts[self.start]
        self.text = arrays.parent_indices(np.searchsorted(self.start, self.offsets))
        self.ngrams = list(_ngram_buckets(code_points * (scripts > 0)))


@dataclass(frozen=True)
class LanguageModel:
    """Naive Bayes model with each language's n-gram bucket log-probabilities (`weights`) and scripts (`written_in`)."""

    languages: tuple[str, ...]
    weights: np.ndarray
    written_in: np.ndarray
    alphabet: Alphabet

    def word_scores(self, words: WordFeatures, floor: int) -> np.ndarray:
        """Score each language on each word relative to the best one, clipping candidate scores below at `floor`."""
        is_candidate = self.written_in[:, words.script]
        scores = np.full(is_candidate.shape, np.iinfo(np.int64).min // 2)
        for language in np.flatnonzero(is_candidate.any(axis=1)):
            char_scores = sum(
                self.weights[language].take(buckets) for buckets in words.ngrams
            )
            word_totals = np.add.reduceat(char_scores, words.start, dtype=np.int64)
            np.copyto(scores[language], word_totals, where=is_candidate[language])
        return np.where(
            is_candidate,
            np.maximum(scores - scores.max(axis=0), floor),
            _IMPOSSIBLE_SCORE,
        )


def fit(labelled: DataFrame, sample_texts: int = SAMPLE_TEXTS) -> LanguageModel:
    """Fit a model on `text` and `lang`, using a hash-based sample of about `sample_texts` distinct texts per language.

    Rows with no language or no letters are ignored. Raises `ValueError` for more than `MAX_LANGUAGES` languages,
    which limits the model size to 64 MB.
    """
    labelled = labelled.select("lang", "text").filter(F.col("lang") != UNDETERMINED)
    text_counts = dict(
        labelled.groupBy("lang")
        .count()
        .orderBy("lang")
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    if len(text_counts) > MAX_LANGUAGES:
        raise ValueError(f"a model holds at most {MAX_LANGUAGES} languages")
    alphabet = _build_alphabet()
    counts = np.zeros((len(text_counts), _BUCKETS + _N_SCRIPTS))
    if text_counts:
        language_index = (
            F.array_position(F.lit(list(text_counts)), F.col("lang")).cast("int") - 1
        )
        is_sampled = uniform(F.xxhash64("text")) < F.get(
            F.lit([sample_texts / n_texts for n_texts in text_counts.values()]),
            language_index,
        )
        sample = (
            labelled.filter(is_sampled)
            .select(language_index.alias("language"), "text")
            .dropna()
            .distinct()
        )
        counts_table = _count_features(sample, alphabet).toArrow()
        counts[
            counts_table["language"].to_numpy(), counts_table["feature"].to_numpy()
        ] = counts_table["count"].to_numpy()

    trained_indices = np.flatnonzero(counts[:, _BUCKETS:].any(axis=1))
    ngram_freqs, script_freqs = (
        part / part.sum(axis=1, keepdims=True)
        for part in np.hsplit(counts[trained_indices], [_BUCKETS])
    )
    # Smooth towards the mean across languages so that an n-gram unseen in training favours no language.
    smoothed = (
        0.98 * ngram_freqs
        + 0.02 * ngram_freqs.sum(axis=0) / max(len(trained_indices), 1)
        + 1e-9
    )
    weights = np.rint(np.log(smoothed) * _UNITS_PER_NAT / _ORDER).astype(np.int16)
    names = list(text_counts)
    return LanguageModel(
        tuple(names[index] for index in trained_indices),
        weights,
        script_freqs >= SCRIPT_SHARE,
        alphabet,
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, switch_penalty: float = SWITCH_PENALTY
) -> DataFrame:
    """Add `lang_pred`, its `score`, and the `spans` (start, end, lang) of each full `text`, with code point offsets.

    The score is the fraction of letters in the predicted language times the probability that those words are in it.
    `switch_penalty` is in nats. The result is `und` with score 0 if the text is null or has no letters, or if the
    model is empty. Words in a script that no language uses form `und` spans and lower the score. Ties are broken by
    language name. Rows are classified independently, and existing columns with the output names are overwritten.
    Empty input produces empty output.
    """
    prediction = _predict_language(model, switch_penalty)
    return docs.withColumns(
        {
            "lang_pred": prediction["lang"],
            "score": prediction["score"],
            "spans": prediction["spans"],
        }
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return the rows whose `identify_languages` score is at least `min_score`, unchanged.

    An empty model cannot score texts, so it only drops those with no letters.
    """
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    return docs.filter(_predict_language(model, SWITCH_PENALTY)["score"] >= min_score)


def _predict_language(model: LanguageModel, switch_penalty: float) -> Column:
    if not model.languages:
        return F.struct(F.lit(UNDETERMINED), F.lit(0.0), F.array()).cast(_RESULT_SCHEMA)
    penalty = round(switch_penalty * _UNITS_PER_NAT)
    return arrays.map_texts(
        F.col("text"),
        lambda texts: _identify_chunk(texts, model, penalty),
        _RESULT_SCHEMA,
    )


def _identify_chunk(texts: pa.Array, model: LanguageModel, penalty: int) -> pa.Array:
    words = WordFeatures(texts, model.alphabet)
    names = pa.array([*model.languages, UNDETERMINED])
    unknown_label = len(model.languages)
    # Clip the scores so that a single outlier word, such as a name, cannot trigger a language switch.
    scores = model.word_scores(words, floor=-max(penalty * 3 // 4, _UNITS_PER_NAT))
    penalties = np.full(len(words.text), penalty)
    penalties[arrays.find_run_starts(words.text)] = 0
    labels = np.where(
        model.written_in.any(axis=0)[words.script],
        viterbi_decode(scores, penalties),
        unknown_label,
    )

    letter_counts = np.bincount(
        words.text * len(names) + labels, words.letters, len(texts) * len(names)
    )
    letter_counts = letter_counts.reshape(len(texts), len(names))
    predicted = letter_counts[:, :unknown_label].argmax(axis=1)
    text_indices = np.arange(len(texts))
    matches_prediction = labels == predicted[words.text]
    log_likelihoods = (
        np.array(
            [
                np.bincount(words.text, score * matches_prediction, len(texts))
                for score in scores
            ]
        )
        / _UNITS_PER_NAT
    )
    odds = np.exp(log_likelihoods - log_likelihoods.max(axis=0))
    letter_fraction = letter_counts[text_indices, predicted] / np.maximum(
        letter_counts.sum(axis=1), 1
    )
    return arrays.to_struct_array(
        lang=names.take(np.where(letter_counts.any(axis=1), predicted, unknown_label)),
        score=letter_fraction * odds[predicted, text_indices] / odds.sum(axis=0),
        spans=_spans(words, labels, names),
    )


def _spans(words: WordFeatures, labels: np.ndarray, names: pa.Array) -> pa.Array:
    first_word = arrays.find_run_starts(words.text, labels)
    last_word = np.append(first_word, len(labels))[1:] - 1
    text_offset = words.offsets[words.text[first_word]]
    start = words.start[first_word]
    end = words.end[last_word]
    spans = arrays.to_struct_array(
        start=start - text_offset,
        end=end - text_offset,
        lang=names.take(labels[first_word]),
    )
    return arrays.to_list_array(np.searchsorted(start, words.offsets), spans)


def _ngram_buckets(symbols: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the hash bucket at every character, one array per n-gram order.

    `symbols` is 0 between words, and n-grams never extend back past that boundary.
    """
    in_word = symbols != 0
    has_ngram = in_word | np.roll(in_word, 1)
    prefix_hash = np.zeros_like(symbols)
    for order in range(_ORDER):
        hashed = (prefix_hash + symbols + np.uint32((order + 1) << 21)) * np.uint32(
            0x9E3779B1
        )
        yield ((hashed >> np.uint32(32 - _BUCKET_BITS)) * has_ngram).astype(np.intp)
        prefix_hash = np.roll((hashed ^ hashed >> np.uint32(15)) * in_word, 1)


def _count_features(sample: DataFrame, alphabet: Alphabet) -> DataFrame:
    """Count each `feature` per `language`. Feature indices cover the n-gram buckets, then the per-script word counts."""

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for language in pc.unique(batch["language"]).to_pylist():
                counts = np.zeros(_BUCKETS + _N_SCRIPTS, np.int64)
                for texts in arrays.chunks(
                    batch["text"].filter(pc.equal(batch["language"], language))
                ):
                    words = WordFeatures(texts, alphabet)
                    for features in (
                        *words.ngrams,
                        words.script.astype(int) + _BUCKETS,
                    ):
                        counts += np.bincount(features, minlength=len(counts))
                observed = 1 + np.flatnonzero(counts[1:])
                columns = {
                    "language": np.full(len(observed), language),
                    "feature": observed,
                    "count": counts[observed],
                }
                yield pa.record_batch(columns)

    partial_counts = sample.mapInArrow(
        count_batches, "language long, feature long, count long"
    )
    return partial_counts.groupBy("language", "feature").agg(
        F.sum("count").alias("count")
    )


@cache
def _build_alphabet() -> Alphabet:
    scripts = {
        rf"[\p{{Script={name}}}&&[\p{{L}}\p{{M}}]]": script_id
        for script_id, name in enumerate(SCRIPTS, start=2)
    }
    return Alphabet(
        arrays.build_char_class_table({r"\p{L}": 1, **scripts}),
        arrays.build_char_class_table({r"\p{L}": 1}),
    )
