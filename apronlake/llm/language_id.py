"""Language identification with bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its characteristic n-grams. The filters share hash functions
and are stored with one bit per language in every slot, so two lookups return all languages that
match an n-gram. The prediction is the language with the highest hit rate over a text's n-grams.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import sqrt

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, col, collect_list, inline

from apronlake.llm.batches import apply_row_udf
from apronlake.llm.columns import with_struct_fields, text_or_empty
from apronlake.llm.sampling import stratified_sample

UNDETERMINED = "und"
DOCUMENTS_PER_LANGUAGE = 1000
MAX_LANGUAGES = 256

# Text in a known language scores well above this threshold; random letters score below it.
MIN_SCORE = 0.35

# Languages with the same script share most unigrams and bigrams, so detecting an unknown one takes
# longer n-grams. Their hit rate is over 90% on same-language prose and about 25% otherwise.
_MIN_LONG_NGRAM_SHARE = 0.5
_STANDARD_ERRORS = 3

_MIN_LONG_NGRAM_LENGTH = 3
_MAX_NGRAM_LENGTH = 4
_CHUNK_CHARS = 2**16
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SLOT_BITS = 21

# An n-gram needs a relative frequency of _MIN_SHARE, which caps each filter at 100,000 entries. It
# is dropped as quoted foreign text if it is over _MAX_LEAD times as frequent in another language.
_MIN_SHARE = 1e-5
_MAX_LEAD = 8

_BITS_OF_BYTE = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)


@dataclass(frozen=True)
class LanguageFilters:
    """Bit-sliced Bloom filters. Language ``n`` uses bit ``n % 8`` of ``planes[n // 8]``."""

    languages: list[str]
    planes: np.ndarray
    false_positive_rates: np.ndarray

    def identify(self, text: str) -> tuple[str, float]:
        """Return the best-matching language and its hit rate, corrected for false positives."""
        return self._best_match(_hash_ngrams(text))[:2]

    def is_foreign(self, text: str) -> bool:
        """Return whether every language's hit rate on 3- and 4-grams is significantly below 50%.

        Short texts have a larger standard error, so they need a wider margin.
        """
        _, hit_rate, num_ngrams = self._best_match(
            _hash_ngrams(text, _MIN_LONG_NGRAM_LENGTH)
        )
        stddev = sqrt(_MIN_LONG_NGRAM_SHARE * (1 - _MIN_LONG_NGRAM_SHARE))
        return (_MIN_LONG_NGRAM_SHARE - hit_rate) * sqrt(
            num_ngrams
        ) > _STANDARD_ERRORS * stddev

    def _best_match(self, chunks: Iterator[np.ndarray]) -> tuple[str, float, int]:
        """Return the best-matching language, its corrected hit rate and the total n-gram count."""
        mask_counts = np.zeros((len(self.planes), 256))
        num_ngrams = 0
        for hashes in chunks:
            first_slots, second_slots = _get_filter_slots(hashes)
            for plane, counts in zip(self.planes, mask_counts):
                counts += np.bincount(
                    plane.take(first_slots) & plane.take(second_slots), minlength=256
                )
            num_ngrams += len(hashes)
        if not num_ngrams or not self.languages:
            return UNDETERMINED, 0.0, num_ngrams

        hits = (mask_counts @ _BITS_OF_BYTE).ravel()[: len(self.languages)]
        hit_rates = (hits / num_ngrams - self.false_positive_rates) / (
            1 - self.false_positive_rates
        )
        return (
            self.languages[hit_rates.argmax()],
            max(0.0, float(hit_rates.max())),
            num_ngrams,
        )


def _hash_ngrams(text: str, min_length: int = 1) -> Iterator[np.ndarray]:
    """Hash the n-grams of the lower-cased text, collapsing each run of non-letters to one space."""
    code_points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), "<u4")
    is_letter = np.strings.isalpha(code_points.view("<U1"))
    if not is_letter.any():
        return
    code_points = np.where(is_letter, code_points, ord(" "))[
        is_letter | np.append(True, is_letter[:-1])
    ]
    for start in range(0, len(code_points), _CHUNK_CHARS):
        chunk = code_points[
            start : start + _CHUNK_CHARS + _MAX_NGRAM_LENGTH - 1
        ].astype(np.uint64)
        hashes_by_length = [chunk * _HASH_MULTIPLIER]
        for offset in range(1, _MAX_NGRAM_LENGTH):
            hashes_by_length.append(
                (hashes_by_length[-1][:-1] + chunk[offset:]) * _HASH_MULTIPLIER
            )
        yield np.concatenate(
            [hashes[:_CHUNK_CHARS] for hashes in hashes_by_length[min_length - 1 :]]
        )


def _get_filter_slots(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    high_bits = (hashes >> 64 - 2 * _SLOT_BITS).view(np.int64)
    return high_bits >> _SLOT_BITS, high_bits & 2**_SLOT_BITS - 1


def _count_ngrams(text: str) -> list[tuple[np.ndarray, np.ndarray]]:
    return [
        np.unique(hashes.view(np.int64), return_counts=True)
        for hashes in _hash_ngrams(text)
    ]


def fit_language_filters(
    docs: DataFrame,
    text_column: str = "text",
    label_column: str = "lang",
    documents_per_language: int = DOCUMENTS_PER_LANGUAGE,
) -> LanguageFilters:
    """Fit the filters on at most ``documents_per_language`` full texts per non-null label."""
    labelled = docs.select(col(label_column).cast("string"), text_or_empty(text_column))
    labelled = labelled.toDF("lang", "text").filter("lang IS NOT NULL")
    sample = stratified_sample(labelled, "lang", documents_per_language)
    chunk_counts = apply_row_udf(
        _count_ngrams, "array<struct<gram: array<long>, uses: array<long>>>", "text"
    )
    ngram_counts = (
        sample.repartition(docs.sparkSession.sparkContext.defaultParallelism)
        .select("lang", inline(chunk_counts))
        .select("lang", inline(arrays_zip("gram", "uses")))
        .groupBy("lang", "gram")
        .agg(F.sum("uses").alias("uses"))
    )
    profiles = (
        ngram_counts.withColumn(
            "share", col("uses") / F.sum("uses").over(Window.partitionBy("lang"))
        )
        .filter(col("share") >= _MIN_SHARE)
        .withColumn("top_share", F.max("share").over(Window.partitionBy("gram")))
        .filter(col("share") * _MAX_LEAD >= col("top_share"))
        .groupBy("lang")
        .agg(collect_list("gram").alias("grams"))
        .orderBy("lang")
        .limit(MAX_LANGUAGES + 1)
        .toArrow()
    )
    if len(profiles) > MAX_LANGUAGES:
        raise ValueError(
            f"{label_column} has more than {MAX_LANGUAGES} different labels"
        )

    planes = np.zeros(((len(profiles) + 7) // 8, 2**_SLOT_BITS), np.uint8)
    fill_ratios = np.zeros(len(profiles))
    for index, hashes in enumerate(profiles["grams"]):
        slots = np.union1d(*_get_filter_slots(hashes.values.to_numpy().view(np.uint64)))
        planes[index // 8, slots] |= 1 << index % 8
        fill_ratios[index] = len(slots) / 2**_SLOT_BITS
    return LanguageFilters(profiles["lang"].to_pylist(), planes, fill_ratios**2)


def identify_languages(
    docs: DataFrame, filters: LanguageFilters, text_column: str = "text"
) -> DataFrame:
    """Add ``lang_pred`` and a ``score`` from 0 to 1, based only on each document's full text.

    Ties resolve to the first label in sort order. If the text has no letters or the filters have
    no languages, the result is ``und`` with score 0.
    """
    prediction = apply_row_udf(
        filters.identify, "lang_pred string, score double", text_or_empty(text_column)
    )
    return with_struct_fields(docs, prediction, ["lang_pred", "score"])


def filter_known_languages(
    docs: DataFrame,
    filters: LanguageFilters,
    text_column: str = "text",
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Add the same columns as ``identify_languages`` and drop documents in unknown languages."""
    is_known = (col("lang_pred") != UNDETERMINED) & (col("score") >= min_score)

    def predict_language(text: str) -> tuple[str, float]:
        return (
            (UNDETERMINED, 0.0) if filters.is_foreign(text) else filters.identify(text)
        )

    prediction = apply_row_udf(
        predict_language, "lang_pred string, score double", text_or_empty(text_column)
    )
    return with_struct_fields(docs, prediction, ["lang_pred", "score"]).filter(is_known)
