"""Distinguish random strings from ordinary identifiers using two character-level Markov chains.

Counting and scoring are DataFrame operations. Only the transition counts are collected to the
driver, and their size is bounded by the alphabet.
"""

from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass
from math import log
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    concat_ws,
    crc32,
    elt,
    explode,
    format_string,
    get,
    initcap,
    instr,
    length,
    lit,
    lower,
    overlay,
    pmod,
    posexplode,
    regexp_extract_all,
    replace,
    rpad,
    sha1,
    split,
    substring,
    transform,
    translate,
    unhex,
    upper,
    when,
    xxhash64,
)

from apronlake.llm.columns import let, large_literal, text_or_empty
from apronlake.llm.sampling import bounded_sample
from apronlake.operators.frames import evaluate_once

_CHAR_CLASSES = (ascii_uppercase, ascii_lowercase, digits, "+/=_-")
ALPHABET = "".join(_CHAR_CLASSES)

SAMPLE_DOCUMENTS = 300

# State 0 is the start of a string or any character outside the alphabet.
_CLASS_OF_STATE = [
    "^",
    *(char_class for char_class in _CHAR_CLASSES for _ in char_class),
]
_NUM_STATES = len(_CLASS_OF_STATE)

# Interpolation weight of character-class transitions, the backoff for unseen character pairs.
_SMOOTHING = 0.1

# Words commonly used in source code identifiers.
_NAME_PARTS = """
    abstract access account adapter address amount application array async attribute authentication
    background balance base binary block buffer build button cache callback change channel check
    child class click client column command component configuration connection container context
    controller convert count create current customer database debug default delete dependency
    description development dialog directory display document download dynamic element empty enable
    environment equals error event exception execute export factory field file filter find first
    font format framework function generate get global graph group handler hash header height helper
    image implementation index info initialize input instance interface invalid item java job json
    key label language layout length level library link listener load local logger manager mapping
    max memory message method min model module name network next node null number object offset
    option order output override package parameter parse password path payment policy position
    process product project property provider proxy public query queue quick read record register
    remove repository request resource response result row schema search security server service
    session set size socket source start status storage stream string subject support switch system
    table target task template text thread timeout token transaction type update url user utility
    validate value version view visible web widget width window with worker wrapper write zone
""".split()


@dataclass(frozen=True)
class RandomnessModel:
    """Per-transition log-likelihood ratios of random strings versus ordinary identifiers."""

    log_ratios: list[float]

    def score(self, token: Column) -> Column:
        """Return a string's log-likelihood ratio in nats; positive if it looks random."""
        ratios = large_literal(self.log_ratios, "array<double>")
        return aggregate(
            _char_transitions(token), lit(0.0), lambda acc, i: acc + ratios[i]
        )


def _char_transitions(token: Column) -> Column:
    def to_bigrams(states: Column) -> Column:
        return transform(
            states,
            lambda state, i: coalesce(get(states, i - 1), lit(0)) * _NUM_STATES + state,
        )

    return let(
        transform(split(token, ""), lambda char: instr(lit(ALPHABET), char)), to_bigrams
    )


def fit_randomness_model(samples: DataFrame) -> RandomnessModel:
    """Fit both Markov chains on ``(value, is_random)`` rows, ignoring rows that contain a null."""
    counts = (
        samples.filter("is_random IS NOT NULL AND value != ''")
        .select(
            "is_random", explode(_char_transitions(col("value"))).alias("transition")
        )
        .groupBy("is_random", "transition")
        .count()
        .collect()
    )
    random_log_probs, ordinary_log_probs = (
        _log_likelihoods(
            {transition: n for label, transition, n in counts if label == is_random}
        )
        for is_random in (True, False)
    )
    return RandomnessModel(
        [round(a - b, 3) for a, b in zip(random_log_probs, ordinary_log_probs)]
    )


def _log_likelihoods(counts: Mapping[int, int]) -> list[float]:
    state_totals = Counter()
    class_totals = Counter()
    class_pair_counts = Counter()
    for transition, count in counts.items():
        state, next_state = divmod(transition, _NUM_STATES)
        state_totals[state] += count
        class_totals[_CLASS_OF_STATE[state]] += count
        class_pair_counts[_CLASS_OF_STATE[state], _CLASS_OF_STATE[next_state]] += count

    def estimate_likelihood(transition: int) -> float:
        state, next_state = divmod(transition, _NUM_STATES)
        source = _CLASS_OF_STATE[state]
        target = _CLASS_OF_STATE[next_state]
        class_prob = (class_pair_counts[source, target] + 1) / (
            class_totals[source] + len(_CHAR_CLASSES) + 1
        )
        backoff_prob = class_prob / len(target)
        char_prob = (counts.get(transition, 0) + backoff_prob) / (
            state_totals[state] + 1
        )
        return (1 - _SMOOTHING) * char_prob + _SMOOTHING * backoff_prob

    return [
        log(estimate_likelihood(transition)) for transition in range(_NUM_STATES**2)
    ]


def generate_labelled_samples(
    docs: DataFrame, text_column: str = "text", sample_size: int = SAMPLE_DOCUMENTS
) -> DataFrame:
    """Generate synthetic ``(value, is_random)`` rows for training without labelled secrets.

    Negative samples are words from at most ``sample_size`` documents, identifiers built from those
    words and programming terms in common naming styles, and dates and other formatted numbers.
    Positive samples are hash digests in common encodings.
    """
    texts = bounded_sample(
        docs.select(text_or_empty(text_column).alias("text")), sample_size
    )
    text_words = explode(regexp_extract_all("text", lit(r"(?<!\S)[A-Za-z][a-z]+\b"), 0))
    name_parts = large_literal(_NAME_PARTS, "array<string>")

    def pick_part(*seed: Column) -> Column:
        return name_parts[pmod(F.hash(*seed), lit(len(_NAME_PARTS)))]

    word, seed = col("word"), col("seed")
    corpus_seeds = (
        texts.select(text_words.alias("word")).distinct().withColumn("seed", word)
    )
    builtin_seeds = docs.sparkSession.range(20 * len(_NAME_PARTS)).select(
        pick_part(col("id")).alias("word"), col("id").cast("string").alias("seed")
    )
    suffix = when(F.hash(seed) % 4 == 0, pmod(xxhash64(seed), lit(2100)).cast("string"))
    phrase = concat_ws(" ", pick_part(seed), lower(word), pick_part(seed, word), suffix)
    seeds = evaluate_once(
        corpus_seeds.unionByName(builtin_seeds), phrase=phrase, digest=sha1(seed)
    )
    negatives = (
        _random_choice(_name_variants(col("phrase"))),
        _random_choice(_number_variants(word, seed)),
        word,
    )
    values = array(_random_choice(_encodings(col("digest"))), *negatives)
    return seeds.select(posexplode(values)).selectExpr(
        "col AS value", "pos = 0 AS is_random"
    )


def _random_choice(choices: list[Column]) -> Column:
    return elt((crc32("seed") % len(choices) + 1).cast("int"), *choices)


def _name_variants(phrase: Column) -> list[Column]:
    joined = [replace(phrase, lit(" "), lit(sep)) for sep in ("_", "-", "/", "")]
    pascal = replace(initcap(phrase), lit(" "))
    camel = overlay(pascal, substring(phrase, 1, 1), 1)
    padded_variants = [rpad("word", 12, pad_char) for pad_char in "-=_/+"]
    padded = elt(length(phrase) % len(padded_variants) + 1, *padded_variants)
    return [*joined, pascal, camel, upper(joined[0]), upper(joined[-1]), padded]


def _number_variants(word: Column, seed: Column) -> list[Column]:
    numbers = [
        pmod(F.hash(seed, lit(limit)), lit(limit)) for limit in (10_000, 100, 32, 24)
    ]
    formats = [
        "%04d-%02d-%02dT%02d",
        "%04d/%02d/%02d",
        "%04d%02d%02d_%02d",
        "+%d-%d-%d",
        "%d-%d-%d",
    ]
    prefixed = [
        format_string(fmt, word, *numbers[1:3]) for fmt in ("%s%d_%d-%1$s", "%s-%d")
    ]
    return [*(format_string(fmt, *numbers) for fmt in formats), *prefixed]


def _encodings(hex_digest: Column) -> list[Column]:
    base64 = F.base64(unhex(hex_digest))
    alphanumeric = translate(base64, "+/=", "")
    case_variants = [upper(hex_digest), upper(alphanumeric), lower(alphanumeric)]
    return [
        hex_digest,
        base64,
        translate(base64, "+/=", "-_"),
        alphanumeric,
        *case_variants,
    ]
