"""Remove passages that also occur in a document with a smaller id, using seed-and-extend matching.

1. Winnowing selects a seed from every window of words: the shorter n-gram with the minimum hash.
   Equal windows select equal seeds and adjacent windows usually share one, so few are shuffled.
2. Each occurrence of a seed is joined to the earliest one, its source. However many documents
   share a passage, each is compared with only one other, avoiding an all-pairs comparison.
3. Matches are extended word by word in both directions; those at least a window long are repeats.
4. Two later documents may have a longer match with each other than with the source. Windows around
   such seeds that no repeat covers are compared by 128-bit digest, so no repeat is missed.

When a passage repeats within a document, only its first occurrence is matched, and the result is
applied to the others.
"""

from functools import partial

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    collect_set,
    count,
    floor,
    inline,
    struct,
    substring,
    when,
)
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from apronlake.llm.batches import apply_row_udf
from apronlake.llm.columns import with_struct_fields, text_or_empty, unique_column_name
from apronlake.operators.frames import join_lookup
from apronlake.sources.scratch import IterationStore

WINDOW_WORDS = 50

# Rows that share an id are distinguished by a hash of their text.
_DOCUMENT_KEYS = ["id", "variant"]

# An anchor is a seed at word position ``at``, selected by the windows that start at ``first``
# through ``last``. Together those windows cover the bytes from ``byte_start`` to ``byte_end``.
_ANCHOR_POSITION_COLUMNS = ["at", "first", "last", "byte_start", "byte_end"]
_ANCHORS_SCHEMA = "seed array<long>, " + ", ".join(
    f"{name} array<int>" for name in _ANCHOR_POSITION_COLUMNS
)

# Seeds within a segment of this many words share one source passage.
_SEGMENT_WORDS = 1024

_POSITION_MASK = np.uint64(2**32 - 1)


def remove_repeated_passages(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    window_words: int = WINDOW_WORDS,
) -> DataFrame:
    """Remove every word covered by a window that also occurs in a document with a smaller id.

    Replaces the text column and adds ``n_words`` (before removal) and ``n_removed``. Windows are
    matched against the original input. Remaining text keeps its whitespace, and text with nothing
    to remove, including null, is unchanged. Rows that share an id are not deduplicated against each
    other, and rows with a null id are excluded from matching.
    """
    seed_words = max(1, window_words * 2 // 5)
    weights = (
        np.random.default_rng(0).integers(2**63, size=seed_words, dtype=np.uint64) * 2
        + 1
    )
    text = text_or_empty(text_column).cast("binary")
    doc_keys = [col(id_column), F.hash(text)]
    texts = (
        docs.select(*doc_keys, text)
        .toDF(*_DOCUMENT_KEYS, "text")
        .filter("id IS NOT NULL")
    )

    temp_cols = [
        unique_column_name(docs, name) for name in ("cut_id", "cut_variant", "cuts")
    ]
    cuts = (
        _find_repeated_ranges(texts, window_words, weights)
        .groupBy(*_DOCUMENT_KEYS)
        .agg(collect_set(array("start", "end")))
        .toDF(*temp_cols)
    )
    joined = docs.join(
        cuts, [key == col(name) for key, name in zip(doc_keys, temp_cols)], "left"
    )
    remove_ranges = partial(_remove_ranges, window_words, weights)
    result_schema = f"`{text_column}` string, n_words long, n_removed long"
    result = apply_row_udf(
        remove_ranges, result_schema, col(text_column).cast("binary"), temp_cols[-1]
    )
    deduped = with_struct_fields(joined, result, [text_column, "n_words", "n_removed"])
    return deduped.drop(*temp_cols)


def _find_repeated_ranges(
    texts: DataFrame, window_words: int, weights: np.ndarray
) -> DataFrame:
    """Return word ranges, ``start`` to ``end``, that together cover all repeated windows."""
    store = IterationStore(texts.sparkSession, "repeats")
    winnowed = apply_row_udf(
        partial(_get_distinct_anchors, window_words, weights), _ANCHORS_SCHEMA, "text"
    )
    fields = ["seed", *_ANCHOR_POSITION_COLUMNS]
    anchors = store.save(
        with_struct_fields(texts, winnowed, fields).select(
            *_DOCUMENT_KEYS, inline(arrays_zip(*fields))
        )
    )

    ranges_schema = "array<struct<start: int, end: int, digest: binary>>"
    extended = apply_row_udf(
        partial(_find_maximal_repeats, window_words), ranges_schema, "text", "matches"
    )
    matched = texts.join(
        _join_source_passages(store.save(_build_seed_chains(anchors)), texts),
        _DOCUMENT_KEYS,
    )
    ranges = store.save(matched.select(*_DOCUMENT_KEYS, inline(extended)))

    unresolved = ranges.filter("digest IS NOT NULL")
    earliest = unresolved.groupBy("digest").agg(F.min("id").alias("earliest"))
    repeats = (
        join_lookup(unresolved, earliest, ["digest"])
        .filter("id > earliest")
        .drop("earliest")
    )
    return ranges.filter("digest IS NULL").unionByName(repeats)


def _build_seed_chains(anchors: DataFrame) -> DataFrame:
    """Group each document's shared seeds by source and by offset relative to that source.

    A seed is marked ``contested`` if it has three or more occurrences, since another occurrence
    may give a longer match than the source.
    """
    sources = (
        anchors.groupBy("seed")
        .agg(
            F.min(struct(*_DOCUMENT_KEYS, *_ANCHOR_POSITION_COLUMNS)).alias("source"),
            F.max("id").alias("latest"),
            (count("*") > 2).alias("contested"),
        )
        .filter("latest > source.id")
    )
    source = col("source")
    later_occurrences = join_lookup(
        anchors.drop("byte_start", "byte_end"), sources, ["seed"]
    ).filter("id > source.id OR variant != source.variant OR at != source.at")
    return later_occurrences.groupBy(
        *_DOCUMENT_KEYS,
        source["id"].alias("source_id"),
        source["variant"].alias("source_variant"),
        (col("at") - source["at"]).alias("shift"),
        floor(col("at") / _SEGMENT_WORDS).alias("stretch"),
    ).agg(
        F.min(source["first"]).alias("word_start"),
        F.min(source["byte_start"]).alias("byte_start"),
        F.max(source["byte_end"]).alias("byte_end"),
        collect_set("at").alias("seeds"),
        collect_set(when(col("contested"), array("first", "last"))).alias("contested"),
    )


def _join_source_passages(chains: DataFrame, texts: DataFrame) -> DataFrame:
    """Join seed chains to the source passages to extend them against, grouped by document.

    ``offset`` is the word position at which the passage aligns with the document. The passage is
    null when the source has the same id as the document.
    """
    start = col("byte_start")
    end = col("byte_end")
    passage = substring("text", start + 1, end - start).cast("string")
    source_keys = ["source_id", "source_variant"]
    match = struct(
        (col("word_start") + col("shift")).alias("offset"),
        when(col("id") > col("source_id"), passage).alias("passage"),
        "seeds",
        "contested",
    )
    passages = chains.join(texts.toDF(*source_keys, "text"), source_keys)
    return passages.groupBy(*_DOCUMENT_KEYS).agg(collect_set(match).alias("matches"))


def _get_word_offsets(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end byte offsets of the words as two arrays."""
    codes = np.frombuffer(b" %b " % text, np.uint8)
    is_whitespace = (codes == 32) | ((codes >= 9) & (codes <= 13))
    boundaries = np.flatnonzero(is_whitespace[1:] != is_whitespace[:-1])
    return boundaries[::2], boundaries[1::2]


def _winnow(window_words: int, weights: np.ndarray, text: bytes) -> tuple | None:
    """Return a text's anchors as column arrays. A seed hash is a weighted sum of word hashes."""
    words = text.split()
    num_windows = len(words) - window_words + 1
    if num_windows < 1:
        return None
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    seeds = np.correlate(hashes, weights)

    # Pack the position into the low bits so min() finds each window's leftmost minimum-hash seed.
    packed = seeds & ~_POSITION_MASK | np.arange(len(seeds), dtype=np.uint64)
    selected = (
        sliding_window_view(packed, num_windows).min(axis=0) & _POSITION_MASK
    ).astype(np.int64)
    changes = np.flatnonzero(selected[1:] != selected[:-1])
    first = np.append(0, changes + 1)
    last = np.append(changes, num_windows - 1)

    starts, ends = _get_word_offsets(text)
    positions = (
        selected[first],
        first,
        last,
        starts[first],
        ends[last + window_words - 1],
    )
    return seeds[selected[first]].view(np.int64), *np.array(positions, np.int32)


def _find_first_occurrences(text: bytes, anchors: tuple) -> np.ndarray:
    """Map each anchor to the index of the first anchor whose windows cover identical bytes."""
    seeds, *_, starts, ends = anchors
    if len(set(seeds.tolist())) == len(seeds):
        return np.arange(len(seeds))
    seen = {}
    spans = enumerate(zip(starts.tolist(), ends.tolist()))
    return np.array([seen.setdefault(text[start:end], i) for i, (start, end) in spans])


def _get_distinct_anchors(
    window_words: int, weights: np.ndarray, text: bytes
) -> tuple | None:
    if (anchors := _winnow(window_words, weights, text)) is None:
        return None
    first_indices = _find_first_occurrences(text, anchors)
    is_first = first_indices == np.arange(len(first_indices))
    return tuple(column[is_first] for column in anchors)


def _find_maximal_repeats(
    window_words: int, text: bytes, matches: list[dict]
) -> list[tuple]:
    """Return a document's maximal repeats, plus uncovered ``contested`` windows with digests."""
    words = text.split()
    unresolved = np.zeros(len(words), bool)
    repeats = []
    for match in matches:
        for first, last in match["contested"]:
            unresolved[first : last + 1] = True
        if match["passage"]:
            passage = match["passage"].encode().split()
            ranges = _extend_seeds(words, passage, match["offset"], match["seeds"])
            repeats += [
                (start, end, None)
                for start, end in ranges
                if end - start >= window_words
            ]

    for start, end, _ in repeats:
        unresolved[start : end - window_words + 1] = False
    windows = [
        (start, start + window_words) for start in np.flatnonzero(unresolved).tolist()
    ]
    return repeats + [
        (a, b, xxh3_128_digest(b" ".join(words[a:b]))) for a, b in windows
    ]


def _extend_seeds(
    words: list[bytes], passage: list[bytes], offset: int, seeds: list[int]
) -> list[tuple[int, int]]:
    """Extend each seed left and right up to the first mismatch with the source passage."""
    start = max(offset, 0)
    end = min(offset + len(passage), len(words))
    doc_words = words[start:end]
    source_words = passage[start - offset : end - offset]
    if doc_words == source_words:
        return [(start, end)]
    mismatches = [
        i for i, (a, b) in enumerate(zip(doc_words, source_words), start) if a != b
    ]
    bounds = [start - 1, *mismatches, end]
    return [
        (bounds[right - 1] + 1, bounds[right])
        for right in set(np.searchsorted(bounds, seeds))
    ]


def _remove_ranges(
    window_words: int,
    weights: np.ndarray,
    text: bytes | None,
    cuts: list[list[int]] | None,
) -> tuple[bytes | None, int, int]:
    starts, ends = _get_word_offsets(text or b"")
    if not cuts:
        return text, len(starts), 0
    is_repeated = np.zeros(len(starts) - window_words + 1, bool)
    for start, end in cuts:
        is_repeated[start : end - window_words + 1] = True
    if not is_repeated.all():
        _, _, first, last, _, _ = anchors = _winnow(window_words, weights, text)
        shifts = np.repeat(
            first - first[_find_first_occurrences(text, anchors)], last - first + 1
        )
        is_repeated = is_repeated[np.arange(len(is_repeated)) - shifts]
    keep_mask = ~sliding_window_view(
        np.pad(is_repeated, window_words - 1), len(starts)
    ).any(axis=0)

    # Each word is kept or removed together with its trailing whitespace.
    bounds = np.concatenate([[0], starts[1:], [len(text)]])
    remainder = np.frombuffer(text, np.uint8)[
        np.repeat(keep_mask, np.diff(bounds))
    ].tobytes()
    return (
        remainder if keep_mask[-1] else remainder.rstrip(),
        len(ends),
        int((~keep_mask).sum()),
    )
