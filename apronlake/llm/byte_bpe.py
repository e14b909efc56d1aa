"""Byte-level BPE as Spark expressions that apply ranked merges to the bytes of distinct words.

A merge only creates pairs of higher rank, so a word can be encoded by finding the tokens that
occur in it and applying each of their merges once, in rank order.

Joining every word to a table of encoded words would shuffle the corpus twice. Instead, common
words are encoded once and broadcast, and each document's remaining distinct words are encoded
map-side with the same expression. Python only handles pre-tokenization and word lookups.
"""

from base64 import b64decode, b64encode
from collections.abc import Mapping
from itertools import pairwise
from pathlib import Path
from zlib import crc32

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    array_union,
    coalesce,
    col,
    concat,
    concat_ws,
    desc,
    explode,
    flatten,
    from_json,
    get,
    least,
    lit,
    overlay,
    replace,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from apronlake.llm.batches import apply_row_udf
from apronlake.llm.columns import with_struct_fields, let, large_literal, text_or_empty
from apronlake.llm.sampling import sample_by_hash
from apronlake.llm.splitting import SPLIT_PATTERN, make_word_splitter

# Limits on the number and length of words in the broadcast table.
MAX_COMMON_WORDS = 500_000
_MAX_COMMON_WORD_CHARS = 40

# Approximate number of documents sampled to estimate word frequencies.
SAMPLE_DOCUMENTS = 30_000

# Spark map lookups are linear scans, so the rank map is split into this many hash buckets.
_NUM_BUCKETS = 65_521

# The four-byte prefix at an offset in a word bounds the length of any token that starts there.
_HEAD_DIGITS = 8

# Very long words are scanned for tokens in blocks to bound memory usage.
_BLOCK_DIGITS = 20_000

# During merging, each token is represented by one character: Latin-1 for a single byte, and code
# point rank + this offset for a merged token. Each merge is then a plain string replacement.
_MERGED_SYMBOLS = 0x10000


class Vocabulary:
    """A BPE vocabulary of token ranks and the lower-ranked pair each token is merged from."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks = dict(ranks)
        self.pattern = pattern
        self._merges = [{} for _ in range(_NUM_BUCKETS)]
        self._longest = [_HEAD_DIGITS - 2] * _NUM_BUCKETS
        for token in (token for token in ranks if len(token) > 1):
            key = token.hex().upper()
            merge = (token, *self._halves(token))
            self._merges[crc32(key.encode()) % _NUM_BUCKETS][key] = "".join(
                map(self._symbol, merge)
            )
            prefix_bucket = crc32(key[:_HEAD_DIGITS].encode()) % _NUM_BUCKETS
            self._longest[prefix_bucket] = max(self._longest[prefix_bucket], len(key))

    @classmethod
    def from_rank_file(cls, path: str, pattern: str = SPLIT_PATTERN) -> "Vocabulary":
        """Load a vocabulary from a file with one base64-encoded token and its rank per line."""
        lines = map(bytes.split, Path(path).read_bytes().splitlines())
        return cls({b64decode(token): int(rank) for token, rank in lines}, pattern)

    def _symbol(self, token: bytes) -> str:
        return chr(token[0] if len(token) == 1 else _MERGED_SYMBOLS + self.ranks[token])

    def _halves(self, token: bytes) -> list[bytes]:
        """Recover the merge pair for ``token`` by applying lower-ranked merges to its bytes."""
        token_rank = self.ranks[token]
        parts = [bytes([byte]) for byte in token]
        while len(parts) > 2:
            pair_ranks = [
                self.ranks.get(left + right, token_rank)
                for left, right in pairwise(parts)
            ]
            if min(pair_ranks) >= token_rank:
                raise ValueError(f"no merges of lower rank lead to the token {token!r}")
            i = pair_ranks.index(min(pair_ranks))
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def encode_word(self, word: Column) -> Column:
        """Encode a non-empty word, given as a binary column, into token ids."""
        byte_ids = large_literal(
            [self.ranks[bytes([byte])] for byte in range(256)], "array<int>"
        )

        def apply_merge(symbols: Column, merge: Column) -> Column:
            return replace(symbols, substring(merge, 2, 2), substring(merge, 1, 1))

        def to_token_id(symbol: Column) -> Column:
            return coalesce(
                get(byte_ids, F.ascii(symbol)), F.ascii(symbol) - _MERGED_SYMBOLS
            )

        merges = let(F.hex(word).cast("binary"), self._ranked_merges)
        merged_symbols = aggregate(merges, F.decode(word, "ISO-8859-1"), apply_merge)
        return transform(F.split(merged_symbols, ""), to_token_id)

    def _ranked_merges(self, hex_word: Column) -> Column:
        """Return the (token, left, right) merge for each token in a hex-encoded word, by rank."""
        rank_map = large_literal(
            [bucket or None for bucket in self._merges], "array<map<string, string>>"
        )
        rank_map = rank_map.cast("array<map<binary, string>>")
        max_lengths = large_literal(self._longest, "array<int>")

        def get_search_span(start: Column) -> Column:
            prefix_bucket = (
                F.crc32(substring(hex_word, start, _HEAD_DIGITS)) % _NUM_BUCKETS
            )
            return substring(hex_word, start, max_lengths[prefix_bucket])

        def find_prefix_merges(span: Column) -> Column:
            def lookup_merge(length: Column) -> Column:
                key = substring(span, 1, length)
                return rank_map[F.crc32(key) % _NUM_BUCKETS][key]

            return transform(sequence(lit(4), F.length(span), lit(2)), lookup_merge)

        def scan_block(acc: Column, offset: Column) -> Column:
            starts = sequence(
                offset, least(offset + _BLOCK_DIGITS - 1, last_start), lit(2)
            )
            spans = transform(starts, get_search_span)
            return array_union(acc, flatten(transform(spans, find_prefix_merges)))

        last_start = F.length(hex_word) - 3
        offsets = sequence(lit(1), last_start, lit(_BLOCK_DIGITS))
        merges = array_compact(
            aggregate(offsets, array().cast("array<string>"), scan_block)
        )
        return when(F.length(hex_word) > 2, sort_array(merges)).otherwise(array())

    def decode(self, ids: Column) -> Column:
        """Decode an array of token ids into bytes, skipping null and unknown ids."""
        tokens = [None] * (max(self.ranks.values()) + 1)
        for token, rank in self.ranks.items():
            tokens[rank] = b64encode(token).decode()

        # Only strings can be concatenated in one pass. The casts preserve the raw bytes.
        id_to_token = large_literal(tokens, "array<binary>").cast("array<string>")
        return array_join(transform(ids, lambda rank: get(id_to_token, rank)), "").cast(
            "binary"
        )


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    text_column: str = "text",
    common_words: int = MAX_COMMON_WORDS,
    sample_documents: int = SAMPLE_DOCUMENTS,
) -> DataFrame:
    """Tokenize each full text into an ``ids`` column. Null or empty text yields an empty array.

    ``common_words`` and ``sample_documents`` only affect which words are precomputed, not the ids.
    """
    sc = docs.sparkSession.sparkContext
    split = make_word_splitter(vocabulary.pattern)

    def encode_as_string(word: Column) -> Column:
        """Encode a word as comma-prefixed ids. Strings concatenate much faster than arrays."""
        return concat_ws(
            ",", lit(""), vocabulary.encode_word(word).cast("array<string>")
        )

    sample = sample_by_hash(
        docs.select(text_or_empty(text_column).alias("text")), sample_documents
    )
    words = sample.select(
        explode(apply_row_udf(split, "array<string>", "text")).alias("word")
    )
    counts = (
        words.filter(F.length("word") <= _MAX_COMMON_WORD_CHARS).groupBy("word").count()
    )
    encoded = (
        counts.filter("count > 1")
        .orderBy(desc("count"), "word")
        .limit(common_words)
        .repartition(sc.defaultParallelism)
        .select("word", encode_as_string(col("word").cast("binary")).alias("ids"))
    )
    broadcast_table = sc.broadcast(encoded.toArrow())
    word_cache = {}

    def build_template(text: str) -> tuple[str, list[int], list[str]]:
        """Encode cached words, leaving a placeholder for each cache miss.

        Return the template, each placeholder's index into the uncached words, and those words.
        """
        if not word_cache:
            word_cache.update(
                zip(*(column.to_numpy() for column in broadcast_table.value.columns))
            )
        lookup, indices, misses = word_cache.get, [], {}

        def add_placeholder(word: str) -> str:
            indices.append(misses.setdefault(word, len(misses)))
            return " "

        return (
            "".join([lookup(word) or add_placeholder(word) for word in split(text)]),
            indices,
            list(misses),
        )

    def render_template(template: Column) -> Column:
        def fill_placeholders(encoded_misses: Column) -> Column:
            def append_ids(segment: Column, index: Column) -> Column:
                return concat_ws("", segment, get(encoded_misses, index))

            segments = zip_with(
                F.split(template["ids"], " "), template["fillers"], append_ids
            )
            return array_join(segments, "")

        return let(transform(template["others"], encode_as_string), fill_placeholders)

    template_schema = "ids string, fillers array<int>, others array<binary>"
    id_string = let(
        apply_row_udf(build_template, template_schema, text_or_empty(text_column)),
        render_template,
    )
    ids = from_json(concat(overlay(id_string, lit("["), 1), lit("]")), "array<int>")
    return with_struct_fields(docs, struct(ids.alias("ids")), ["ids"])
