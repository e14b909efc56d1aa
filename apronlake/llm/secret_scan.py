"""Find and redact credentials using only built-in Spark functions and no shuffle.

Regexes detect well-known formats. Every other long token is scored by a ``RandomnessModel``.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_max,
    concat,
    get,
    lit,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from apronlake.llm.columns import with_struct_fields, let, prefix_sums, text_or_empty
from apronlake.llm.randomness import RandomnessModel

# Finding kinds, in tie-break order for spans with the same start. The last comes from the model.
PATTERN_KINDS = ("assign", "access", "hex")
KINDS = (*PATTERN_KINDS, "random")

# Patterns for assignments to credential keywords, access key ids, hex strings and long tokens.
_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
_MIN_VALUE_CHARS = 12
_ACCESS_KEY_PATTERN = "AKIA[A-Z0-9]{14,}"
_HEX_PATTERN = "[0-9a-f]{16,}"
_TOKEN_PATTERN = rf"(?<![\w+/=-])[\w+/=-]{{{_MIN_VALUE_CHARS},}}"

# Minimum log-likelihood ratio (random versus identifier, in nats) for a token to be reported.
MIN_LOG_RATIO = 10.0

REDACTED = "[SECRET]"

_SPANS_SCHEMA = (
    "array<struct<start: int, order: int, end: int, kind: string, match_start: int>>"
)


def find_secret_spans(
    text: Column,
    model: RandomnessModel,
    min_log_ratio: float = MIN_LOG_RATIO,
    whole_matches: bool = False,
) -> Column:
    """Return the secrets in a non-null text as ``(kind, start, end)``, sorted by start, then kind.

    Offsets are zero-based code points and ends are exclusive. An assignment's span covers only the
    value to redact; with ``whole_matches`` it starts at the credential keyword. Spans of different
    kinds may overlap, but model findings that duplicate a regex's secret or span are dropped.
    """

    def get_value_length(match: Column) -> Column:
        length = F.length(regexp_extract(match, _ASSIGNMENT_PATTERN, 2))
        return when(length >= _MIN_VALUE_CHARS, length)

    def get_length_if_random(token: Column) -> Column:
        return when(model.score(token) >= min_log_ratio, F.length(token))

    def deduplicate_spans(spans: Column) -> Column:
        def should_keep(span: Column, i: Column) -> Column:
            prev = get(spans, i - 1)
            is_duplicate = prev["start"].eqNullSafe(span["start"]) & (
                prev["end"] >= span["end"]
            )
            return (span["kind"] != "random") | ~is_duplicate

        return F.filter(spans, should_keep)

    def select_output_fields(span: Column) -> Column:
        return struct(*(span[name].alias(name) for name in ("kind", "start", "end")))

    assignment_text = when(text.contains("=") | text.contains(":"), text).otherwise("")
    findings = concat(
        _find_pattern_spans(
            "assign", assignment_text, _ASSIGNMENT_PATTERN, get_value_length
        ),
        _find_pattern_spans("access", text, _ACCESS_KEY_PATTERN, F.length),
        _find_pattern_spans("hex", text, _HEX_PATTERN, F.length),
        _find_pattern_spans("random", text, _TOKEN_PATTERN, get_length_if_random),
    )
    spans = let(sort_array(findings), deduplicate_spans)
    if whole_matches:
        match_spans = transform(
            spans, lambda span: span.withField("start", span["match_start"])
        )
        spans = let(sort_array(match_spans), deduplicate_spans)
    return transform(spans, select_output_fields)


def _find_pattern_spans(
    kind: str, text: Column, pattern: str, get_secret_length: Callable[[Column], Column]
) -> Column:
    """Return a span for each match of ``pattern`` that ends in a secret.

    ``get_secret_length`` returns the length of that secret, or null to skip the match. Spark does
    not expose match offsets, so they are computed as prefix sums of the match and gap lengths.
    """

    def build_spans(matches: Column, lengths: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        ends = prefix_sums(
            zip_with(gaps, matches, lambda a, b: F.length(a) + F.length(b))
        )

        def to_span(end: Column, i: Column) -> Column:
            length = lengths[i]
            match_start = end - F.length(matches[i])
            fields = struct(
                end - length, lit(KINDS.index(kind)), end, lit(kind), match_start
            )
            return when(length.isNotNull(), fields)

        spans = array_compact(transform(ends, to_span)).cast(_SPANS_SCHEMA)
        return when(array_max(lengths).isNotNull(), spans).otherwise(
            array().cast(_SPANS_SCHEMA)
        )

    def evaluate_matches(matches: Column) -> Column:
        lengths = transform(matches, lambda match: get_secret_length(match))
        return let(lengths, lambda lengths: build_spans(matches, lengths))

    return let(regexp_extract_all(text, lit(pattern), 0), evaluate_matches)


def scan_for_secrets(
    docs: DataFrame,
    model: RandomnessModel,
    text_column: str = "text",
    min_log_ratio: float = MIN_LOG_RATIO,
    whole_matches: bool = False,
) -> DataFrame:
    """Add a ``secrets`` column with ``find_secret_spans`` of the full text; empty for null text."""
    spans = find_secret_spans(
        text_or_empty(text_column), model, min_log_ratio, whole_matches
    )
    return with_struct_fields(docs, struct(spans.alias("secrets")), ["secrets"])


def redact(text: Column, spans: Column, replacement: str = REDACTED) -> Column:
    """Replace each run of overlapping or adjacent spans with a single ``replacement``.

    Text without spans is unchanged. Starts and ends are sorted independently, so the text from the
    n-th end to the next start is outside every span, regardless of overlap.
    """
    gap_starts = concat(array(lit(0)), sort_array(spans["end"]))
    gap_ends = concat(sort_array(spans["start"]), array(F.length(text)))
    gaps = F.filter(
        zip_with(
            gap_starts,
            gap_ends,
            lambda a, b: struct(a.alias("at"), (b - a).alias("length")),
        ),
        lambda gap, i: (gap["length"] > 0) | i.isin(lit(0), size(spans)),
    )

    def extract_gaps(chars: Column) -> Column:
        return transform(
            gaps,
            lambda gap: array_join(F.slice(chars, gap["at"] + 1, gap["length"]), ""),
        )

    redacted = array_join(let(split(text, ""), extract_gaps), replacement)
    return when(size(spans) > 0, redacted).otherwise(text)
