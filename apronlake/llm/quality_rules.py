"""Remove lines that fail quality rules, then evaluate each document by how much was removed."""

import re
from collections import Counter
from dataclasses import dataclass
from operator import eq

import numpy as np
from pyspark.sql import DataFrame

from apronlake.llm.batches import apply_row_udf
from apronlake.llm.columns import with_struct_fields, text_or_empty

# Characters that are rare in prose and common in markup and spam.
SYMBOLS = b"#*$%&|<>"

# Sentence-ending punctuation and menu item separators.
_SENTENCE_ENDS = tuple(char.encode() for char in ".!?…:;\"'”’»)。！？؟।")
_MENU_SEPARATORS = frozenset(char.encode() for char in "|>»›•·/")

# Lower-case phrases found in navigation links, buttons and boilerplate site notices.
_NAVIGATION = re.compile(
    rb"\W*(skip to( main)? content|back to top|read more|click here|home|(main )?menu|search"
    rb"|(log|sign) ?(in|out|up)|(next|previous)( page| post)?|share( this)?|contact us)\W*"
)
_NOTICES = (
    b"all rights reserved",
    b"cookie policy",
    b"enable javascript",
    b"licensed under",
    b"lorem ipsum",
    b"privacy policy",
    b"released under the",
    b"subscribe to our",
    b"terms of service",
    b"terms of use",
    b"use cookies",
    b"uses cookies",
    "©".encode(),
)
_NOTICE = re.compile(b"|".join(_NOTICES))

_RESULT_FIELDS = {
    "n_words": "long",
    "word_chars": "long",
    "n_symbols": "long",
    "n_dup_lines": "long",
    "n_repeat_words": "long",
    "base_failed": "boolean",
    "kept": "boolean",
    "lost_share": "double",
    "removed_lines": "map<string, long>",
    "clean_text": "string",
}

# Bytes excluded when counting word characters: whitespace and UTF-8 continuation bytes.
_NON_WORD_BYTES = b" \t\n\v\f\r" + bytes(range(0x80, 0xC0))


@dataclass(frozen=True)
class QualityRules:
    """Line-level and document-level quality thresholds."""

    # A line is a fragment if it has fewer words than this and no sentence-ending punctuation.
    fragment_words: int = 8
    # Maximum number of symbols and double exclamation marks per word in a line.
    max_marks_per_word: float = 0.5
    # Maximum fraction of a line's words that are menu separators.
    max_separator_share: float = 0.15
    # Maximum fraction of a line's words that repeat the previous word.
    max_stutter_share: float = 0.5
    # Lines with more words than this count as prose even if they contain a notice phrase.
    notice_words: int = 25
    # Minimum document word count, and maximum percentage of words in repeated n-grams.
    min_words: int = 20
    max_repeated_percent: int = 30
    window_words: int = 8
    # Maximum fraction of a document's word characters that line filtering may remove.
    max_lost_share: float = 0.5

    def line_fault(self, line: bytes, words: list[bytes]) -> str | None:
        """Return the first rule that a non-blank line fails, or None if it passes them all."""
        if not _MENU_SEPARATORS.isdisjoint(words):
            num_separators = sum(word in _MENU_SEPARATORS for word in words)
            if num_separators > max(1, self.max_separator_share * len(words)):
                return "navigation"
        if len(words) <= self.notice_words:
            lowercase_line = line.lower()
            if _NAVIGATION.fullmatch(lowercase_line):
                return "navigation"
            if _NOTICE.search(lowercase_line):
                return "boilerplate"
        if sum(map(eq, words, words[1:])) > self.max_stutter_share * len(words):
            return "stutter"
        is_fragment = len(words) < self.fragment_words and not words[-1].endswith(
            _SENTENCE_ENDS
        )
        num_marks = _count_symbols(line) + line.count(b"!!")
        return (
            "punctuation"
            if is_fragment or num_marks > self.max_marks_per_word * len(words)
            else None
        )

    def judge(self, text: bytes) -> tuple:
        """Evaluate one document and return the column values that ``apply_quality_rules`` adds."""
        words = []
        clean_lines = []
        seen_lines = set()
        failure_counts = Counter()
        for line in text.split(b"\n"):
            failed_rule = None
            if line_words := line.split():
                failed_rule = (
                    "repeated"
                    if line in seen_lines
                    else self.line_fault(line, line_words)
                )
                seen_lines.add(line)
                words += line_words
            if failed_rule:
                failure_counts[failed_rule] += 1
            else:
                clean_lines.append(line)

        clean_text = b"\n".join(clean_lines)
        num_chars = _count_word_chars(text)
        removed_fraction = (
            1 - _count_word_chars(clean_text) / num_chars if failure_counts else 0.0
        )
        num_repeated = _count_repeated_words(words, self.window_words)
        base_failed = len(
            words
        ) < self.min_words or 100 * num_repeated > self.max_repeated_percent * len(
            words
        )
        passed = not base_failed and removed_fraction <= self.max_lost_share
        counts = (
            len(words),
            num_chars,
            _count_symbols(text),
            failure_counts["repeated"],
            num_repeated,
        )
        return (
            *counts,
            base_failed,
            passed,
            removed_fraction,
            sorted(failure_counts.items()),
            clean_text,
        )


def _count_symbols(text: bytes) -> int:
    return len(text) - len(text.translate(None, SYMBOLS))


def _count_word_chars(text: bytes) -> int:
    return len(text.translate(None, _NON_WORD_BYTES))


def _count_repeated_words(words: list[bytes], ngram_length: int) -> int:
    """Count the words covered by an n-gram that occurs more than once."""
    ngrams = list(zip(*(words[offset:] for offset in range(ngram_length))))
    if len(set(ngrams)) == len(ngrams):
        return 0
    counts = Counter(ngrams)
    is_repeated = [counts[ngram] > 1 for ngram in ngrams]
    return int(np.count_nonzero(np.convolve(is_repeated, np.ones(ngram_length, int))))


def apply_quality_rules(
    docs: DataFrame, rules: QualityRules = QualityRules(), text_column: str = "text"
) -> DataFrame:
    """Add the cleaned text, pass/fail flags and quality metrics.

    ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (duplicates of an earlier line) and
    ``n_repeat_words`` are computed on the full input text. ``base_failed`` flags text that is too
    short or too repetitive, including empty or null text.

    ``clean_text`` excludes duplicate lines and lines that fail the navigation, boilerplate, stutter
    or punctuation rule. ``removed_lines`` counts them by rule, and ``lost_share`` is the fraction
    of word characters removed. ``kept`` is true unless the document is ``base_failed`` or its
    ``lost_share`` exceeds ``rules.max_lost_share``.
    """
    result_schema = ", ".join(
        f"{name} {dtype}" for name, dtype in _RESULT_FIELDS.items()
    )
    result = apply_row_udf(
        rules.judge, result_schema, text_or_empty(text_column).cast("binary")
    )
    return with_struct_fields(docs, result, _RESULT_FIELDS)
