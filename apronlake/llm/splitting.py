"""Pre-tokenization: split text into the words that byte-level BPE encodes separately."""

import re
from collections.abc import Callable

import regex

# The pre-tokenization pattern used by common byte-level BPE vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_CHARACTER_CLASS = re.compile(r"\[.+?\]|\\p\{\w+\}|\\[sS]")
_NON_BMP_CHARACTER = re.compile("[\U00010000-\U0010ffff]")


def make_word_splitter(pattern: str = SPLIT_PATTERN) -> Callable[[str], list[str]]:
    """Return a function that finds all matches of ``pattern``, equivalent to ``regex.findall``.

    The standard ``re`` module is three times as fast but lacks Unicode property classes. For the
    default pattern they are expanded to code point ranges, which ``re`` can match by table lookup
    within the Basic Multilingual Plane (BMP).
    """
    regex_findall = regex.compile(pattern).findall
    if pattern != SPLIT_PATTERN:
        return regex_findall
    bmp_findall = re.compile(
        _CHARACTER_CLASS.sub(_to_code_point_ranges, pattern)
    ).findall
    return lambda text: (
        regex_findall(text) if _NON_BMP_CHARACTER.search(text) else bmp_findall(text)
    )


def _to_code_point_ranges(character_class: re.Match) -> str:
    runs = regex.finditer(f"{character_class[0]}+", "".join(map(chr, range(0x10000))))
    ranges = "".join(rf"\u{run.start():04x}-\u{run.end() - 1:04x}" for run in runs)
    return f"[{ranges}]"
