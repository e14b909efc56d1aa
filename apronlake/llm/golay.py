"""Fuzzy hashing of 23-bit words using the binary Golay code.

The code is perfect: every word is within Hamming distance 3 of exactly one of its 4,096 codewords.
Two words that differ in one bit are therefore both within distance 4 of each other's nearest
codeword, and at most six codewords are within that distance of any word.
"""

from functools import cache, reduce
from itertools import combinations
from operator import add

from pyspark.sql import Column
from pyspark.sql.functions import bit_count, shiftleft, shiftright, transform

from apronlake.llm.columns import large_literal

WORD_BITS = 23
CHECK_BITS = 11

# The generator polynomial x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR_POLYNOMIAL = 0b110001110101


def _syndrome(word: int) -> int:
    """Return ``word`` modulo the generator polynomial, which is zero for a codeword."""
    while word >> CHECK_BITS:
        word ^= _GENERATOR_POLYNOMIAL << (word.bit_length() - CHECK_BITS - 1)
    return word


@cache
def _build_syndrome_table() -> list[list[int]]:
    """Map each syndrome to the data bits of its error patterns of weight <= 4, in weight order."""
    table = [[] for _ in range(2**CHECK_BITS)]
    for weight in range(5):
        for bits in combinations(range(WORD_BITS), weight):
            error = sum(1 << bit for bit in bits)
            table[_syndrome(error)].append(error >> CHECK_BITS)
    return table


def nearby_codewords(word: Column) -> Column:
    """Return 12-bit indices of codewords within Hamming distance 4 of ``word``, nearest first."""

    def get_syndrome_bit(position: int) -> Column:
        mask = sum(
            1 << bit for bit in range(WORD_BITS) if _syndrome(1 << bit) >> position & 1
        )
        return shiftleft(bit_count(word.bitwiseAND(mask)) % 2, position)

    syndrome = reduce(add, map(get_syndrome_bit, range(CHECK_BITS)))
    errors = large_literal(_build_syndrome_table(), "array<array<int>>")[syndrome]
    return transform(
        errors, lambda error: shiftright(word, CHECK_BITS).bitwiseXOR(error)
    )
