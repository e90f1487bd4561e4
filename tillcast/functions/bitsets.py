"""Integer bitsets stored as 64-bit words.

Grouping by :func:`word_index` and aggregating :func:`bit_mask` with ``bit_or`` stores an exact set of store ids or days
in up to 64 times fewer rows than ``distinct``, and never in more. Like a sum, it is partially aggregated before the
shuffle.
"""

from pyspark.sql import Column
from pyspark.sql.functions import bit_count, call_function, lit, shiftright


def word_index(value: Column) -> Column:
    """Return the index of the 64-bit word that contains the value's bit."""
    return shiftright(value, 6)


def bit_mask(value: Column) -> Column:
    """Return a 64-bit mask with only the value's bit set."""
    return call_function("shiftleft", lit(1).cast("long"), _bit_offset(value))


def rank_in_word(word: Column, value: Column) -> Column:
    """Count the set bits in ``word`` at or below the value's bit offset."""
    return bit_count(call_function("shiftleft", word, 63 - _bit_offset(value)))


def _bit_offset(value: Column) -> Column:
    return value.bitwiseAND(63).cast("int")
