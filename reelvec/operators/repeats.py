"""Find rows with repeated keys without moving the others.

Vectors make up nearly all of a table's size, and few of its keys are repeated. So
keys are counted first, by themselves. Rows whose key occurs once stay where they
are read, and only the rest is shuffled to choose among repeats.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_PLACES = 1 << 26  # bits of the broadcast set: at most a million rows of 64, whatever the number of repeats


def choose_among_repeats(rows: DataFrame, key: Sequence[str], choose: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``choose`` applied to the rows with a repeated ``key``; all others are kept as they are.

    The two are told apart by a hash of the key. A few rows that only share the hash of a
    repeated key are moved too, so ``choose`` must keep a row that is alone. Nulls in a
    key are equal to each other.
    """
    place = F.pmod(F.xxhash64(*key), F.lit(_PLACES))
    word, bit = F.shiftright(place, 6), place.bitwiseAND(F.lit(63)).cast("int")
    repeated = rows.groupBy(*key).agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    places = F.broadcast(repeated.select(word.alias("word"), bit.alias("bit")).groupBy("word").agg(
        F.bit_or(F.expr("shiftleft(1L, bit)")).alias("bits")))
    among = (word == places["word"]) & (F.getbit(places["bits"], bit) == 1)
    return rows.join(places, among, "left_anti").unionByName(choose(rows.join(places, among, "left_semi")))
