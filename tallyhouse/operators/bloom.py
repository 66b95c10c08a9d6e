"""A blocked Bloom filter, stored as a small table and applied with a broadcast join.

All bits of a key lie in one 64-bit word, as in Putze, Sanders and Singler, "Cache-, Hash- and
Space-Efficient Bloom Filters" (2007). Building the filter therefore takes one `bit_or` per word,
partially aggregated before the shuffle, and probing a row takes one lookup and one comparison.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.sources.scratch import checkpointed

WORD_BITS = 64
# Gives a false positive rate of about 0.5%.
BITS_PER_KEY = 16
# Caps the filter at 32 MB including word indices. Further keys raise the false positive rate.
MAX_WORDS = 2**21
# At two bits per key the false positive rate is 40%, so the filter is no longer worth a scan.
MAX_USEFUL_KEYS = MAX_WORDS * WORD_BITS // 2


@dataclass(frozen=True)
class BloomFilter:
    """A filter of `n_words` words, up to `n_probes` bits per key. `words` has the non-zero ones."""

    words: DataFrame
    n_words: int
    n_probes: int
    key_type: str

    @classmethod
    def of(cls, table: DataFrame, key: str, n_keys: int) -> BloomFilter:
        """Build a filter from the `key` column. `n_keys` is an estimate used only for sizing."""
        n_keys = max(n_keys, 1)
        n_words = min(math.ceil(n_keys * BITS_PER_KEY / WORD_BITS), MAX_WORDS)
        # Keys spread unevenly over words, so fewer probes are optimal than in a standard filter.
        n_probes = min(math.ceil(n_words * WORD_BITS / n_keys / 2), 6)
        masks = table.select(
            _word(key, n_words).alias("_word"), _bit_mask(key, n_probes).alias("own")
        )
        words = checkpointed(
            masks.groupBy("_word").agg(F.bit_or("own").alias("_set_bits"))
        )
        return cls(words, n_words, n_probes, _get_key_type(table, key))

    def split(self, df: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
        """Split `df` into rows whose key may be in the filter and rows whose key definitely is not.

        Neither output is shuffled. Null is treated as an ordinary key.
        """
        if (key_type := _get_key_type(df, key)) != self.key_type:
            raise ValueError(
                f"a key of {key_type} hashes differently from one of {self.key_type}"
            )
        join_condition = _word(key, self.n_words) == F.col("_word")
        probed = df.join(F.broadcast(self.words), join_condition, "left")
        mask = _bit_mask(key, self.n_probes)
        might_contain = F.col("_set_bits").bitwiseAND(mask).eqNullSafe(mask)
        helper_cols = self.words.columns
        return probed.filter(might_contain).drop(*helper_cols), probed.filter(
            ~might_contain
        ).drop(*helper_cols)


def _get_key_type(df: DataFrame, key: str) -> str:
    return df.schema[key].dataType.simpleString()


def _word(key: str, n_words: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(n_words))


def _bit_mask(key: str, n_probes: int) -> Column:
    """Build the key's bit mask, using six bits of a second hash for each bit position."""
    hashed = F.xxhash64(F.xxhash64(key))
    one = F.lit(1).cast("bigint")
    positions = [
        F.shiftright(hashed, 6 * probe).bitwiseAND(63) for probe in range(n_probes)
    ]
    bits = [
        F.call_function("shiftleft", one, position.cast("int"))
        for position in positions
    ]
    return reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
