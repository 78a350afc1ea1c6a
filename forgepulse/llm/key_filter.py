"""A size-bounded Bloom filter that lets tasks drop non-matching keys before a shuffle."""

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgepulse.llm.corpus import collect_as_arrow

MAX_WORDS = 2**21


def build_bloom_filter(df: DataFrame, key: str) -> Broadcast:
    """Build and broadcast a Bloom filter over the hashes in column `key`.

    Each hash sets two bits in one 64-bit word. The size is capped at MAX_WORDS, beyond which
    additional keys only raise the false positive rate.
    """
    n_words = min(2 ** (8 * df.count()).bit_length(), MAX_WORDS)
    mask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright({key}, {shift}) & 63))" for shift in (32, 38)
    )
    word_index = F.col(key).bitwiseAND(n_words - 1).cast("int").alias("word")
    nonzero_words = collect_as_arrow(
        df.groupBy(word_index).agg(F.expr(f"bit_or({mask_sql}) AS bits"))
    )
    words = np.zeros(n_words, np.int64)
    words[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return df.sparkSession.sparkContext.broadcast(words)


def may_contain(words: np.ndarray, keys: np.ndarray) -> np.ndarray:
    keys = keys.view(np.int64)
    bits = words[keys & (len(words) - 1)]
    return (bits >> (keys >> 32 & 63) & bits >> (keys >> 38 & 63) & 1).astype(bool)
