"""Jaccard similarity of lines' character shingles in Spark SQL: LSH, upper bounds, exact checks."""

import itertools
import operator
import random
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgepulse.llm.columns import let
from forgepulse.llm.tiles import exact_threshold
from forgepulse.operators.skew import get_shuffle_partitions

# Expected number of hashes aggregated per signature value for a long line.
LOW_HASHES_PER_BIN = 4
# Number of offsets sampled when checking whether a line is repetitive.
VARIETY_PROBES = 4
# The size of a line's parity bitmap, in 64-bit words.
BITMAP_WORDS = 16


@dataclass(frozen=True)
class LineSimilarity:
    """Similarity threshold and MinHash LSH settings for finding near-duplicate lines.

    Lines with similarity s become candidates with a probability of about 1 - (1 - s ** band_size)
    ** bands: by default over 99% at the threshold and 99.99% at 0.9. Using more and longer bands
    reduces false positive candidates in a very large corpus. Characters are UTF-16 code units, so
    an emoji counts as two. Shingles are identified by 64-bit hashes.
    """

    threshold: float = 0.8
    shingle_chars: int = 9
    bands: int = 8
    band_size: int = 3

    def __post_init__(self):
        exact_threshold(self.threshold)
        if self.bands < 2 or self.bands % 2:
            raise ValueError("the number of bands must be even")

    def band_keys(self, lines: DataFrame) -> DataFrame:
        """Compute LSH band `keys`, with one row per `id` and half of its `line`'s shingles.

        Each row covers half the bands, and one row also counts the line's `copies`. A single hash
        assigns shingles to bins, one per signature value, and orders them within each bin. An
        empty bin falls back to the minimum of its half under a bin-specific permutation (based on
        Dahlgaard, Knudsen and Thorup, "Fast similarity sketching", 2017). Only the lowest hashes of
        a long line therefore matter, and the rest are filtered out before aggregation, unless the
        line is repetitive and has fewer distinct shingles than its length suggests. Shingles are
        exploded into rows so that everything runs in generated code.
        """
        num_bins = self.bands * self.band_size
        sample_rate = LOW_HASHES_PER_BIN * num_bins / (F.length("wide") / 2)
        hash_cutoff = (
            F.when(
                self._is_varied(F.col("line").cast("binary")), sample_rate
            ).otherwise(1)
            * 2**31
        )
        start, value = F.col("start"), F.col("value")
        shingle_hash = F.shiftrightunsigned(self._shingle(F.col("wide"), start), 33)
        # Referencing the partition id blocks predicate pushdown, which would hash twice.
        is_first = (start == 1) & (F.spark_partition_id() >= 0)
        shingles = (
            lines.withColumn("wide", F.encode("line", "UTF-16LE"))
            .withColumn("ceiling", hash_cutoff.cast("bigint"))
            .withColumn("start", F.explode(self._starts(F.col("wide"))))
            .withColumns({"value": shingle_hash, "is_first": is_first})
            .where((value < F.col("ceiling")) | F.col("is_first"))
            .withColumns(
                {"half": value.bitwiseAND(1), "bin": F.shiftright(value % num_bins, 1)}
            )
        )

        def min_hash(bin_idx: int) -> Column:
            # Multiplying by an odd number permutes the 31-bit values.
            permuted = value * (random.Random(bin_idx).getrandbits(31) | 1)
            fallback = permuted.bitwiseAND(2**31 - 1).bitwiseOR(2**31)
            return F.min(F.when(F.col("bin") == bin_idx, value).otherwise(fallback))

        bands = enumerate(
            itertools.batched(map(min_hash, range(num_bins // 2)), self.band_size)
        )
        keys = F.array(
            *(F.xxhash64(F.lit(band_idx), *band) for band_idx, band in bands)
        )
        copy_count = F.count_if("is_first").alias("copies")
        return (
            shingles.groupBy("id", "half")
            .agg(copy_count, keys.alias("keys"))
            .drop("half")
        )

    def outlines(self, lines: DataFrame) -> DataFrame:
        """Compute the distinct shingle count (`size`) and parity `bitmap` of each `id`'s `line`.

        Each shingle flips one bit, so the Hamming distance between two bitmaps is a lower bound on
        the sets' symmetric difference (Sandes, Teodoro and Melo, "Bitmap filter", 2020).
        """
        words = [
            F.expr(f"bit_or(if(word = {word}, bits, 0))")
            for word in range(BITMAP_WORDS)
        ]
        parity_bits = F.expr("bit_xor(shiftleft(1L, int(shingle & 63))) AS bits")
        return (
            lines.repartition(get_shuffle_partitions(lines.sparkSession), "id")
            .select("id", F.array_distinct(self.shingles("line")).alias("set"))
            .select("id", F.explode_outer("set").alias("shingle"))
            .groupBy(
                "id", F.expr(f"shiftright(shingle, 6) & {BITMAP_WORDS - 1} AS word")
            )
            .agg(parity_bits, F.count("*").alias("size"))
            .groupBy("id")
            .agg(F.sum("size").alias("size"), F.array(*words).alias("bitmap"))
        )

    def may_hold(self, left: str, right: str) -> Column:
        """Apply the bitmap filter, which rejects most dissimilar pairs with no false negatives."""
        bit_diffs = (
            f"bit_count({left}.bitmap[{n}] ^ {right}.bitmap[{n}])"
            for n in range(BITMAP_WORDS)
        )
        total_size = F.col(f"{left}.size") + F.col(f"{right}.size")
        overlap_bound = F.shiftright(total_size - F.expr(" + ".join(bit_diffs)), 1)
        return self.holds(
            F.least(f"{left}.size", f"{right}.size", overlap_bound), total_size
        )

    def holds(self, overlap: Column, total_size: Column) -> Column:
        """Check whether two sets meet the threshold, given their overlap and summed sizes."""
        numerator, denominator = exact_threshold(self.threshold).as_integer_ratio()
        return (
            overlap.cast("bigint") * (numerator + denominator) >= total_size * numerator
        )

    def shingles(self, line_col: str) -> Column:
        def hash_shingles(utf16: Column) -> Column:
            return F.transform(
                self._starts(utf16), lambda start: self._shingle(utf16, start)
            )

        return let(F.encode(line_col, "UTF-16LE"), hash_shingles)

    def _starts(self, utf16: Column) -> Column:
        """Return shingle start positions in a UTF-16 line. UTF-8 would need a scan for each one."""
        last_start = F.length(utf16) - 2 * self.shingle_chars + 1
        return F.sequence(F.lit(1), F.greatest(last_start, F.lit(1)), F.lit(2))

    def _shingle(self, utf16: Column, start: Column) -> Column:
        return F.xxhash64(F.substring(utf16, start, 2 * self.shingle_chars))

    def _is_varied(self, line: Column) -> Column:
        """Check that none of a few sampled byte substrings occurs earlier in the line."""
        size = self.shingle_chars
        step = ((F.length(line) - size) / VARIETY_PROBES).cast("int")

        def occurs_earlier(offset: Column) -> Column:
            prefix = F.substring(line, 1, offset + size - 1)
            return F.contains(prefix, F.substring(line, offset + 1, size))

        return ~reduce(
            operator.or_,
            (occurs_earlier(step * (n + 1)) for n in range(VARIETY_PROBES)),
        )
