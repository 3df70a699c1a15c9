"""Document fingerprints using b-bit MinHash (Li and König, 2010): the packed low bits of a one-permutation MinHash."""

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    bit_count,
    lit,
    lower,
    lpad,
    shiftrightunsigned,
    transform,
    when,
    zip_with,
)

from jobmill.llm import arrays, minhash
from jobmill.llm.corpus import map_texts, text_bytes


@dataclass(frozen=True)
class Fingerprinter:
    """Computes and compares fingerprints of ``bins`` values with ``bits`` bits each (128 bytes by default).

    With the defaults, the standard error of the similarity estimate is at most 0.035. Both operations are
    column expressions and need no shuffle.
    """

    shingle_words: int = 5
    bins: int = 256
    bits: int = 4

    def __post_init__(self):
        if (
            min(self.shingle_words, self.bins) < 1
            or self.bits not in (1, 2, 4, 8, 16)
            or self.bins * self.bits % 64
        ):
            raise ValueError(
                "A fingerprint needs 1, 2, 4, 8 or 16 bits per bin and has to fill whole 64-bit words."
            )

    def _packed(self, texts: pa.Array) -> pa.Array:
        signatures = minhash.compute_signatures(
            *minhash.shingle_hashes(texts, self.shingle_words), self.bins
        )
        # Short texts repeat the same minimum in many bins. Salt each bin so that low-bit collisions are independent.
        salted = arrays.mix64(
            signatures + np.arange(self.bins, dtype=np.uint64) * arrays.GOLDEN_RATIO_64
        )
        low_bits = (salted & ((1 << self.bits) - 1)).reshape(-1, 64 // self.bits)
        packed = np.bitwise_or.reduce(
            low_bits << np.arange(0, 64, self.bits, dtype=np.uint64), axis=1
        )
        return arrays.make_list_array(
            np.arange(len(texts) + 1) * (self.bins * self.bits // 64),
            packed.view(np.int64),
        )

    def fingerprint(self, text: Column | str) -> Column:
        """Return the fingerprint of the full text as an array of 64-bit words.

        Texts with the same shingle set have the same fingerprint. Nulls and texts with no words all share one.
        """
        return map_texts(text_bytes(text), self._packed, "array<bigint>")

    def likeness(self, left: Column | str, right: Column | str) -> Column:
        """Estimate the Jaccard similarity of two shingle sets from their fingerprints; null if either is null.

        The estimate is corrected for different minima colliding in their low bits with probability ``1 / 2 ** bits``.
        """
        lsb_mask = (
            sum(1 << shift for shift in range(0, 64, self.bits))
            if self.bits > 1
            else -1
        )

        def count_differing_bins(left_word: Column, right_word: Column) -> Column:
            shifted_xors = (
                shiftrightunsigned(left_word.bitwiseXOR(right_word), shift)
                for shift in range(self.bits)
            )
            return bit_count(
                reduce(lambda a, b: a.bitwiseOR(b), shifted_xors).bitwiseAND(lsb_mask)
            )

        n_differing = aggregate(
            zip_with(left, right, count_differing_bins), lit(0), lambda acc, x: acc + x
        )
        estimate = 1 - n_differing / (self.bins * (1 - 0.5**self.bits))
        return when(estimate < 0, 0.0).otherwise(estimate)


def to_hex(fingerprint: Column | str) -> Column:
    """Format a fingerprint as a lowercase hex string."""
    return lower(
        array_join(transform(fingerprint, lambda word: lpad(F.hex(word), 16, "0")), "")
    )
