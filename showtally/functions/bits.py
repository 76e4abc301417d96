"""Integer bitsets for small sets, such as the hours in which a viewer was active.

Distinct counts cannot be summed across partitions, but bitsets can be merged with bitwise OR.
Aggregating the log to one row of bitsets per viewer yields many distinct counts from one shuffle.
"""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_count,
    bit_or,
    call_function,
    expr,
    getbit,
    lit,
    when,
)

WORD_BITS = 64


def bit_mask(position: Column) -> Column:
    """Return a long with only the given bit set. Positions are taken modulo 64."""
    return call_function("shiftleft", lit(1).cast("long"), position)


def has_bit(mask: Column | str, position: Column | int) -> Column:
    """Check whether the given bit of the mask is set."""
    return getbit(mask, lit(position)) == 1


def or_all(masks: Column | str) -> Column:
    """Return the bitwise OR of an array of masks."""
    return aggregate(masks, lit(0).cast("long"), lambda acc, mask: acc.bitwiseOR(mask))


def count_per_bit(mask_col: str, num_bits: int) -> Column:
    """Build an aggregate that counts the rows with each of the lowest `num_bits` bits set."""
    return array(
        *[expr(f"sum(getbit({mask_col}, {position}))") for position in range(num_bits)]
    )


@dataclass(frozen=True)
class BitSet:
    """A bitset of positions 0 to `size` - 1, stored as one long column per 64-bit word."""

    name: str
    size: int

    @property
    def _words(self) -> dict[int, str]:
        return {
            offset: f"{self.name}_{offset}" for offset in range(0, self.size, WORD_BITS)
        }

    def gather(self, position: Column) -> list[Column]:
        """Return aggregate expressions that build the bitset from the positions in a group."""
        mask = bit_mask(position)
        return [
            bit_or(
                when(position.between(offset, offset + WORD_BITS - 1), mask).otherwise(
                    0
                )
            ).alias(word_col)
            for offset, word_col in self._words.items()
        ]

    def count(self) -> Column:
        """Count the set bits."""
        first_count, *other_counts = map(bit_count, self._words.values())
        return sum(other_counts, first_count)

    def has_any(self, first: int, last: int) -> Column:
        """Check whether any bit from `first` to `last`, inclusive, is set."""
        range_mask = (1 << (last + 1)) - (1 << first)
        masks = {
            word_col: (range_mask >> offset) % (1 << WORD_BITS)
            for offset, word_col in self._words.items()
        }
        predicates = [
            f"({word_col} & {_as_signed(mask)}) <> 0"
            for word_col, mask in masks.items()
            if mask
        ]
        return expr(" OR ".join(predicates))


def _as_signed(word: int) -> int:
    return word - (1 << WORD_BITS) if word >> (WORD_BITS - 1) else word
