"""The Jaccard similarity threshold and the exact integer bounds derived from it."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import floor, greatest, lit


@dataclass(frozen=True)
class Similarity:
    """Settings for linking documents whose `width`-word shingles have a Jaccard similarity of at least `percent`%.

    Groups are capped at roughly `group_sets` sets or `group_tokens` tokens, whichever is reached first. These limits
    affect performance, not results.
    """

    width: int = 5
    percent: int = 80
    group_sets: int = 256
    group_tokens: int = 1 << 18

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "shingles need at least one word, and the threshold must be from 1 to 100 percent"
            )

    def needed_overlap(self, size: Column) -> Column:
        """Return the minimum number of tokens a set of this size must share with another to meet the threshold."""
        return floor((self.percent * size + 99) / 100)

    def largest_partner(self, size: Column, overlap: Column) -> Column:
        """Return the maximum size of a set that can match a set of `size` tokens, given `overlap` shared tokens."""
        return floor((100 + self.percent) * overlap / self.percent) - size

    def excess(self, size: Column, distance: Column) -> Column:
        """Return how far a set `distance` tokens from a cluster centre exceeds its half of a pair's distance budget.

        By the triangle inequality, two sets meet the threshold if their excesses for the same centre sum to at most 0.
        """
        return (100 + self.percent) * distance - (100 - self.percent) * size

    def share_of_group(self, size: Column) -> Column:
        """Return the fraction of a group's capacity used by a set of this size."""
        return greatest(size / self.group_tokens, lit(1 / self.group_sets))


DEFAULT_SIMILARITY = Similarity()
