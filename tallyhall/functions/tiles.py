"""Predicates for the coloured tile grid that players paste below a result, with one row per guess."""

from functools import reduce
from operator import or_

from pyspark.sql import Column

from tallyhall.functions.text import WHITESPACE_PATTERN

# Each tile type has two colours, depending on the player's display settings.
CORRECT_TILES = "🟩🟧"
MISPLACED_TILES = "🟨🟦"
ABSENT_TILES = "⬛⬜"
WORD_LENGTH = 5


def is_tile_row(line: Column) -> Column:
    """Return whether the line is exactly one row of tiles, ignoring surrounding whitespace."""
    return line.rlike(
        rf"^{WHITESPACE_PATTERN}*+[{CORRECT_TILES}{MISPLACED_TILES}{ABSENT_TILES}]{{{WORD_LENGTH}}}{WHITESPACE_PATTERN}*+\z"
    )


def all_tiles_correct(tile_row: Column) -> Column:
    """Return whether a tile row has no misplaced or absent tiles."""
    return ~reduce(or_, map(tile_row.contains, MISPLACED_TILES + ABSENT_TILES))
