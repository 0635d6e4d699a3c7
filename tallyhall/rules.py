"""Configurable game rules, so other games or house rules can be supported without code changes."""

from dataclasses import dataclass

MAX_GUESSES = 6
DAYS_PER_WEEK = 7
FAILED_TOKEN = "X"
UNKNOWN_PLAYER = "Unknown"


@dataclass(frozen=True)
class Rules:
    """Settings for parsing and scoring results.

    Attributes:
        game: Game name that prefixes a result, as in ``Riddle 1,861 3/6``. Also used in report titles.
        penalty: Score assigned to a failed or missed day.
        anchor_puzzle: Any puzzle number with a known weekday, used to determine week boundaries.
        anchor_weekday: Weekday of ``anchor_puzzle``, where 0 is Sunday.
        header_pattern: Regular expression matching the first line of a message in a chat export.
        grouped_numbers: Whether puzzle numbers may contain comma or space separators, as in ``1,861``.
    """

    game: str = "Riddle"
    penalty: int = 7
    anchor_puzzle: int = 1860
    anchor_weekday: int = 4
    header_pattern: str = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}, "
    grouped_numbers: bool = True

    def __post_init__(self) -> None:
        if not self.game:
            raise ValueError("game must not be empty")
        if self.penalty <= MAX_GUESSES:
            raise ValueError(
                f"penalty must be above {MAX_GUESSES}, or it could not be told from a solved puzzle"
            )
        if not 0 <= self.anchor_weekday < DAYS_PER_WEEK:
            raise ValueError("anchor_weekday must lie from 0 (Sunday) to 6 (Saturday)")

    @property
    def first_sunday(self) -> int:
        """The smallest non-negative puzzle number that starts a week."""
        return (self.anchor_puzzle - self.anchor_weekday) % DAYS_PER_WEEK


DEFAULT_RULES = Rules()
