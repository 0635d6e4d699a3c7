"""Generate small random input tables dominated by edge cases. All names, messages and malformed text are synthetic."""

import random
from datetime import date, datetime, timedelta, timezone

from tests.support import calendar, export

SKEWED_LEAGUE_ID = 7
LEAGUES = [SKEWED_LEAGUE_ID] * 4 + [-3, 0, 11, 12, 2**62]
# Fullwidth Z sorts before the fox emoji by code point, but after it in UTF-16.
NAMES = [
    "Ann",
    "ann",
    "Ann ",
    "Mary-Jane",
    "Zo\N{LATIN SMALL LETTER E WITH DIAERESIS}",
    "Zoe\N{COMBINING DIAERESIS}",
]
NAMES += [
    "🦊",
    "\N{FULLWIDTH LATIN CAPITAL LETTER Z}",
    "Unknown",
    "+999 0100-0001",
    "100% Bo",
    "Bartholomew Q",
]
NAMES += ["Ann\0a"]
WHITESPACE = [
    " ",
    "  ",
    "\t",
    "\N{NO-BREAK SPACE}",
    "\N{NARROW NO-BREAK SPACE}",
    "\N{LINE SEPARATOR}",
    "\x85",
]
TOKENS = [
    *"123456X",
    *"345",
    "x",
    " 3",
    "4\N{NO-BREAK SPACE}",
    "",
    "7",
    "0",
    "3.0",
    "\N{ARABIC-INDIC DIGIT THREE}",
]
TILE_ROWS = [
    "🟩🟩🟩🟩🟩",
    "🟧🟧🟩🟧🟧",
    "⬛🟨⬛🟩⬛",
    " ⬜🟦⬜⬜⬜\N{LINE SEPARATOR}",
    "🟩🟩🟩🟩",
    "🟩🟩🟩🟩🟩!",
]
EXPORT_TIMESTAMPS = [
    "7/24/26, 9:05 AM",
    "07/04/26, 21:05",
    "7/24/26, 12:00\N{NARROW NO-BREAK SPACE}AM",
    "7/24/26, 12:30 PM",
]
EXPORT_TIMESTAMPS += [
    "2/30/26, 9:05",
    "7/24/26, 24:00",
    "7/24/26, 0:05 PM",
    "7/24/26, 9:05 am",
    "7/24/2026, 9:05 AM",
]
LIVE_TIMESTAMPS = [
    "[09:05, 24/07/2026]",
    "[23:59, 23/07/2026]",
    "[9:05 AM, 7/24/2026]",
    "[09:05, 31/02/2026]",
    "[24:00",
]
MISSING_CALENDAR_PUZZLE = 1858
START = datetime(2026, 7, 23, 22, tzinfo=timezone.utc)


def generate_tables(seed=1):
    """Return a mapping from each input table name to its rows as a list of tuples."""
    rng = random.Random(seed)
    stored_score_keys = sorted(
        {
            (rng.choice(LEAGUES), rng.choice(NAMES), rng.randint(1845, 1872))
            for _ in range(700)
        }
    )
    live_score_keys = sorted(
        {
            (rng.choice(LEAGUES), rng.choice(NAMES), _generate_puzzle(rng))
            for _ in range(400)
        }
    )
    standings_keys = sorted(
        {
            (rng.choice(LEAGUES), rng.choice(NAMES), rng.randrange(1765, 1857, 7))
            for _ in range(200)
        }
    )
    return {
        "puzzles": [
            row for row in calendar(1840, 1870) if row[0] != MISSING_CALENDAR_PUZZLE
        ],
        "leagues": [
            (league_id, rng.choice(["Club", None]), date(2025, 1, 1))
            for league_id in (SKEWED_LEAGUE_ID, 0, 11, 99)
        ],
        "chat_lines": [
            row
            for export_id in range(16)
            for row in export(_generate_lines(rng), rng.choice(LEAGUES), export_id - 2)
        ],
        "live_messages": _add_duplicates(rng, _generate_messages(rng)),
        "score_entries": _add_duplicates(
            rng,
            [
                (seq, *_generate_day_key(rng), _choose_or_null(rng, TOKENS, 0.3))
                for seq in range(500)
            ],
        ),
        "score_corrections": _add_duplicates(
            rng,
            [
                (
                    seq,
                    *_generate_day_key(rng),
                    _choose_or_null(rng, range(9), 0.2),
                    START,
                )
                for seq in range(-5, 200)
            ],
        ),
        "stored_scores": [
            (*key, _choose_or_null(rng, [1, 2, 3, 4, 4, 5, 6, 7, 7], 0.1))
            for key in stored_score_keys
        ]
        + [(40, "Early", -9, 3), (40, "Early", 0, None), (41, "Idle", 1860, None)],
        "stored_standings": [
            (
                *key,
                key[2] + 6,
                rng.randint(20, 24),
                rng.randint(2, 6) / 2,
                rng.choice([1.5, 2e7]),
                rng.randint(1, 4),
            )
            for key in standings_keys
        ],
        "live_scores": [
            (*key, rng.choice(TOKENS), date(2026, 7, 1)) for key in live_score_keys
        ]
        + [(42, "Junk", 1860, "?", date(2026, 7, 1))],
    }


def generate_result_text(rng):
    """Return a puzzle result string that is either valid or slightly malformed."""
    puzzle = _generate_puzzle(rng)
    puzzle_text = rng.choice(
        [f"{puzzle:,}"] * 3
        + [f"{puzzle}"] * 3
        + [f"0{puzzle:,}".replace(",", rng.choice(WHITESPACE))]
    )
    if rng.random() < 0.1:
        puzzle_text = rng.choice([",", "", " ", str(2**63 - 1), str(2**63), "#1860"])
    game = rng.choice(
        ["Riddle"] * 6
        + [
            "rIDDLE",
            "R\N{LATIN CAPITAL LETTER I WITH DOT ABOVE}ddle",
            "so close: riddle",
        ]
    )
    suffix = rng.choice(["/6"] * 6 + ["/6*", "/5", "/6 Riddle 1850 1/6"])
    return f"{game}{rng.choice(WHITESPACE)}{puzzle_text}{rng.choice(WHITESPACE)}{rng.choice('123344556Xx7')}{suffix}"


def _generate_puzzle(rng):
    return (
        rng.choice([18610, 3, 10**15])
        if rng.random() < 0.05
        else rng.randint(1852, 1866)
    )


def _choose_or_null(rng, values, null_probability):
    return None if rng.random() < null_probability else rng.choice(values)


def _generate_day_key(rng):
    player = _choose_or_null(rng, [*NAMES[:5] * 3, "", "\N{NO-BREAK SPACE}"], 0.03)
    return (
        rng.choice(LEAGUES),
        player,
        _choose_or_null(rng, [_generate_puzzle(rng)] * 20 + [-1], 0.03),
    )


def _add_duplicates(rng, rows):
    rows = rows + rng.sample(rows, len(rows) // 10)
    return rng.sample(rows, len(rows))


def _generate_lines(rng):
    lines = []
    for _ in range(rng.choice([1, 3, 20, 50])):
        text = rng.choice([generate_result_text(rng)] * 3 + ["", "see you 7/6: maybe"])
        sender = rng.choice(
            [f" - {rng.choice(NAMES)}: "] * 9
            + [" - Ann left ", " ", " - \N{NO-BREAK SPACE}: "]
        )
        lines.append(
            rng.choice(EXPORT_TIMESTAMPS) + sender + text
            if rng.random() < 0.8
            else text
        )
        lines += rng.choices([*TILE_ROWS, ""], k=rng.choice([0, 0, 2, 4, 12]))
        if rng.random() < 0.03:
            lines.append(f"7/1/26, 8:00 - Ann: Riddle 1860 {rng.randint(1, 6)}/6")
    return lines


def _generate_messages(rng):
    messages = []
    for seq in range(-3, 500):
        arrival_time = START + timedelta(
            minutes=15 * rng.randint(0, 200), microseconds=rng.choice([0, 0, 1])
        )
        sender = rng.choice([*NAMES, "", "Line\nbreak"])
        header = _choose_or_null(
            rng, [f"{rng.choice(LIVE_TIMESTAMPS)} {sender}: "] * 20 + [""], 0.05
        )
        body = _choose_or_null(
            rng,
            [generate_result_text(rng)] * 8
            + ["hi\nRiddle\n1860\n3/6", "a riddle", "hello"],
            0.03,
        )
        league_id = rng.choice(LEAGUES)
        if messages and rng.random() < 0.3:
            _, league_id, _, header, body = rng.choice(messages)
            body = body and body + rng.choice(["", "", *WHITESPACE])
        messages.append((seq, league_id, arrival_time, header, body))
    return messages
