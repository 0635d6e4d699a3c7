"""Explicit schemas and keys for all input and output tables. Schemas are never inferred."""

from dataclasses import dataclass, replace

LEAGUE = ["league_id"]
PLAYER = ["league_id", "player"]
PLAYER_DAY = ["league_id", "player", "puzzle"]
PLAYER_WEEK = ["league_id", "player", "week_start"]
LEAGUE_WEEK = ["league_id", "week_start"]
MESSAGE = ["league_id", "player", "puzzle", "digest"]
EXPORT = ["league_id", "export_id"]
EXPORT_LINE = ["league_id", "export_id", "line_no"]


@dataclass(frozen=True)
class TableSpec:
    """A table's name, flat DDL schema and key columns.

    ``timeline`` is the key column (a puzzle number or a timestamp) used to partition the stored table.
    """

    name: str
    schema: str
    key: list[str]
    timeline: str | None = None

    @property
    def types(self) -> dict[str, str]:
        """A mapping of column name to SQL type, in schema order."""
        return dict(field.split() for field in self.schema.split(","))

    @property
    def columns(self) -> list[str]:
        """The column names, in schema order."""
        return list(self.types)


_PLAYER = "league_id BIGINT, player STRING"
_DAY = f"{_PLAYER}, puzzle BIGINT"
_WEEK = f"{_PLAYER}, week_start BIGINT, week_end BIGINT, score BIGINT"
_STANDING = f"{_WEEK}, week_rank DOUBLE, overall_rank DOUBLE, overall_score DOUBLE"
_LINE = "league_id BIGINT, export_id BIGINT, line_no BIGINT"
_MERGED = "inserted BIGINT, updated BIGINT, existing BIGINT"
_ARRIVAL = "seq BIGINT, league_id BIGINT, received_at TIMESTAMP"

# Input tables.
CHAT_LINES = TableSpec("chat_lines", f"{_LINE}, line STRING", EXPORT_LINE)
LIVE_MESSAGES = TableSpec(
    "live_messages", f"{_ARRIVAL}, raw_header STRING, body STRING", ["seq"]
)
SCORE_ENTRIES = TableSpec("score_entries", f"seq BIGINT, {_DAY}, token STRING", ["seq"])
SCORE_CORRECTIONS = TableSpec(
    "score_corrections",
    f"seq BIGINT, {_DAY}, score BIGINT, corrected_at TIMESTAMP",
    ["seq"],
)
END_MARKS = TableSpec(
    "end_marks",
    "league_id BIGINT, export_id BIGINT, line_count BIGINT, previous_export_id BIGINT",
    EXPORT,
)
LEAGUES = TableSpec(
    "leagues", "league_id BIGINT, league_name STRING, created_on DATE", LEAGUE
)
PUZZLES = TableSpec("puzzles", "puzzle BIGINT, released_on DATE", ["puzzle"])

# Tables maintained by jobs. Each is seeded from the input table of the same name, if one exists.
STORED_SCORES = TableSpec(
    "stored_scores", f"{_DAY}, score BIGINT", PLAYER_DAY, "puzzle"
)
STORED_STANDINGS = TableSpec("stored_standings", _STANDING, PLAYER_WEEK, "week_start")
LIVE_SCORES = TableSpec(
    "live_scores", f"{_DAY}, token STRING, saved_on DATE", PLAYER_DAY, "puzzle"
)

# Quarantine tables: rejected rows with their reject reason.
QUARANTINED_RESULTS = TableSpec(
    "quarantined_results",
    f"{_LINE}, player STRING, puzzle BIGINT, token STRING, reject_reason STRING",
    EXPORT_LINE,
)
QUARANTINED_LINES = TableSpec(
    "quarantined_lines",
    f"{_LINE}, player STRING, line STRING, reason STRING",
    EXPORT_LINE,
)
QUARANTINED_MESSAGES = TableSpec(
    "quarantined_messages",
    f"{_LINE}, sender STRING, body STRING, reject_reason STRING",
    EXPORT_LINE,
)
QUARANTINED_ENTRIES = TableSpec(
    "quarantined_entries", f"{SCORE_ENTRIES.schema}, reject_reason STRING", ["seq"]
)
QUARANTINED_CORRECTIONS = TableSpec(
    "quarantined_corrections",
    f"{SCORE_CORRECTIONS.schema}, reject_reason STRING",
    ["seq"],
)
QUARANTINED_LIVE_SCORES = TableSpec(
    "quarantined_live_scores", f"{LIVE_SCORES.schema}, reject_reason STRING", PLAYER_DAY
)
QUARANTINED_FILES = TableSpec(
    "quarantined_files", "file_name STRING, reject_reason STRING", ["file_name"]
)
QUARANTINED_DATABASES = TableSpec(
    "quarantined_databases",
    "path STRING, reject_reason STRING, detail STRING",
    ["path"],
)

# Batch job outputs.
MERGE_COUNTS = TableSpec("merge_counts", f"league_id BIGINT, {_MERGED}", LEAGUE)
WEEKLY_SCORES = TableSpec("weekly_scores", _WEEK, PLAYER_WEEK)
PUBLISHED_STANDINGS = TableSpec("published_standings", _STANDING, PLAYER_WEEK)
REPORT_TEXTS = TableSpec(
    "report_texts",
    "league_id BIGINT, report STRING, page_no BIGINT, text STRING",
    ["league_id", "report", "page_no"],
)
CHART_SERIES = TableSpec(
    "chart_series",
    "league_id BIGINT, chart_mode STRING, player STRING, week_start BIGINT, point_no BIGINT, running_value DOUBLE",
    ["league_id", "chart_mode", "player", "week_start"],
)
BOARD_TEXTS = TableSpec(
    "board_texts",
    "league_id BIGINT, page_no BIGINT, text STRING",
    ["league_id", "page_no"],
)
PUZZLE_DIFFICULTIES = TableSpec(
    "puzzle_difficulties",
    "puzzle BIGINT, results BIGINT, difficulty DOUBLE",
    ["puzzle"],
)
STYLE_PROFILES = TableSpec(
    "style_profiles", "style INT, players BIGINT, profile ARRAY<DOUBLE>", ["style"]
)
FILE_ROUTES = TableSpec(
    "file_routes",
    "file_name STRING, league_id BIGINT, export_id BIGINT, line_count BIGINT, players BIGINT, candidates BIGINT, "
    "known_players BIGINT, reject_reason STRING",
    ["file_name"],
)
CHAT_ARCHIVE = TableSpec(
    "chat_archive",
    f"{_LINE}, message_no BIGINT, sender STRING, posted_at TIMESTAMP_NTZ, body STRING, copies BIGINT",
    EXPORT_LINE,
)

# Streaming job tables.
SUBMISSION_LOG = TableSpec(
    "submission_log", f"{_ARRIVAL}, player STRING, puzzle BIGINT, token STRING", []
)
UNIQUE_MESSAGES = TableSpec(
    "unique_messages", LIVE_MESSAGES.schema, ["league_id", "raw_header", "body"]
)
RECENT_MESSAGES = TableSpec("recent_messages", LIVE_MESSAGES.schema, [])
SEEN_BY_CAPTURE = TableSpec(
    "seen_by_capture",
    f"{_DAY}, digest BINARY, token STRING, seq BIGINT, saved_on DATE",
    MESSAGE,
    "puzzle",
)
SEEN_BY_LEADERBOARD = replace(SEEN_BY_CAPTURE, name="seen_by_leaderboard")
SEEN_BY_LEGACY = replace(SEEN_BY_CAPTURE, name="seen_by_legacy")
LIVE_BOARDS = TableSpec(
    "live_boards",
    f"{_PLAYER}, results BIGINT, total BIGINT, average DOUBLE, place BIGINT, line STRING",
    PLAYER,
)
LEGACY_SCORES = replace(LIVE_SCORES, name="legacy_scores")
LEGACY_BOARDS = replace(LIVE_BOARDS, name="legacy_boards")
LIVE_BOARD_TEXTS = TableSpec("live_board_texts", BOARD_TEXTS.schema, BOARD_TEXTS.key)
IMPORTED_SCORES = TableSpec(
    "imported_scores", f"{_DAY}, score BIGINT, export_id BIGINT", PLAYER_DAY, "puzzle"
)
UPLOADS = TableSpec(
    "uploads", f"{END_MARKS.schema}, received BIGINT, status STRING", EXPORT
)
HELD_LINES = TableSpec(
    "held_lines", f"{_LINE}, sender STRING, puzzle BIGINT, token STRING", EXPORT_LINE
)
IMPORT_LOG = TableSpec(
    "import_log",
    f"league_id BIGINT, export_id BIGINT, line_count BIGINT, {_MERGED}, score_sum BIGINT",
    EXPORT,
)
APPLIED_CORRECTIONS = TableSpec(
    "applied_corrections", f"{_DAY}, score BIGINT, seq BIGINT", PLAYER_DAY, "puzzle"
)
PLAYER_TOTALS = TableSpec(
    "player_totals", f"{_PLAYER}, total_score BIGINT, corrected_days BIGINT", PLAYER
)
FIRST_RESULTS = TableSpec(
    "first_results", f"{_DAY}, seq BIGINT, score BIGINT", PLAYER_DAY, "puzzle"
)
COUNTED_RESULTS = replace(FIRST_RESULTS, name="counted_results")
LIVE_STANDINGS = replace(STORED_STANDINGS, name="live_standings")
PENDING_PLAYERS = TableSpec(
    "pending_players", f"{_PLAYER}, open_puzzle BIGINT, last_puzzle BIGINT", PLAYER
)
RECENT_PLAYERS = replace(PENDING_PLAYERS, name="recent_players")
HOURLY_ACTIVITY = TableSpec(
    "hourly_activity",
    "league_id BIGINT, hour_start TIMESTAMP, messages BIGINT, results BIGINT, unknown_senders BIGINT",
    ["league_id", "hour_start"],
    "hour_start",
)
_BURST = "first_at TIMESTAMP, last_at TIMESTAMP, results BIGINT"
RESULT_SLOTS = TableSpec(
    "result_slots",
    f"league_id BIGINT, slot TIMESTAMP, {_BURST}",
    ["league_id", "slot"],
    "slot",
)
RESULT_BURSTS = TableSpec(
    "result_bursts", f"league_id BIGINT, {_BURST}", ["league_id", "last_at"], "last_at"
)

# Rows buffered by streaming jobs until their puzzle appears in the calendar.
HELD_RESULTS = replace(FIRST_RESULTS, name="held_results")
HELD_CORRECTIONS = replace(FIRST_RESULTS, name="held_corrections")
HELD_FOR_STANDINGS = replace(FIRST_RESULTS, name="held_for_standings")
HELD_FOR_REMINDERS = replace(FIRST_RESULTS, name="held_for_reminders")
