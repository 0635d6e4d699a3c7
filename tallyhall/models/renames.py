"""Entity resolution for players who changed their name within a league.

A rename candidate is a pair in which one name stops posting and another starts, usually on the next day. Any gap or
overlap is allowed, but longer ones are down-weighted. Three types of evidence determine how likely it is that both
names belong to the same person:

* ``name``: the names have the same letters and digits, ignoring case, accents and symbols;
* ``habits``: both post at about the same hour, with the same number format, hard-mode star and tile colours.
  Rarer habits are stronger evidence;
* ``timing``: habits cannot be compared, for example when one of the names appears only in the score table.

Blocking avoids a pairwise comparison of names. Departed names are grouped by blocking key, each block keeps only its
most likely name and its total weight per day, and each new name is joined to the few blocks it matches. The prior
rename rate of departed names is estimated from the data, separately for phone numbers.
"""

import math

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhall.functions.headers import header_time
from tallyhall.functions.results import is_solved
from tallyhall.functions.tiles import CORRECT_TILES, ABSENT_TILES
from tallyhall.operators.chat import extract_submissions_with_tiles
from tallyhall.operators.validation import filter_known_puzzles
from tallyhall.operators.windows import apply_per_league, with_totals
from tallyhall.rules import DAYS_PER_WEEK, DEFAULT_RULES, UNKNOWN_PLAYER, Rules
from tallyhall.schemas import LEAGUE, PLAYER, PLAYER_DAY
from tallyhall.scratch import materialize

PHONE_NUMBER_PATTERN = r"^\P{L}*[0-9]{4}\P{L}*\z"
HOURS_PER_DAY = 24
# Probability of each shift, in hours, between one person's usual posting hour under their two names.
HOUR_SHIFT_PROBABILITY = {-2: 0.05, -1: 0.22, 0: 0.45, 1: 0.22, 2: 0.05}
# Probability that a regular player posts again the next day. It decays with the square of the gap.
NEXT_DAY_PROBABILITY = 0.6
# Probability that both names post for the same puzzle, and its decay factor per additional day of overlap.
SAME_DAY_PROBABILITY = 0.1
OVERLAP_DECAY = 0.5
# Prior odds that a candidate pair with matching normalised names is a rename.
NAME_MATCH_ODDS = 1000.0
# Breaks of up to this many days are normal. A name first or last seen this close to either end of its league's date
# range has probably neither joined nor left.
TYPICAL_BREAK_DAYS = 3
# Grid of values searched when estimating the rename rate of departed names.
RENAME_RATE_GRID = [0.001, 0.003, 0.01, 0.02, 0.05, 0.1, 0.2, 0.3, 0.5, 0.7, 0.9]

_BLOCKING_KEY = ["league_id", "evidence", "clue"]
_OLD_NAME_KEY = ["league_id", "old_name"]
_SEGMENT_KEY = ["is_phone", "is_long_silent"]


def detect_renames(
    lines: DataFrame,
    scores: DataFrame,
    puzzles: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return renames with confidence above 0.5, which leaves each name at most one predecessor and one successor.

    Columns: ``league_id, old_name, new_name, last_old_puzzle, first_new_puzzle, evidence, confidence``. The
    confidence accounts for competing candidates and for the league's baseline arrival rate of new names.
    """
    profiles = materialize(_build_name_profiles(lines, scores, puzzles, rules))
    old_names = profiles.where("last_day < league_last").select(
        "*",
        F.col("player").alias("old_name"),
        F.col("player").rlike(PHONE_NUMBER_PATTERN).alias("is_phone"),
        (F.col("league_last") - F.col("last_day") > TYPICAL_BREAK_DAYS).alias(
            "is_long_silent"
        ),
    )
    candidates = materialize(
        _find_rename_candidates(
            old_names, _with_habit_share(profiles).where("first_day > league_first")
        )
    )

    prior_odds = F.when(F.col("evidence") == "name", NAME_MATCH_ODDS).otherwise(
        F.col("share") / (1 - F.col("share"))
    )
    scored_df = candidates.join(
        F.broadcast(_estimate_rename_rates(old_names, candidates)), _SEGMENT_KEY, "left"
    ).withColumns(
        {
            "odds": prior_odds * F.col("ratio"),
            "slot_odds": prior_odds * F.col("slot_ratio"),
        }
    )
    scored_df = apply_per_league(scored_df, _with_competing_odds)
    confidence = F.round(
        F.col("odds") / (1 + F.greatest("all_predecessors", "all_successors")), 6
    )
    return scored_df.select(
        *_OLD_NAME_KEY,
        "new_name",
        "last_old_puzzle",
        "first_new_puzzle",
        "evidence",
        confidence.alias("confidence"),
    ).where("confidence > 0.5")


def _with_competing_odds(weighed: DataFrame) -> DataFrame:
    weighed = with_totals(
        weighed, ["league_id", "new_name"], all_predecessors=(F.sum, "slot_odds")
    )
    return with_totals(weighed, _OLD_NAME_KEY, all_successors=(F.sum, "odds"))


def _normalize_names(names: pd.Series) -> pd.Series:
    return (
        names.str.normalize("NFKD")
        .str.casefold()
        .str.replace(r"[\W_]+", "", regex=True)
    )


def _build_name_profiles(
    lines: DataFrame, scores: DataFrame, puzzles: DataFrame, rules: Rules
) -> DataFrame:
    """Return each name's first and last active day and habits, with its league's range and ``arrivals_per_day``."""
    line, puzzle_text = F.col("line"), F.col("match")

    def uses_first_colour(colours: str) -> Column:
        return F.when(line.contains(colours[0]), True).when(
            line.contains(colours[1]), False
        )

    habits = {
        "starred": line.contains("/6*"),
        "comma": puzzle_text.contains(","),
        "ungrouped": puzzle_text.rlike("[0-9]{4}"),
        "right_colour": uses_first_colour(CORRECT_TILES),
        "wrong_colour": uses_first_colour(ABSENT_TILES),
    }
    # Use a circular mean so that 23:00 and 01:00 average to midnight.
    angle = F.hour(header_time(F.when(F.isnotnull("puzzle"), line))) * (
        2 * math.pi / HOURS_PER_DAY
    )
    mean_hour = F.round(
        F.atan2(F.sum(F.sin("angle")), F.sum(F.cos("angle")))
        * (HOURS_PER_DAY / (2 * math.pi)),
        6,
    )
    habit_flags = (F.avg(F.col(name).cast("int")) >= 0.5 for name in habits)

    submissions = extract_submissions_with_tiles(lines, rules, angle=angle, **habits)
    solved_days = scores.where(is_solved(F.col("score"))).select(*PLAYER_DAY)
    profiles = (
        filter_known_puzzles(
            submissions.unionByName(solved_days, allowMissingColumns=True), puzzles
        )
        .where(F.col("player") != UNKNOWN_PLAYER)
        .groupBy(*PLAYER)
        .agg(
            F.min("puzzle").alias("first_day"),
            F.max("puzzle").alias("last_day"),
            F.pmod(F.round(mean_hour).cast("int"), F.lit(HOURS_PER_DAY)).alias("hour"),
            F.concat(*(flag.cast("int").cast("string") for flag in habit_flags)).alias(
                "habits"
            ),
        )
    )
    joined_late = F.col("first_day") - F.col("league_first") > TYPICAL_BREAK_DAYS

    def with_league_stats(df: DataFrame) -> DataFrame:
        df = with_totals(
            df,
            LEAGUE,
            league_first=(F.min, "first_day"),
            league_last=(F.max, "last_day"),
        )
        return with_totals(
            df,
            LEAGUE,
            latecomers=(F.count_if, joined_late),
            founders=(F.count_if, ~joined_late),
        )

    profiles = apply_per_league(profiles, with_league_stats, stored=False)
    # A name counts as half an arrival in its own rate, since it may be a rename rather than a new player.
    late_arrival_rate = (F.col("latecomers") - 0.5) / (
        F.col("league_last") - F.col("league_first") + DAYS_PER_WEEK
    )
    arrival_rate = F.when(joined_late, late_arrival_rate).otherwise(
        F.col("founders") / (TYPICAL_BREAK_DAYS + 1)
    )
    return profiles.withColumns(
        {
            "arrivals_per_day": arrival_rate,
            "letters": F.pandas_udf(_normalize_names, "string")("player"),
        }
    )


def _with_habit_share(names: DataFrame) -> DataFrame:
    """Add ``habit_share``, the estimated fraction of all names with the same habits and posting hour.

    The counts table has one row per combination of five boolean habits and an hour, so a few hundred rows at most.
    """

    def smoothed_share(column: str, cardinality: Column | int) -> Column:
        value_count = F.sum("count").over(Window.partitionBy(column))
        total_count = F.sum("count").over(Window.partitionBy())
        return (value_count + 1) / (total_count + cardinality)

    counts = names.dropna(subset=["habits", "hour"]).groupBy("habits", "hour").count()
    habit_share = smoothed_share(
        "habits", F.pow(2, F.length("habits"))
    ) * smoothed_share("hour", HOURS_PER_DAY)
    shares = counts.select("habits", "hour", habit_share.alias("habit_share"))
    return names.join(F.broadcast(shares), ["habits", "hour"], "left")


def _find_rename_candidates(old_names: DataFrame, new_names: DataFrame) -> DataFrame:
    """Pair each new name with the most likely old name in each of its blocks.

    ``ratio`` is the likelihood ratio of that rename against an unrelated arrival. ``slot_ratio`` is the same ratio
    summed over the block's old names; none of the others can have a probability above 0.5.
    """
    lacks_habits = F.isnull("habits") | F.isnull("hour")
    old_name_keys = _explode_blocking_keys(
        *(
            ("habits", _habit_key(shift), F.lit(probability))
            for shift, probability in HOUR_SHIFT_PROBABILITY.items()
        ),
        ("timing", F.when(lacks_habits, "old habits unknown"), F.lit(1.0)),
        ("timing", F.when(~lacks_habits, "new habits unknown"), F.lit(1.0)),
    )
    new_name_keys = _explode_blocking_keys(
        ("habits", _habit_key(0), 1 / F.col("habit_share")),
        ("timing", F.lit("old habits unknown"), F.lit(1.0)),
        ("timing", F.when(lacks_habits, "new habits unknown"), F.lit(1.0)),
    )
    # Each block holds at most one entry per calendar day, regardless of how many names departed.
    blocks = (
        old_names.select("*", old_name_keys)
        .groupBy(*_BLOCKING_KEY, *_SEGMENT_KEY, "last_day")
        .agg(
            F.max(F.struct("factor", "old_name", "first_day")).alias("best"),
            F.sum("factor").alias("total"),
        )
        .groupBy(*_BLOCKING_KEY, *_SEGMENT_KEY)
        .agg(
            F.sort_array(F.collect_list(F.struct("last_day", "total", "best.*"))).alias(
                "days"
            )
        )
    )
    arrival_day = F.col("first_day")

    def gap_probability(entry: Column) -> Column:
        gap = arrival_day - entry["last_day"]
        # A name match is evidence of a rename after any absence, so cap its gap at one week.
        effective_gap = F.when(
            F.col("evidence") == "name", F.least(gap, F.lit(DAYS_PER_WEEK))
        ).otherwise(gap)
        return F.when(gap > 0, NEXT_DAY_PROBABILITY / effective_gap**2).otherwise(
            SAME_DAY_PROBABILITY * F.pow(OVERLAP_DECAY, -gap)
        )

    def with_weight(entry: Column) -> Column:
        return F.struct(
            (entry["factor"] * gap_probability(entry)).alias("weight"),
            entry.alias("leaver"),
        )

    earlier_entries = F.filter(
        "days",
        lambda entry: (entry["first_day"] < arrival_day)
        & (entry["last_day"] < F.col("last_day")),
    )
    block_weight = F.aggregate(
        earlier_entries,
        F.lit(0.0),
        lambda acc, entry: acc + entry["total"] * gap_probability(entry),
    )
    ratio_scale = F.col("factor") / F.col("arrivals_per_day")
    return (
        new_names.select(
            *PLAYER, "first_day", "last_day", "arrivals_per_day", new_name_keys
        )
        # Force a sort-merge join: both sides were exploded, which Spark's size estimates do not account for.
        .join(blocks.hint("merge"), _BLOCKING_KEY)
        .withColumn("best", F.array_max(F.transform(earlier_entries, with_weight)))
        .where("best IS NOT NULL")
        .select(
            *_BLOCKING_KEY,
            *_SEGMENT_KEY,
            "best.leaver.old_name",
            F.col("player").alias("new_name"),
            F.col("best.leaver.last_day").alias("last_old_puzzle"),
            arrival_day.alias("first_new_puzzle"),
            (F.col("best.weight") * ratio_scale).alias("ratio"),
            (block_weight * ratio_scale).alias("slot_ratio"),
        )
    )


def _estimate_rename_rates(old_names: DataFrame, candidates: DataFrame) -> DataFrame:
    """Estimate, for each of the four segments of old names, the ``share`` that continued under an unrelated name."""
    share = F.col("share")
    candidate_stats = candidates.groupBy(*_OLD_NAME_KEY).agg(
        F.sum("ratio").alias("ratio"),
        F.bool_or(F.col("evidence") == "name").alias("kept_letters"),
    )
    # Pseudo-counts of one rename and one departure regularise the estimate when there are few names.
    log_likelihood = F.sum(F.log(1 - share + share * F.col("ratio"))) + F.log(
        share * (1 - share)
    )
    return (
        old_names.join(candidate_stats, _OLD_NAME_KEY, "left")
        .fillna({"ratio": 0.0, "kept_letters": False})
        .where("NOT kept_letters")
        .withColumn("share", F.explode(F.lit(RENAME_RATE_GRID)))
        .groupBy(*_SEGMENT_KEY, "share")
        .agg(log_likelihood.alias("fit"))
        .groupBy(*_SEGMENT_KEY)
        .agg(F.max_by("share", "fit").alias("share"))
    )


def _habit_key(hour_shift: int) -> Column:
    return F.concat(
        "habits",
        F.lit("@"),
        F.pmod(F.col("hour") + hour_shift, F.lit(HOURS_PER_DAY)).cast("string"),
    )


def _explode_blocking_keys(*key_specs: tuple[str, Column, Column]) -> Column:
    """Emit an ``evidence, clue, factor`` row for the normalised name and each of ``key_specs``, skipping null keys."""
    structs = (
        F.struct(
            F.lit(evidence).alias("evidence"), key.alias("clue"), factor.alias("factor")
        )
        for evidence, key, factor in (
            ("name", F.nullif("letters", F.lit("")), F.lit(1.0)),
            *key_specs,
        )
    )
    return F.inline(F.filter(F.array(*structs), lambda row: row["clue"].isNotNull()))
