"""Jointly estimate player skill and puzzle difficulty, so that averages over different puzzles are comparable.

The model is ``score = mean + skill + difficulty`` with a ridge penalty on both effects. Given the difficulties, each
skill has a closed form. Substituting it leaves one linear equation per played puzzle, whose coefficients are sums over
players. One Spark pass solves the system on a fixed number of day ranges, which is exact for a single season. Longer
histories are refined by conjugate gradients at one pass per iteration, so no days-by-days matrix is needed.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhall.operators.averages import score_tokens
from tallyhall.operators.validation import filter_known_puzzles
from tallyhall.rules import DEFAULT_RULES, Rules
from tallyhall.schemas import PLAYER
from tallyhall.scratch import materialize

STRETCHES = 256
TOLERANCE = 1e-10
# Tasks process players in chunks, sized so that the dense players-by-days matrix has about this many cells.
CELLS_AT_ONCE = 1 << 21


@dataclass(frozen=True)
class SkillFit:
    """The output of ``fit_skills``.

    ``players`` has ``results, average, adjusted_average``; ``puzzles`` has ``results, difficulty``.
    """

    players: DataFrame
    puzzles: DataFrame


def fit_skills(
    live_scores: DataFrame,
    puzzles: DataFrame,
    rules: Rules = DEFAULT_RULES,
    ridge: float = 5.0,
) -> SkillFit:
    """Fit the model to the bot's scores, using only puzzles in the calendar."""
    spark = live_scores.sparkSession
    scored = score_tokens(live_scores, rules)
    puzzle_ids = np.sort(
        filter_known_puzzles(scored.select("puzzle").distinct(), puzzles)
        .toArrow()["puzzle"]
        .to_numpy()
    )
    day_lookup = spark.createDataFrame(
        pa.table(
            {"puzzle": puzzle_ids, "day": np.arange(len(puzzle_ids), dtype=np.int32)}
        )
    )
    players = materialize(
        scored.join(F.broadcast(day_lookup), "puzzle")
        .groupBy(*PLAYER)
        .agg(
            F.count("*").alias("results"),
            F.sum("score").alias("total"),
            F.collect_list(F.struct("day", "score")).alias("played"),
        )
    )

    mean, counts, difficulty = _solve_difficulties(players, len(puzzle_ids), ridge)
    difficulty_by_day = F.lit(difficulty)
    total_difficulty = F.aggregate(
        "played",
        F.lit(0.0),
        lambda acc, result: acc + F.get(difficulty_by_day, result["day"]),
    )
    results, total = F.col("results"), F.col("total")
    skill = (total - mean * results - total_difficulty) / (results + ridge)
    puzzle_stats = pa.table(
        {
            "puzzle": puzzle_ids,
            "results": counts.astype(np.int64),
            "difficulty": difficulty,
        }
    )
    return SkillFit(
        players.select(
            *PLAYER,
            results,
            (total / results).alias("average"),
            (mean + skill).alias("adjusted_average")
        ),
        spark.createDataFrame(puzzle_stats).filter("results > 0").coalesce(1),
    )


def _solve_difficulties(
    players: DataFrame, days: int, ridge: float
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the global mean score, the result count per day and the difficulty per day."""
    coarse_basis = np.eye(min(days, STRETCHES))[
        np.arange(days) * min(days, STRETCHES) // max(days, 1)
    ]
    sums = _sums_by_day(players, coarse_basis, ridge)
    counts, totals, player_counts, player_totals = sums[:, :4].T
    mean = float(totals.sum() / max(counts.sum(), 1))
    rhs = (totals - mean * counts) - (player_totals - mean * player_counts)
    diagonal = counts + ridge
    basis_matvecs = diagonal[:, None] * coarse_basis - sums[:, 4:]
    coarse_solution = np.linalg.solve(
        coarse_basis.T @ basis_matvecs, coarse_basis.T @ rhs
    )
    difficulty = coarse_basis @ coarse_solution
    residual = rhs - basis_matvecs @ coarse_solution

    direction = residual / diagonal
    rho = residual @ (residual / diagonal)
    while np.abs(residual / diagonal).max(initial=0) > TOLERANCE:
        matvec = (
            diagonal * direction
            - _sums_by_day(players, direction[:, None], ridge)[:, 4]
        )
        step_size = rho / (direction @ matvec)
        difficulty = difficulty + step_size * direction
        residual = residual - step_size * matvec
        prev_rho = rho
        rho = residual @ (residual / diagonal)
        direction = residual / diagonal + rho / prev_rho * direction
    return mean, counts, difficulty


def _sums_by_day(
    players: DataFrame, trial_vectors: np.ndarray, ridge: float
) -> np.ndarray:
    """Aggregate over all players into a matrix with one row per day.

    The first four columns are the day's result count and score total, then the weighted result count and score total
    of its players. Each difficulty vector in ``trial_vectors`` adds a column with the part their skills would absorb.
    """
    num_days = len(trial_vectors)
    num_cols = trial_vectors.shape[1] + 4
    chunk_size = CELLS_AT_ONCE // max(num_days, 1) + 1

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((num_days, num_cols))
        for batch in batches:
            for offset in range(0, batch.num_rows, chunk_size):
                chunk = batch["played"].slice(offset, chunk_size)
                results = chunk.flatten()
                player_idx = np.repeat(
                    np.arange(len(chunk)), chunk.value_lengths().to_numpy()
                )
                scores = np.zeros((len(chunk), num_days))
                scores[player_idx, results.field("day").to_numpy()] = results.field(
                    "score"
                ).to_numpy()
                played_mask = (scores > 0).astype(float)
                player_sums = np.column_stack(
                    (
                        played_mask.sum(axis=1),
                        scores.sum(axis=1),
                        played_mask @ trial_vectors,
                    )
                )
                weighted_sums = player_sums / (player_sums[:, :1] + ridge)
                sums += np.column_stack(
                    (
                        played_mask.sum(axis=0),
                        scores.sum(axis=0),
                        played_mask.T @ weighted_sums,
                    )
                )
        nonzero_idx = np.flatnonzero(sums)
        yield pa.record_batch({"cell": nonzero_idx, "value": sums.ravel()[nonzero_idx]})

    cell_totals = (
        players.select("played")
        .mapInArrow(compute_partial_sums, "cell BIGINT, value DOUBLE")
        .groupBy("cell")
        .agg(F.sum("value").alias("value"))
        .toArrow()
    )
    sums = np.zeros(num_days * num_cols)
    sums[cell_totals["cell"].to_numpy()] = cell_totals["value"].to_numpy()
    return sums.reshape(num_days, num_cols)
