"""All-time totals per player, maintained incrementally by every job that writes the daily score table."""

from collections.abc import Iterator
from contextlib import contextmanager, suppress
from copy import copy
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhall import schemas
from tallyhall.schemas import PLAYER, PLAYER_DAY
from tallyhall.scratch import materialize, scratch_scope
from tallyhall.sources.commits import ConcurrentWriteError, retry_on_conflict
from tallyhall.sources.tables import Table, get_source_versions
from tallyhall.sources.workspace import Workspace


class PlayerTotals:
    """Maintains the ``total_score`` and ``corrected_days`` table, derived from the scores and applied corrections.

    Each writer applies the delta of its own write and records the source table versions with it. If an interrupted job
    or a race condition has left another write out of the totals, the writer recomputes them in full instead.
    """

    def __init__(self, workspace: Workspace, scores: Table) -> None:
        self.table = workspace.table(schemas.PLAYER_TOTALS)
        self.sources = scores, workspace.table(schemas.APPLIED_CORRECTIONS)

    @contextmanager
    def following(
        self,
        changes: DataFrame,
        *,
        start: bool = False,
        exact: bool = False,
        fills: bool = False,
    ) -> Iterator[None]:
        """Update the totals after the ``with`` block writes the player-days in ``changes``.

        A missing totals table is only created if ``start`` is set. Only sources that the block writes to are read.
        Set ``exact`` to skip reading their new rows when ``changes`` holds exactly the rows written, one per day. Set
        ``fills`` to skip reading their old rows when the block only fills days that were missing or pending.
        """
        was_current = self.table.has_notes(get_source_versions(*self.sources))
        # Data files are immutable, so a copy of a table keeps reading the snapshot from before the block.
        snapshots = [copy(source) for source in self.sources]
        yield
        changed_keys = changes.select(*PLAYER_DAY)
        deltas = []
        for old, new in zip(snapshots, self.sources):
            if was_current and new.version != old.version:
                deltas.append(
                    self._terms(
                        new,
                        (
                            changes.dropna(subset=PLAYER_DAY)
                            if exact
                            else new.read(changed_keys)
                        ),
                        1,
                    )
                )
                if not fills:
                    deltas.append(self._terms(old, old.read(changed_keys), -1))
        if deltas:
            with scratch_scope(self.table.spark), suppress(ConcurrentWriteError):
                net_deltas = materialize(_sum_by_player(*deltas))
                self.table.upsert(
                    _sum_by_player(
                        self.table.read(net_deltas.select(*PLAYER)), net_deltas
                    ),
                    get_source_versions(*self.sources),
                )
        self.table.catch_up()
        if start or self.table.exists:
            retry_on_conflict(self.refresh)

    def refresh(self) -> None:
        """Recompute the totals in full, unless they are already up to date."""
        for table in (self.table, *self.sources):
            table.catch_up()
        if not self.table.has_notes(versions := get_source_versions(*self.sources)):
            self.table.replace(
                _sum_by_player(
                    *(self._terms(source, source.read(), 1) for source in self.sources)
                ),
                versions,
            )

    @staticmethod
    def _terms(source: Table, rows: DataFrame, sign: int) -> DataFrame:
        """Return the signed contribution to the totals of the given ``rows`` from ``source``."""
        score_expr, corrected_delta = (
            ("0", sign)
            if source.spec is schemas.APPLIED_CORRECTIONS
            else ("coalesce(score, 0)", 0)
        )
        return rows.selectExpr(
            *PLAYER,
            f"{sign} * {score_expr} AS total_score",
            f"{corrected_delta} AS corrected_days",
        )


def read_scores_with_totals(workspace: Workspace) -> DataFrame:
    """Return every stored daily score joined with its player's stored ``total_score``."""
    totals = workspace.table(schemas.PLAYER_TOTALS).read().drop("corrected_days")
    return (
        workspace.continued_table(schemas.STORED_SCORES)
        .read()
        .join(totals, PLAYER, "left")
    )


def _sum_by_player(*dfs: DataFrame) -> DataFrame:
    by_player = reduce(DataFrame.unionByName, dfs).groupBy(*PLAYER)
    return by_player.agg(
        *(F.sum(name).alias(name) for name in ("total_score", "corrected_days"))
    )
