"""Upserts that keep only the latest version of each game when clubs resend records."""

from pyspark.sql import DataFrame, SparkSession

from homestand.frames import aggregate, persisted
from homestand.layout import GAME_LOG, Layout
from homestand.operators.cleaning import clean_games, normalize_game_types
from homestand.operators.parsing import parse_lines, project_games
from homestand.sources.versioned import VersionedTable

_KEY = ["season", "game_id"]


class LatestGamesTable:
    """A table holding the most recently received record for each season and game id.

    Each row stores its ``received_at`` timestamp, so upserts are idempotent and batches may arrive out of order.
    """

    def __init__(self, spark: SparkSession, path: str, layout: Layout = GAME_LOG):
        self._layout = layout
        attributes_ddl = ", ".join(f"{name} string" for name in layout.attribute_names)
        schema = (
            "season int, game_id string, received_at timestamp, line_id bigint, "
            f"{attributes_ddl}, vis_score int, home_score int"
        )
        self.table = VersionedTable(spark, path, schema, partition_by=["season"])

    def deliver(self, lines: DataFrame) -> None:
        """Atomically upsert a batch of lines, skipping any that are not scorable or have no game id."""
        games = clean_games(
            project_games(parse_lines(lines), self._layout), "scorable", self._layout
        )
        with persisted(
            normalize_game_types(
                self._newest(games.filter("game_id IS NOT NULL")), self._layout
            )
        ) as updates:
            self.table.merge(
                updates.select(_KEY),
                lambda existing: self._newest(existing.unionByName(updates)),
            )

    def games(self) -> DataFrame:
        return self.table.read()

    def _newest(self, versions: DataFrame) -> DataFrame:
        value_columns = ", ".join(["received_at", "line_id", *self._layout.positions])
        latest = aggregate(
            versions,
            _KEY,
            f"max_by(struct({value_columns}), struct(received_at, line_id)) AS newest",
        )
        return latest.selectExpr(*_KEY, "newest.*")
