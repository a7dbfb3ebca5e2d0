"""The transform run: loaded batch files -> staging -> dimensions -> facts -> marts.

:class:`Warehouse` wires the operators together lazily, so a single mart only
computes what it needs. :func:`build_warehouse` materialises every step in dependency
order, publishing each one; later steps read the published tables back, which cuts
lineage and gives the planner real sizes for its broadcast decisions.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchday.config import require_checkpoint_dir
from matchday.operators import aggregates as A
from matchday.operators import dimensions as D
from matchday.operators import facts as FX
from matchday.operators import managers as M
from matchday.operators import staging as S
from matchday.sources.publish import publish


class Warehouse:
    """Every warehouse table as a lazily built DataFrame over one raw-files table.

    With ``materialise`` (the default) the two staged tables are checkpointed when
    first used, so the raw JSON is parsed once however many dimensions, facts, size
    checks and numbering passes read the staged rows afterwards.
    :func:`build_warehouse` publishes every table instead and turns this off.
    """

    def __init__(self, raw_files: DataFrame, materialise: bool = True):
        self.raw_files = raw_files
        self.materialise = materialise

    def _kept(self, df: DataFrame) -> DataFrame:
        if not self.materialise:
            return df
        require_checkpoint_dir(df.sparkSession)
        return df.checkpoint(eager=True)

    @cached_property
    def stage_matches(self) -> DataFrame:
        return self._kept(S.stage_matches(self.raw_files))

    @cached_property
    def stage_players(self) -> DataFrame:
        return self._kept(S.stage_players(self.raw_files))

    @cached_property
    def played_matches(self) -> DataFrame:
        return S.played_matches(self.stage_matches)

    @cached_property
    def postponed_matches(self) -> DataFrame:
        return S.postponed_matches(self.stage_matches)

    @cached_property
    def played_rows(self) -> int:
        """Number of played matches: bounds every dimension and every team's games.

        One count of the materialised staged rows; it lets small dimensions and
        per-team windows skip measuring themselves.
        """
        return self.played_matches.count()

    @cached_property
    def dim_leagues(self) -> DataFrame:
        return D.dim_leagues(self.played_matches, self.played_rows)

    @cached_property
    def dim_teams(self) -> DataFrame:
        return D.dim_teams(self.played_matches, self.played_rows)

    @cached_property
    def dim_managers(self) -> DataFrame:
        return D.dim_managers(self.played_matches, self.played_rows)

    @cached_property
    def dim_venues(self) -> DataFrame:
        return D.dim_venues(self.played_matches, self.played_rows)

    @cached_property
    def games(self) -> DataFrame:
        """Played matches with their game key."""
        return D.number_games(self.played_matches)

    @cached_property
    def dim_match(self) -> DataFrame:
        return self.games.select("game_id", "match_id")

    @cached_property
    def dim_players(self) -> DataFrame:
        return D.dim_players(self.stage_players)

    @cached_property
    def fact_match(self) -> DataFrame:
        return FX.fact_match(self.games, self.dim_teams, self.dim_managers, self.dim_venues)

    @cached_property
    def fact_team_match(self) -> DataFrame:
        return FX.fact_team_match(self.games, self.dim_teams, played_rows=self.played_rows)

    @cached_property
    def game_numbers(self) -> DataFrame:
        return FX.game_numbers(self.games, self.dim_teams, played_rows=self.played_rows)

    @cached_property
    def fact_player_match(self) -> DataFrame:
        return FX.fact_player_match(self.stage_players, self.stage_matches, self.dim_match,
                                    self.dim_players, self.dim_teams)

    @cached_property
    def attendance_by_home_team(self) -> DataFrame:
        return FX.attendance_by_home_team(self.fact_match, self.dim_teams)

    @cached_property
    def manager_changes(self) -> DataFrame:
        return M.manager_changes(self.played_matches, played_rows=self.played_rows)

    @cached_property
    def manager_impact(self) -> DataFrame:
        return M.manager_impact(M.manager_matches(self.played_matches, played_rows=self.played_rows))

    @cached_property
    def manager_spells(self) -> DataFrame:
        return M.manager_spells(self.manager_changes)

    @cached_property
    def team_manager_history(self) -> DataFrame:
        return M.team_manager_history(self.manager_spells, self.dim_teams, self.dim_managers)

    def team_rows(self) -> DataFrame:
        """Team rows for aggregates: the built fact when there is one, else unnumbered rows.

        The league table needs neither the game key nor the fact row numbers, so a
        table computed on its own skips both numbering passes.
        """
        if "fact_team_match" in self.__dict__:
            return self.fact_team_match
        unnumbered = self.played_matches.withColumn("game_id", F.lit(None).cast("long"))
        return FX.team_match_rows(unnumbered, self.dim_teams)

    @cached_property
    def league_table(self) -> DataFrame:
        return A.league_table(self.team_rows(), self.dim_teams)

    @cached_property
    def league_standings(self) -> DataFrame:
        return A.league_standings(self.team_rows(), self.dim_teams)

    @cached_property
    def player_availability(self) -> DataFrame:
        return A.player_availability(self.fact_player_match, self.fact_team_match, self.dim_players, self.dim_teams)

    @cached_property
    def player_totals(self) -> DataFrame:
        return A.player_totals(self.fact_player_match)

    @cached_property
    def player_role_splits(self) -> DataFrame:
        return A.player_role_splits(self.fact_player_match)

    @cached_property
    def player_summary(self) -> DataFrame:
        return A.player_summary(self.fact_player_match, self.dim_players, self.dim_teams)

    @cached_property
    def manager_results(self) -> DataFrame:
        return A.manager_results(self.fact_match)

    @cached_property
    def manager_summary(self) -> DataFrame:
        return A.manager_summary(self.manager_results, self.dim_teams, self.dim_managers)


# Published tables in dependency order, with how each is exposed. The staged tables
# are rebuilt in full, so the raw JSON is parsed once per build; plain filters and
# projections of a published table (played and postponed matches, the match dimension,
# the attendance report) are views over it; everything else is rebuilt in full.
PUBLISHED = (
    ("stage_matches", "table"),
    ("stage_players", "table"),
    ("played_matches", "view"),
    ("postponed_matches", "view"),
    ("dim_leagues", "table"),
    ("dim_teams", "table"),
    ("dim_managers", "table"),
    ("dim_venues", "table"),
    ("games", "table"),
    ("dim_match", "view"),
    ("dim_players", "table"),
    ("fact_match", "table"),
    ("fact_team_match", "table"),
    ("fact_player_match", "table"),
    ("attendance_by_home_team", "view"),
    ("team_manager_history", "table"),
    ("league_table", "table"),
    ("player_summary", "table"),
    ("manager_summary", "table"),
)


def build_warehouse(raw_files: DataFrame, location: str) -> DataFrame:
    """Stage loaded files and build, publish and read back every warehouse table.

    Each table is written under ``location`` (one folder per table) and registered as
    a view of the same name; views are registered over published tables; every later
    step reads the published copy. Returns one row per published name with its kind and
    row count.
    """
    spark = raw_files.sparkSession
    wh = Warehouse(raw_files, materialise=False)
    rows = []
    for name, kind in PUBLISHED:
        df = getattr(wh, name)
        published = publish(df, name, kind, location)
        wh.__dict__[name] = published
        if name == "games":
            wh.__dict__["dim_match"] = published.select("game_id", "match_id")
        rows.append((name, kind))
    counts = [spark.table(name).select(F.lit(name).alias("table_name"), F.lit(kind).alias("kind"),
                                        F.count(F.lit(1)).alias("n_rows")).groupBy("table_name", "kind")
              .agg(F.sum("n_rows").alias("n_rows"))
              for name, kind in rows if name != "games"]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


# Tables that other sessions read by name, each after those it is computed from.
LASTING_TABLES = (
    "played_matches", "postponed_matches", "stage_players", "dim_leagues", "dim_teams", "dim_managers", "dim_match",
    "dim_players", "dim_venues", "fact_match", "fact_team_match", "fact_player_match", "team_manager_history",
    "league_table", "player_summary", "manager_summary")

# Views over those tables.
LASTING_VIEWS = {
    "stage_matches": "SELECT * FROM {db}.played_matches UNION ALL SELECT * FROM {db}.postponed_matches",
    "attendance_by_home_team": """
        SELECT t.team_id, t.team_name, t.league_name, t.country_name, t.short_name, m.attendance, m.played_on
        FROM {db}.fact_match m LEFT JOIN {db}.dim_teams t ON m.home_team_id = t.team_id""",
}


def publish_warehouse(raw_files: DataFrame, database: str, location: str) -> None:
    """Build the warehouse as tables and views of ``database`` in the session's catalog.

    Names last as long as the catalog: with a shared metastore, jobs of other applications
    read them too. Table files go to ``location``, which must be new for each build, so a
    reader of the earlier build keeps its files. Publishing again replaces every relation.
    """
    spark = raw_files.sparkSession
    root = location.rstrip("/")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{root}/database'")
    wh = Warehouse(raw_files)
    for name in LASTING_TABLES:
        table = f"{database}.{name}"
        getattr(wh, name).write.mode("overwrite").option("path", f"{root}/{name}").saveAsTable(table)
        wh.__dict__[name] = spark.table(table)
        if name == "dim_match":
            wh.__dict__["games"] = FX.attach_game_ids(wh.played_matches, wh.dim_match)
    for name, query in LASTING_VIEWS.items():
        spark.sql(f"CREATE OR REPLACE VIEW {database}.{name} AS {query.format(db=database)}")


def warehouse_catalog(spark: SparkSession, database: str) -> DataFrame:
    """Name, kind and row count of every relation of ``database``, as a new session finds them."""
    other = spark.newSession()
    found = [(t.name, "view" if t.tableType == "VIEW" else "table")
             for t in other.catalog.listTables(database) if not t.isTemporary]
    rows = [(name, kind, other.table(f"{database}.{name}").count()) for name, kind in found]
    return spark.createDataFrame(rows, "relation string, kind string, n_rows long")


LEAGUE_TABLE_FROM_RAW_COLUMNS = ("team_id", "team_name", "formal_league_name", "games_played",
                                 "total_points", "wins", "losses", "draws", "total_scored",
                                 "total_conceded")


def league_table_from_raw(raw_files: DataFrame) -> DataFrame:
    """Each team's league record straight from the loaded batch files.

    Only the steps the league table needs are built: match staging, the played
    matches, the team and match keys, the team facts and the table itself.
    """
    wh = Warehouse(raw_files)
    # The game key and the fact row numbers do not reach the table, so the team rows
    # are built without them and no numbering pass runs.
    unnumbered = wh.played_matches.withColumn("game_id", F.lit(None).cast("long"))
    rows = FX.team_match_rows(unnumbered, wh.dim_teams)
    return A.league_table(rows, wh.dim_teams).select(*LEAGUE_TABLE_FROM_RAW_COLUMNS)
