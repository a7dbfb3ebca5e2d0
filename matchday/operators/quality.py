"""Data-quality checks over the published warehouse tables.

Four check kinds: not-null (optionally within a filter), unique, accepted values and
relationships (child key without parent). :func:`quality_report` runs a rule list
and reports one row per rule with its failure count and status: ``pass`` at zero
failures, else the rule's severity (``error`` unless it says ``warn``).

Row-level rules of one table (not-null, accepted values, ranges) are computed in one
aggregation over that table; unique and relationship rules need their own grouping or
anti join.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

REPORT_COLUMNS = ("model", "column_name", "test", "severity", "failures", "status")


# Single checks ------------------------------------------------------------------------

def _condition(where: str | Column | None) -> Column:
    if where is None:
        return F.lit(True)
    return F.expr(where) if isinstance(where, str) else where


def check_not_null(df: DataFrame, model: str, column: str, where: str | Column | None = None,
                   severity: str = "error") -> DataFrame:
    """One row: rows (within the filter) whose column is NULL; a NULL filter excludes the row."""
    failures = F.count_if(F.coalesce(_condition(where), F.lit(False)) & F.col(column).isNull())
    return df.agg(failures.cast("long").alias("failures")).select(
        F.lit(model).alias("model"), F.lit(column).alias("column_name"), "failures",
        _status(F.col("failures"), severity).alias("status"))


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values that occur in more than one row, with their row counts."""
    return (df.where(F.col(column).isNotNull())
            .groupBy(F.col(column).cast("string").alias("value"))
            .agg(F.count(F.lit(1)).alias("n_rows"))
            .where(F.col("n_rows") > 1))


def check_accepted_values(df: DataFrame, column: str, values: Sequence) -> DataFrame:
    """Distinct non-NULL values outside ``values`` (compared as text), with row counts."""
    text = F.col(column).cast("string")
    return (df.where(text.isNotNull() & ~text.isin([str(v) for v in values]))
            .groupBy(text.alias("value")).agg(F.count(F.lit(1)).alias("n_rows")))


def check_relationship(child: DataFrame, column: str, parent: DataFrame, field: str) -> DataFrame:
    """Distinct non-NULL child keys with no parent row, with the child rows carrying them."""
    keys = parent.select(F.col(field).alias("_parent_key")).where(F.col("_parent_key").isNotNull())
    orphans = (child.where(F.col(column).isNotNull())
               .join(keys.distinct(), F.col(column) == F.col("_parent_key"), "left_anti"))
    return (orphans.groupBy(F.col(column).cast("string").alias("value"))
            .agg(F.count(F.lit(1)).alias("n_rows")))


def _status(failures: Column, severity: str) -> Column:
    return F.when(failures == 0, F.lit("pass")).otherwise(F.lit(severity))


# Rules ----------------------------------------------------------------------------------

@dataclass(frozen=True)
class Rule:
    model: str
    column: str
    test: str
    severity: str = "error"
    where: str | None = None
    values: tuple = ()
    to: str | None = None
    field: str | None = None
    bounds: tuple = ()


def _not_null(model, column, severity="error", where=None):
    return Rule(model, column, "not_null", severity, where=where)


def _warn_not_null(model, *columns, where=None):
    return [_not_null(model, c, "warn", where) for c in columns]


def _unique(model, column, severity="error"):
    return Rule(model, column, "unique", severity)


def _accepted(model, column, values, severity="warn"):
    return Rule(model, column, "accepted_values", severity, values=tuple(values))


def _relationship(model, column, to, field, severity="error"):
    return Rule(model, column, "relationships", severity, to=to, field=field)


_PLAYED = "NOT was_game_postponed"

# The warehouse's declared tests, model by model, in our table and column names.
# Corrections: player-staging tests belong to stage_players and league tests to
# league_table; possession is a fraction, so it is checked to lie in 0..1; the two
# always-empty venue placeholder columns are not checked for NULLs.
DECLARED_RULES: tuple[Rule, ...] = tuple([
    _unique("stage_matches", "match_id"),
    _not_null("stage_matches", "match_id"),
    *_warn_not_null("stage_matches", "home_team_name"),
    *_warn_not_null("stage_matches", "home_team_score", "home_team_possession", where=_PLAYED),
    Rule("stage_matches", "home_team_possession", "accepted_range", "warn", bounds=(0, 1)),
    *_warn_not_null("stage_matches", "away_team_name"),
    *_warn_not_null("stage_matches", "away_team_score", "away_team_possession", where=_PLAYED),
    Rule("stage_matches", "away_team_possession", "accepted_range", "warn", bounds=(0, 1)),
    *_warn_not_null("stage_matches", "was_game_postponed", "played_on"),
    *_warn_not_null("stage_matches", "attendance", where=_PLAYED),
    *_warn_not_null("stage_players", "player_name"),
    _not_null("stage_players", "match_id"),
    *_warn_not_null("stage_players", "team_name", "started_game"),
    _accepted("stage_players", "playing_as", ["home", "away"]),
    _unique("dim_managers", "manager_id"),
    _not_null("dim_managers", "manager_id"),
    *_warn_not_null("dim_managers", "manager_name"),
    _unique("dim_teams", "team_id"),
    _not_null("dim_teams", "team_id"),
    *_warn_not_null("dim_teams", "team_name", "league_name", "country_name", "short_name"),
    _unique("dim_venues", "venue_id"),
    _not_null("dim_venues", "venue_id"),
    *_warn_not_null("dim_venues", "venue_name"),
    _unique("dim_players", "player_id"),
    _not_null("dim_players", "player_id"),
    *_warn_not_null("dim_players", "player_key", "player_name", "team_name", "team_number"),
    _not_null("dim_match", "game_id"),
    _unique("dim_match", "game_id"),
    _not_null("dim_match", "match_id"),
    _unique("dim_match", "match_id"),
    _not_null("fact_match", "row_id"),
    _unique("fact_match", "row_id"),
    _not_null("fact_match", "game_id"),
    _unique("fact_match", "game_id"),
    *_warn_not_null("fact_match", "venue_id"),
    _relationship("fact_match", "venue_id", "dim_venues", "venue_id", "warn"),
    *_warn_not_null("fact_match", "home_team_id"),
    _relationship("fact_match", "home_team_id", "dim_teams", "team_id", "warn"),
    *_warn_not_null("fact_match", "away_team_id"),
    _relationship("fact_match", "away_team_id", "dim_teams", "team_id", "warn"),
    *_warn_not_null("fact_match", "home_manager_id"),
    _relationship("fact_match", "home_manager_id", "dim_managers", "manager_id", "warn"),
    *_warn_not_null("fact_match", "away_manager_id"),
    _relationship("fact_match", "away_manager_id", "dim_managers", "manager_id", "warn"),
    *_warn_not_null("fact_match", "attendance", "played_on", "outcome"),
    _accepted("fact_match", "outcome", ["home win", "away win", "draw", "unknown"]),
    _not_null("fact_player_match", "player_id"),
    _relationship("fact_player_match", "player_id", "dim_players", "player_id"),
    _not_null("fact_player_match", "game_id"),
    _relationship("fact_player_match", "game_id", "dim_match", "game_id"),
    _not_null("fact_player_match", "team_id"),
    _relationship("fact_player_match", "team_id", "dim_teams", "team_id"),
    *_warn_not_null("fact_player_match", "shirt_number", "yellow_cards"),
    _accepted("fact_player_match", "yellow_cards", [0, 1, 2]),
    *_warn_not_null("fact_player_match", "red_cards"),
    _accepted("fact_player_match", "red_cards", [0, 1]),
    *_warn_not_null("fact_player_match", "goals", "assists", "minutes_played", "player_match_status"),
    _accepted("fact_player_match", "player_match_status",
              ["Played Subbed Off", "Played Full Game", "Played Subbed On",
               "Played Subbed On and Subbed Off", "Did Not Play"]),
    *_warn_not_null("fact_player_match", "player_match_role"),
    _accepted("fact_player_match", "player_match_role", ["Starter", "Sub", "Squad"]),
    _not_null("fact_team_match", "row_id"),
    _unique("fact_team_match", "row_id"),
    _not_null("fact_team_match", "game_id"),
    _relationship("fact_team_match", "game_id", "dim_match", "game_id"),
    _not_null("fact_team_match", "team_id"),
    _relationship("fact_team_match", "team_id", "dim_teams", "team_id"),
    *_warn_not_null("fact_team_match", "scored", "conceded", "possession", "formation", "game_role"),
    _accepted("fact_team_match", "game_role", [1, 2]),
    *_warn_not_null("fact_team_match", "points"),
    _accepted("fact_team_match", "points", [0, 1, 3]),
    _unique("team_manager_history", "team_manager_id"),
    _not_null("team_manager_history", "team_manager_id"),
    _relationship("team_manager_history", "team_id", "dim_teams", "team_id", "warn"),
    *_warn_not_null("team_manager_history", "team_id"),
    _relationship("team_manager_history", "manager_id", "dim_managers", "manager_id", "warn"),
    *_warn_not_null("team_manager_history", "manager_id", "effective_date", "end_date", "is_current"),
    _not_null("league_table", "team_id"),
    _relationship("league_table", "team_id", "dim_teams", "team_id", "warn"),
    *_warn_not_null("league_table", "team_name", "formal_league_name", "country_name",
                    "short_league_name", "games_played", "total_points", "wins", "losses", "draws",
                    "total_scored", "total_conceded", "home_games_played", "home_wins",
                    "home_losses", "home_draws", "home_scored", "home_conceded", "home_points",
                    "away_games_played", "away_wins", "away_losses", "away_draws", "away_scored",
                    "away_conceded", "away_points"),
    _not_null("player_summary", "player_id"),
    _relationship("player_summary", "player_id", "dim_players", "player_id", "warn"),
    *_warn_not_null("player_summary", "player_name"),
    _not_null("player_summary", "team_id"),
    _relationship("player_summary", "team_id", "dim_teams", "team_id", "warn"),
    *_warn_not_null("player_summary", "team_name", "league_name", "country_name", "short_name"),
    _not_null("manager_summary", "manager_id"),
    _relationship("manager_summary", "manager_id", "dim_managers", "manager_id", "warn"),
    *_warn_not_null("manager_summary", "manager_name"),
    _not_null("manager_summary", "team_id"),
    _relationship("manager_summary", "team_id", "dim_teams", "team_id", "warn"),
    *_warn_not_null("manager_summary", "total_games_played", "games_won_pct", "games_lost_pct",
                    "games_drawn_pct", "home_games_played"),
])

# Loaded files whose body is not a readable JSON array would otherwise vanish silently.
RAW_FILES_RULE = Rule("raw_files", "json_body", "parseable", "warn")


def _row_level_failures(table: DataFrame, rules: Sequence[Rule]) -> list[Column]:
    out = []
    for i, r in enumerate(rules):
        c = F.col(r.column)
        if r.test == "not_null":
            bad = F.coalesce(_condition(r.where), F.lit(False)) & c.isNull()
        elif r.test == "accepted_values":
            text = c.cast("string")
            bad = text.isNotNull() & ~text.isin([str(v) for v in r.values])
        elif r.test == "accepted_range":
            lo, hi = r.bounds
            bad = c.isNotNull() & ((c < F.lit(lo)) | (c > F.lit(hi)))
        else:
            raise ValueError(f"not a row-level test: {r.test}")
        out.append(F.count_if(bad).cast("long").alias(f"_r{i}"))
    return out


def _report_row(rule: Rule, failures: Column) -> Column:
    return F.struct(F.lit(rule.model).alias("model"), F.lit(rule.column).alias("column_name"),
                    F.lit(rule.test).alias("test"), F.lit(rule.severity).alias("severity"),
                    failures.alias("failures"))


def quality_report(tables: dict[str, DataFrame], rules: Sequence[Rule] = DECLARED_RULES,
                   raw_files: DataFrame | None = None) -> DataFrame:
    """One row per rule with its failure count and status.

    ``tables`` maps model names to (published) DataFrames. With ``raw_files`` an extra
    rule counts loaded files whose body is not a readable JSON array.
    """
    parts: list[DataFrame] = []
    row_level = ("not_null", "accepted_values", "accepted_range")
    by_model: dict[str, list[Rule]] = {}
    for r in rules:
        if r.test in row_level:
            by_model.setdefault(r.model, []).append(r)
    for model, model_rules in by_model.items():
        counts = tables[model].agg(*_row_level_failures(tables[model], model_rules))
        rows = F.array(*[_report_row(r, F.col(f"_r{i}")) for i, r in enumerate(model_rules)])
        parts.append(counts.select(F.inline(rows)))
    for r in rules:
        if r.test == "unique":
            bad = check_unique(tables[r.model], r.column).agg(F.sum("n_rows").alias("n"))
        elif r.test == "relationships":
            bad = check_relationship(tables[r.model], r.column, tables[r.to], r.field).agg(
                F.sum("n_rows").alias("n"))
        else:
            continue
        parts.append(bad.select(F.inline(F.array(
            _report_row(r, F.coalesce(F.col("n"), F.lit(0)).cast("long"))))))
    if raw_files is not None:
        from matchday.sources.raw_files import quarantine_raw_files
        bad = quarantine_raw_files(raw_files).where(F.col("reason") == "unparseable").agg(F.count(F.lit(1)).alias("n"))
        parts.append(bad.select(F.inline(F.array(_report_row(RAW_FILES_RULE, F.col("n").cast("long"))))))
    report = parts[0]
    for p in parts[1:]:
        report = report.unionByName(p)
    return report.withColumn("status", F.when(F.col("failures") == 0, F.lit("pass"))
                             .otherwise(F.col("severity"))).select(*REPORT_COLUMNS)


def published_tables(spark: SparkSession, names: Sequence[str]) -> dict[str, DataFrame]:
    return {n: spark.table(n) for n in names}
