"""Explicit schemas of the inputs and of the parsed parts of match documents.

Match documents are never schema-inferred: player maps are keyed by player name, so
inference would turn every name into a struct field.
"""

from __future__ import annotations

from pyspark.sql.types import (BooleanType, IntegerType, StringType, StructField,
                               StructType, TimestampType)

RAW_FILES = StructType([
    StructField("file_name", StringType()),
    StructField("json_body", StringType()),
    StructField("load_timestamp", TimestampType()),
])

LEDGER = StructType([
    StructField("match_id", StringType()),
    StructField("status", StringType()),
    StructField("version", IntegerType()),
])

# One side of a match document, as needed for match staging (players left as text).
TEAM_FIELDS = "name string, manager string, formation string, score string, possession string"

# One side of a match document, as needed for player staging.
TEAM_PLAYERS = "name string, players map<string,string>"

# One player record. Minutes, counts and shirt may arrive as text or numbers; the
# staged types are applied afterwards. Goals may be objects or plain time strings,
# so every list is read as text items.
PLAYER_FIELDS = (
    "ShirtNumber string, is_captain boolean, WasStarter boolean, "
    "WasSubstituted boolean, WasIntroduced boolean, "
    "SubstitutionTime string, ReplacedBy string, SubbedOnMinute string, "
    "MinutesPlayed double, YellowCards string, YellowCardMinutes array<string>, "
    "RedCards double, RedCardMinutes array<string>, "
    "Goals array<string>, Assists array<string>"
)

# Key under which unmatched goal events are stored in the home player map.
UNRESOLVED_GOALS_KEY = "_unresolved_goal_events"

MATCH_PAGE_COLUMNS = ("match_id", "league_name", "period", "url", "html", "fetch_ok", "fetched_at")

LEDGER_DOC = StructType([StructField("identifiers", StringType())])

BOOL = BooleanType()
