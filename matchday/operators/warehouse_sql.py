"""Reference SQL (DuckDB dialect) for the staging, dimension, fact and aggregate jobs.

The statements read the input table ``raw_files`` registered as a view and state
each job's result directly, row by row, with window functions where the jobs use
partitioned numbering. They are used to test the Spark jobs, which must return the
same rows. Shared steps are common table expressions composed by :func:`with_steps`.
"""

from __future__ import annotations

# Each element of each readable JSON array, with its 0-based position.
ELEMENTS = """
_elements AS (
    SELECT file_name, load_timestamp, CAST(i - 1 AS INTEGER) AS position, el AS element
    FROM (
        SELECT file_name, load_timestamp, unnest(l) AS el, generate_subscripts(l, 1) AS i
        FROM (SELECT file_name, load_timestamp, json_extract(json_body, '$[*]') AS l
              FROM raw_files
              WHERE json_valid(json_body) AND json_type(json_body) = 'ARRAY')
    )
),
_copies AS (
    SELECT *, CASE WHEN json_type(element) = 'OBJECT'
                   THEN json_extract_string(element, '$.match_id') END AS match_id
    FROM _elements
)"""

SIDES = """
_side_docs AS (
    SELECT c.*, 'home' AS side, json_extract(element, '$.home_team') AS t FROM _copies c
    WHERE match_id IS NOT NULL AND json_type(element, '$.home_team') IS NOT NULL
    UNION ALL
    SELECT c.*, 'away' AS side, json_extract(element, '$.away_team') AS t FROM _copies c
    WHERE match_id IS NOT NULL AND json_type(element, '$.away_team') IS NOT NULL
),
_sides AS (
    SELECT file_name, load_timestamp, position, match_id, side,
           json_extract_string(t, '$.name') AS team_name,
           json_extract_string(t, '$.manager') AS manager,
           json_extract_string(t, '$.formation') AS formation,
           CASE WHEN isfinite(TRY_CAST(json_extract_string(t, '$.score') AS DOUBLE))
                THEN TRY_CAST(json_extract_string(t, '$.score') AS DOUBLE) END AS score,
           CASE WHEN isfinite(TRY_CAST(replace(json_extract_string(t, '$.possession'), '%', '') AS DOUBLE))
                THEN TRY_CAST(replace(json_extract_string(t, '$.possession'), '%', '') AS DOUBLE) / 100.0
           END AS possession
    FROM _side_docs
)"""

STAGED = """
_side_agg AS (
    SELECT match_id,
           max(CASE WHEN side = 'home' THEN team_name END) AS home_team_name,
           max(CASE WHEN side = 'home' THEN manager END) AS home_team_manager,
           max(CASE WHEN side = 'home' THEN formation END) AS home_team_formation,
           max(CASE WHEN side = 'home' THEN score END) AS home_team_score,
           max(CASE WHEN side = 'home' THEN possession END) AS home_team_possession,
           max(CASE WHEN side = 'away' THEN team_name END) AS away_team_name,
           max(CASE WHEN side = 'away' THEN manager END) AS away_team_manager,
           max(CASE WHEN side = 'away' THEN formation END) AS away_team_formation,
           max(CASE WHEN side = 'away' THEN score END) AS away_team_score,
           max(CASE WHEN side = 'away' THEN possession END) AS away_team_possession,
           bool_or(score IS NULL) AS was_game_postponed
    FROM _sides GROUP BY match_id
),
_headers AS (
    SELECT match_id,
           max(CAST(try_strptime(trim(substring(json_extract_string(element, '$.played_on'), 5, 11)),
                                 '%d %b %Y') AS DATE)) AS played_on,
           max(json_extract_string(element, '$.League_Name')) AS league_name,
           max(json_extract_string(element, '$.venue')) AS venue,
           max(CASE WHEN regexp_full_match(trim(replace(json_extract_string(element, '$.attendance'), ',', '')),
                                           '[+-]?[0-9]+')
                    THEN TRY_CAST(trim(replace(json_extract_string(element, '$.attendance'), ',', '')) AS INTEGER)
               END) AS attendance
    FROM _copies WHERE match_id IS NOT NULL GROUP BY match_id
),
_staged AS (
    SELECT s.match_id, home_team_name, home_team_manager, home_team_formation, home_team_score,
           home_team_possession, away_team_name, away_team_manager, away_team_formation,
           away_team_score, away_team_possession, was_game_postponed, played_on, league_name,
           venue, attendance
    FROM _side_agg s JOIN _headers h ON s.match_id = h.match_id
),
_played AS (SELECT * FROM _staged WHERE NOT was_game_postponed)"""


def _bool(field: str) -> str:
    return (f"CASE WHEN json_type(p, '$.{field}') = 'BOOLEAN' "
            f"THEN CAST(json_extract(p, '$.{field}') AS VARCHAR) = 'true' END")


def _double(field: str) -> str:
    return (f"CASE WHEN json_type(p, '$.{field}') IN ('BIGINT', 'UBIGINT', 'DOUBLE') "
            f"THEN CAST(json_extract(p, '$.{field}') AS DOUBLE) END")


def _items(field: str) -> str:
    return (f"CASE WHEN json_type(p, '$.{field}') = 'ARRAY' THEN "
            f"list_transform(json_extract(p, '$.{field}[*]'), lambda x: json_extract_string(x, '$')) END")


def _joined(items: str) -> str:
    return f"CASE WHEN len({items}) > 0 THEN array_to_string({items}, ',') END"


def _count(field: str) -> str:
    return f"CASE WHEN json_type(p, '$.{field}') = 'ARRAY' THEN CAST(json_array_length(p, '$.{field}') AS INTEGER) ELSE 0 END"


_GOAL_TIMES = ("CASE WHEN json_type(p, '$.Goals') = 'ARRAY' THEN list_transform(json_extract(p, '$.Goals[*]'), "
               "lambda x: CASE WHEN json_type(x) = 'OBJECT' THEN json_extract_string(x, '$.time_text') "
               "ELSE json_extract_string(x, '$') END) END")

_STATUS = """CASE
             WHEN started_game AND was_substituted THEN 'Played Subbed Off'
             WHEN started_game AND was_substituted = false THEN 'Played Full Game'
             WHEN was_introduced AND was_substituted THEN 'Played Subbed On and Subbed Off'
             WHEN was_introduced AND coalesce(NOT was_substituted, true) THEN 'Played Subbed On'
             WHEN started_game = false AND was_introduced = false THEN 'Did Not Play'
             ELSE 'Unknown Status' END"""

PLAYERS = f"""
_latest AS (
    SELECT match_id, element FROM (
        SELECT match_id, element,
               row_number() OVER (PARTITION BY match_id
                                  ORDER BY load_timestamp DESC, file_name DESC, position DESC) AS rn
        FROM _copies WHERE match_id IS NOT NULL)
    WHERE rn = 1
),
_team_players AS (
    SELECT match_id, 'home' AS playing_as, json_extract(element, '$.home_team') AS t FROM _latest
    UNION ALL
    SELECT match_id, 'away' AS playing_as, json_extract(element, '$.away_team') AS t FROM _latest
),
_records AS (
    SELECT match_id, playing_as, team_name, e.key AS player_name, e.value AS p
    FROM (SELECT match_id, playing_as, json_extract_string(t, '$.name') AS team_name,
                 unnest(map_entries(json_transform(json_extract(t, '$.players'), '"MAP(VARCHAR, JSON)"'))) AS e
          FROM _team_players WHERE json_type(t, '$.players') = 'OBJECT')
    WHERE e.key <> '_unresolved_goal_events' AND json_type(e.value) = 'OBJECT'
),
_player_fields AS (
    SELECT match_id, playing_as, team_name, player_name,
           json_extract_string(p, '$.ShirtNumber') AS team_number,
           {_bool('WasStarter')} AS started_game,
           {_bool('WasSubstituted')} AS was_substituted,
           {_bool('WasIntroduced')} AS was_introduced,
           {_bool('is_captain')} AS is_captain,
           json_extract_string(p, '$.ReplacedBy') AS replaced_by,
           json_extract_string(p, '$.SubstitutionTime') AS substitution_time,
           json_extract_string(p, '$.YellowCards') AS yellow_cards,
           {_joined(_items('YellowCardMinutes'))} AS yellow_card_minutes,
           {_double('RedCards')} AS red_cards,
           {_joined(_items('RedCardMinutes'))} AS red_card_minutes,
           {_count('Goals')} AS goals_count,
           {_joined(_GOAL_TIMES)} AS goals_array,
           {_count('Assists')} AS assists_count,
           {_joined(_items('Assists'))} AS assists_array,
           {_double('MinutesPlayed')} AS minutes_played
    FROM _records
),
_stage_players AS (
    SELECT player_name, match_id, team_name, team_number,
           CASE WHEN regexp_full_match(team_number, '[0-9]+') THEN TRY_CAST(team_number AS INTEGER) END AS shirt_number,
           started_game, was_substituted, was_introduced, is_captain, replaced_by, substitution_time,
           yellow_cards, yellow_card_minutes, red_cards, red_card_minutes, goals_count, goals_array,
           assists_count, assists_array, minutes_played, playing_as,
           {_STATUS} AS player_status
    FROM _player_fields
)"""

_COUNTRY = ("CASE WHEN strpos(league_name, ' ') > 0 THEN substr(league_name, 1, strpos(league_name, ' ') - 1) "
            "ELSE league_name END")
_SHORT = "CASE WHEN strpos(league_name, ' ') > 0 THEN trim(substr(league_name, strpos(league_name, ' ') + 1)) END"

DIMENSIONS = f"""
_dim_leagues AS (
    SELECT row_number() OVER (ORDER BY lk DESC NULLS LAST) AS league_id, league_name,
           {_COUNTRY} AS country_name, {_SHORT} AS short_name
    FROM (SELECT lower(rtrim(league_name)) AS lk, min(league_name) AS league_name FROM _played GROUP BY 1)
),
_dim_teams AS (
    SELECT row_number() OVER (ORDER BY tk ASC NULLS FIRST, lk ASC NULLS FIRST) AS team_id,
           team_name, league_name, {_COUNTRY} AS country_name, {_SHORT} AS short_name, tk, lk
    FROM (SELECT lower(rtrim(team_name)) AS tk, lower(rtrim(league_name)) AS lk,
                 min(team_name) AS team_name, min(league_name) AS league_name
          FROM (SELECT home_team_name AS team_name, league_name FROM _played
                UNION ALL SELECT away_team_name, league_name FROM _played)
          GROUP BY 1, 2)
),
_dim_managers AS (
    SELECT row_number() OVER (ORDER BY mk ASC NULLS FIRST) AS manager_id, manager_name, mk
    FROM (SELECT lower(rtrim(m)) AS mk, min(m) AS manager_name
          FROM (SELECT replace(home_team_manager, 'Manager: ', '') AS m FROM _played
                UNION ALL SELECT replace(away_team_manager, 'Manager: ', '') FROM _played)
          GROUP BY 1)
),
_dim_match AS (
    SELECT row_number() OVER (ORDER BY match_id) AS game_id, match_id FROM _played
),
_dim_venues AS (
    SELECT row_number() OVER (ORDER BY vk ASC NULLS FIRST) AS venue_id, venue_name,
           CAST(NULL AS INTEGER) AS capacity, CAST(NULL AS INTEGER) AS metoffice, vk
    FROM (SELECT lower(rtrim(venue)) AS vk, min(venue) AS venue_name FROM _played GROUP BY 1)
)"""

DIM_PLAYERS = """
_dim_players AS (
    SELECT row_number() OVER (ORDER BY pk ASC NULLS FIRST, tk ASC NULLS FIRST, team_number ASC NULLS FIRST) AS player_id,
           coalesce(player_name, '') || ' - ' || coalesce(team_name, '') AS player_key,
           player_name, team_name, team_number, pk, tk
    FROM (SELECT lower(rtrim(player_name)) AS pk, lower(rtrim(team_name)) AS tk, team_number,
                 min(player_name) AS player_name, min(team_name) AS team_name
          FROM _stage_players GROUP BY 1, 2, 3)
)"""

FACTS = """
_fact_match AS (
    SELECT row_number() OVER (ORDER BY p.played_on ASC NULLS FIRST, p.match_id) AS row_id,
           dm.game_id, v.venue_id, ht.team_id AS home_team_id, awt.team_id AS away_team_id,
           hm.manager_id AS home_manager_id, am.manager_id AS away_manager_id,
           p.attendance, p.played_on,
           CASE WHEN p.home_team_score > p.away_team_score THEN 'home win'
                WHEN p.home_team_score < p.away_team_score THEN 'away win'
                WHEN p.home_team_score = p.away_team_score THEN 'draw'
                ELSE 'unknown' END AS outcome
    FROM _played p
    LEFT JOIN _dim_match dm ON dm.match_id = p.match_id
    LEFT JOIN _dim_teams ht ON ht.tk = lower(rtrim(p.home_team_name))
                           AND ht.lk IS NOT DISTINCT FROM lower(rtrim(p.league_name))
    LEFT JOIN _dim_teams awt ON awt.tk = lower(rtrim(p.away_team_name))
                           AND awt.lk IS NOT DISTINCT FROM lower(rtrim(p.league_name))
    LEFT JOIN _dim_managers hm ON hm.mk = lower(rtrim(replace(p.home_team_manager, 'Manager: ', '')))
    LEFT JOIN _dim_managers am ON am.mk = lower(rtrim(replace(p.away_team_manager, 'Manager: ', '')))
    LEFT JOIN _dim_venues v ON v.vk = lower(rtrim(p.venue))
),
_team_rows AS (
    SELECT dm.game_id, x.match_id, x.played_on, t.team_id, x.game_role, x.scored, x.conceded,
           x.possession, replace(x.formation, 'Formation: ', '') AS formation,
           CASE WHEN x.scored > x.conceded THEN 3 WHEN x.scored = x.conceded THEN 1 ELSE 0 END AS points
    FROM (SELECT match_id, played_on, league_name, 1 AS game_role, home_team_name AS team_name,
                 home_team_score AS scored, away_team_score AS conceded,
                 home_team_possession AS possession, home_team_formation AS formation FROM _played
          UNION ALL
          SELECT match_id, played_on, league_name, 2, away_team_name, away_team_score, home_team_score,
                 away_team_possession, away_team_formation FROM _played) x
    LEFT JOIN _dim_match dm ON dm.match_id = x.match_id
    LEFT JOIN _dim_teams t ON t.tk = lower(rtrim(x.team_name))
                          AND t.lk IS NOT DISTINCT FROM lower(rtrim(x.league_name))
),
_fact_team_match AS (
    SELECT row_number() OVER (ORDER BY played_on ASC NULLS FIRST, match_id, game_role) AS row_id,
           game_id, team_id, scored, conceded, possession, formation, game_role, points, played_on,
           row_number() OVER (PARTITION BY team_id ORDER BY played_on ASC NULLS FIRST, match_id, game_role)
               AS game_number,
           CASE WHEN game_role = 1 THEN sum(CASE WHEN game_role = 1 THEN 1 ELSE 0 END) OVER (
               PARTITION BY team_id ORDER BY played_on ASC NULLS FIRST, match_id, game_role
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) END AS home_game_number,
           CASE WHEN game_role = 2 THEN sum(CASE WHEN game_role = 2 THEN 1 ELSE 0 END) OVER (
               PARTITION BY team_id ORDER BY played_on ASC NULLS FIRST, match_id, game_role
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) END AS away_game_number
    FROM _team_rows
),
_fact_player_match AS (
    SELECT dp.player_id, dm.game_id, t.team_id, sp.shirt_number,
           CASE WHEN regexp_full_match(trim(sp.yellow_cards), '[+-]?[0-9]+') THEN TRY_CAST(trim(sp.yellow_cards) AS INTEGER) END AS yellow_cards,
           CAST(trunc(sp.red_cards) AS INTEGER) AS red_cards,
           sp.goals_count AS goals, sp.assists_count AS assists,
           CAST(trunc(sp.minutes_played) AS INTEGER) AS minutes_played,
           sp.player_status AS player_match_status,
           CASE WHEN sp.player_status IN ('Played Full Game', 'Played Subbed Off') THEN 'Starter'
                WHEN sp.player_status IN ('Played Subbed On', 'Played Subbed On and Subbed Off') THEN 'Sub'
                WHEN sp.player_status = 'Did Not Play' THEN 'Squad'
                ELSE 'Unknown' END AS player_match_role
    FROM _stage_players sp
    LEFT JOIN _staged sm ON sm.match_id = sp.match_id
    LEFT JOIN _dim_match dm ON dm.match_id = sp.match_id
    LEFT JOIN _dim_players dp ON dp.pk IS NOT DISTINCT FROM lower(rtrim(sp.player_name))
                             AND dp.tk IS NOT DISTINCT FROM lower(rtrim(sp.team_name))
                             AND dp.team_number IS NOT DISTINCT FROM sp.team_number
    LEFT JOIN _dim_teams t ON t.tk = lower(rtrim(sp.team_name))
                          AND t.lk IS NOT DISTINCT FROM lower(rtrim(sm.league_name))
)"""

LEAGUE = """
_league_table AS (
    SELECT f.team_id, t.team_name, t.league_name AS formal_league_name, t.country_name,
           t.short_name AS short_league_name,
           count(*) AS games_played, CAST(sum(points) AS BIGINT) AS total_points,
           count(*) FILTER (WHERE points = 3) AS wins, count(*) FILTER (WHERE points = 0) AS losses,
           count(*) FILTER (WHERE points = 1) AS draws,
           sum(scored) AS total_scored, sum(conceded) AS total_conceded,
           count(*) FILTER (WHERE game_role = 1) AS home_games_played,
           count(*) FILTER (WHERE game_role = 1 AND points = 3) AS home_wins,
           count(*) FILTER (WHERE game_role = 1 AND points = 0) AS home_losses,
           count(*) FILTER (WHERE game_role = 1 AND points = 1) AS home_draws,
           coalesce(sum(scored) FILTER (WHERE game_role = 1), 0) AS home_scored,
           coalesce(sum(conceded) FILTER (WHERE game_role = 1), 0) AS home_conceded,
           CAST(coalesce(sum(points) FILTER (WHERE game_role = 1), 0) AS BIGINT) AS home_points,
           count(*) FILTER (WHERE game_role = 2) AS away_games_played,
           count(*) FILTER (WHERE game_role = 2 AND points = 3) AS away_wins,
           count(*) FILTER (WHERE game_role = 2 AND points = 0) AS away_losses,
           count(*) FILTER (WHERE game_role = 2 AND points = 1) AS away_draws,
           coalesce(sum(scored) FILTER (WHERE game_role = 2), 0) AS away_scored,
           coalesce(sum(conceded) FILTER (WHERE game_role = 2), 0) AS away_conceded,
           CAST(coalesce(sum(points) FILTER (WHERE game_role = 2), 0) AS BIGINT) AS away_points
    FROM _fact_team_match f LEFT JOIN _dim_teams t ON t.team_id = f.team_id
    GROUP BY f.team_id, t.team_name, t.league_name, t.country_name, t.short_name
)"""

_ROLES = (("Starter", "started", "matches_started"), ("Sub", "sub", "matches_as_sub"),
          ("Squad", "squad", "matches_as_squad"))
_MEASURES = ("yellow_cards", "red_cards", "goals", "assists", "minutes_played")


def _role_columns() -> str:
    cols = []
    for role, suffix, games in _ROLES:
        cols += [f"CAST(coalesce(sum(CASE WHEN player_match_role = '{role}' THEN {m} ELSE 0 END), 0) AS BIGINT) "
                 f"AS {m}_when_{suffix}" for m in _MEASURES]
        cols.append(f"count(DISTINCT CASE WHEN player_match_role = '{role}' THEN game_id END) AS {games}")
    return ",\n           ".join(cols)


PLAYER_AGG = f"""
_player_rollup AS (
    SELECT player_id, team_id,
           {", ".join(f"CAST(coalesce(sum({m}), 0) AS BIGINT) AS total_{m}" for m in _MEASURES)},
           count(DISTINCT game_id) AS total_squads_made,
           count(DISTINCT CASE WHEN player_match_role IN ('Starter', 'Sub') THEN game_id END)
               AS total_match_involvements,
           {_role_columns()}
    FROM _fact_player_match GROUP BY player_id, team_id
)"""

MANAGERS = """
_manager_rows AS (
    SELECT match_id, played_on, league_name, home_team_name AS team_name, home_team_manager AS manager FROM _played
    UNION ALL
    SELECT match_id, played_on, league_name, away_team_name, away_team_manager FROM _played
),
_manager_marks AS (
    SELECT * EXCLUDE (team_name, league_name), upper(trim(replace(manager, 'Manager: ', ''))) AS manager_name
    FROM (SELECT *, lower(rtrim(team_name)) AS tk, lower(rtrim(league_name)) AS lk,
                 min(team_name) OVER (PARTITION BY lower(rtrim(team_name)), lower(rtrim(league_name))) AS team,
                 min(league_name) OVER (PARTITION BY lower(rtrim(team_name)), lower(rtrim(league_name))) AS league
          FROM _manager_rows)
    WHERE manager IS NOT NULL
),
_manager_changes AS (
    SELECT team AS team_name, league AS league_name, match_id, played_on, manager_name, changed,
           sum(changed) OVER (PARTITION BY tk, lk ORDER BY played_on ASC NULLS FIRST, match_id
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS spell
    FROM (SELECT *, CASE WHEN row_number() OVER w = 1 THEN 0
                         WHEN manager_name <> lag(manager_name) OVER w THEN 1 ELSE 0 END AS changed
          FROM _manager_marks
          WINDOW w AS (PARTITION BY tk, lk ORDER BY played_on ASC NULLS FIRST, match_id))
),
_manager_spells AS (
    SELECT team_name, league_name, manager_name, spell, effective_date,
           lead(effective_date, 1, DATE '9999-12-31')
               OVER (PARTITION BY lower(rtrim(team_name)), lower(rtrim(league_name)) ORDER BY spell) AS end_date
    FROM (SELECT team_name, league_name, spell, min(manager_name) AS manager_name,
                 min(played_on) AS effective_date
          FROM _manager_changes GROUP BY team_name, league_name, spell)
),
_team_manager_history AS (
    SELECT row_number() OVER (ORDER BY lower(rtrim(s.team_name)) ASC NULLS FIRST,
                                       lower(rtrim(s.league_name)) ASC NULLS FIRST,
                                       s.effective_date ASC NULLS FIRST, s.spell) AS team_manager_id,
           t.team_id, m.manager_id, s.effective_date, s.end_date,
           CASE WHEN s.end_date = DATE '9999-12-31' THEN 1 ELSE 0 END AS is_current
    FROM _manager_spells s
    JOIN _dim_teams t ON t.tk = lower(rtrim(s.team_name))
                     AND t.lk IS NOT DISTINCT FROM lower(rtrim(s.league_name))
    JOIN _dim_managers m ON upper(trim(replace(m.manager_name, 'Manager: ', ''))) = s.manager_name
),
_manager_results AS (
    SELECT game_id, 'home' AS side, home_manager_id AS manager_id, home_team_id AS team_id,
           CASE outcome WHEN 'home win' THEN 'win' WHEN 'away win' THEN 'loss' WHEN 'draw' THEN 'draw'
                ELSE 'unknown' END AS result
    FROM _fact_match
    UNION ALL
    SELECT game_id, 'away', away_manager_id, away_team_id,
           CASE outcome WHEN 'away win' THEN 'win' WHEN 'home win' THEN 'loss' WHEN 'draw' THEN 'draw'
                ELSE 'unknown' END
    FROM _fact_match
)"""


def _pct(n: str, d: str) -> str:
    """Half-up percentage to two places, exact on integers."""
    return f"CASE WHEN {d} > 0 THEN (({n}) * 20000 + ({d})) // (2 * ({d})) / 100.0 END"


def _manager_block(prefix: str, cond: str) -> str:
    d = f"count(*) FILTER (WHERE {cond})"
    w = f"count(*) FILTER (WHERE {cond} AND result = 'win')"
    lo = f"count(*) FILTER (WHERE {cond} AND result = 'loss')"
    dr = f"count(*) FILTER (WHERE {cond} AND result = 'draw')"
    games = "total_games_played" if prefix == "" else f"{prefix}games_played"
    return (f"{d} AS {games}, {_pct(w, d)} AS {prefix}games_won_pct, "
            f"{_pct(lo, d)} AS {prefix}games_lost_pct, {_pct(dr, d)} AS {prefix}games_drawn_pct")


MANAGER_SUMMARY = f"""
_manager_summary AS (
    SELECT r.manager_id, r.team_id, t.team_name, t.league_name, t.country_name, t.short_name,
           m.manager_name,
           {_manager_block("", "true")},
           {_manager_block("home_", "side = 'home'")},
           {_manager_block("away_", "side = 'away'")}
    FROM _manager_results r
    LEFT JOIN _dim_teams t ON t.team_id = r.team_id
    LEFT JOIN _dim_managers m ON m.manager_id = r.manager_id
    GROUP BY r.manager_id, r.team_id, t.team_name, t.league_name, t.country_name, t.short_name, m.manager_name
)"""


def with_steps(body: str, *steps: str) -> str:
    return "WITH " + ",".join(steps) + "\n" + body


_BASE = (ELEMENTS, SIDES, STAGED)
_MARTS = _BASE + (DIMENSIONS,)
_PLAYER_MARTS = _MARTS + (PLAYERS, DIM_PLAYERS, FACTS)

_MATCH_COLS = ("match_id, home_team_name, home_team_manager, home_team_formation, home_team_score, "
               "home_team_possession, away_team_name, away_team_manager, away_team_formation, "
               "away_team_score, away_team_possession, was_game_postponed, played_on, league_name, "
               "venue, attendance")

MATCH_SIDES_SQL = with_steps(
    "SELECT file_name, load_timestamp, position, match_id, side, team_name, manager, formation, score, possession FROM _sides",
    ELEMENTS, SIDES)
STAGE_MATCHES_SQL = with_steps(f"SELECT {_MATCH_COLS} FROM _staged", *_BASE)
PLAYED_MATCHES_SQL = with_steps(f"SELECT {_MATCH_COLS} FROM _played", *_BASE)
POSTPONED_MATCHES_SQL = with_steps(f"SELECT {_MATCH_COLS} FROM _staged WHERE was_game_postponed", *_BASE)
LATEST_MATCH_COPIES_SQL = with_steps("""
SELECT match_id, arg_max(file_name, (load_timestamp, file_name, position)) AS file_name,
       max(load_timestamp) AS load_timestamp,
       arg_max(position, (load_timestamp, file_name, position)) AS position,
       count(*) AS n_copies, count(DISTINCT file_name) AS n_files
FROM _copies WHERE match_id IS NOT NULL GROUP BY match_id""", ELEMENTS)
STAGE_PLAYERS_SQL = with_steps("SELECT * FROM _stage_players", ELEMENTS, PLAYERS)
PLAYER_STATUS_SQL = with_steps(
    "SELECT match_id, playing_as, player_name, started_game, was_introduced, was_substituted, player_status "
    "FROM _stage_players", ELEMENTS, PLAYERS)
PLAYER_EVENT_LISTS_SQL = with_steps(
    "SELECT match_id, playing_as, player_name, yellow_card_minutes, red_card_minutes, goals_count, "
    "goals_array, assists_count, assists_array FROM _stage_players", ELEMENTS, PLAYERS)
DIM_LEAGUES_SQL = with_steps("SELECT league_id, league_name, country_name, short_name FROM _dim_leagues", *_MARTS)
DIM_TEAMS_SQL = with_steps(
    "SELECT team_id, team_name, league_name, country_name, short_name FROM _dim_teams", *_MARTS)
DIM_MANAGERS_SQL = with_steps("SELECT manager_id, manager_name FROM _dim_managers", *_MARTS)
DIM_MATCH_SQL = with_steps("SELECT game_id, match_id FROM _dim_match", *_MARTS)
DIM_VENUES_SQL = with_steps("SELECT venue_id, venue_name, capacity, metoffice FROM _dim_venues", *_MARTS)
DIM_PLAYERS_SQL = with_steps(
    "SELECT player_id, player_key, player_name, team_name, team_number FROM _dim_players",
    ELEMENTS, PLAYERS, DIM_PLAYERS)
FACT_MATCH_SQL = with_steps("SELECT * FROM _fact_match", *_PLAYER_MARTS)
FACT_TEAM_MATCH_SQL = with_steps("SELECT * FROM _fact_team_match", *_PLAYER_MARTS)
GAME_NUMBERS_SQL = with_steps(
    "SELECT team_id, game_id, game_role, game_number, home_game_number, away_game_number FROM _fact_team_match",
    *_PLAYER_MARTS)
FACT_PLAYER_MATCH_SQL = with_steps("SELECT * FROM _fact_player_match", *_PLAYER_MARTS)
ATTENDANCE_BY_HOME_TEAM_SQL = with_steps("""
SELECT t.team_id, t.team_name, t.league_name, t.country_name, t.short_name, f.attendance, f.played_on
FROM _fact_match f LEFT JOIN _dim_teams t ON t.team_id = f.home_team_id""", *_PLAYER_MARTS)
LEAGUE_TABLE_SQL = with_steps("SELECT * FROM _league_table", *_PLAYER_MARTS, LEAGUE)
LEAGUE_TABLE_FROM_RAW_SQL = with_steps(
    "SELECT team_id, team_name, formal_league_name, games_played, total_points, wins, losses, draws, "
    "total_scored, total_conceded FROM _league_table", *_PLAYER_MARTS, LEAGUE)
PLAYER_TOTALS_SQL = with_steps(
    "SELECT player_id, team_id, total_yellow_cards, total_red_cards, total_goals, total_assists, "
    "total_minutes_played, total_squads_made, total_match_involvements FROM _player_rollup",
    *_PLAYER_MARTS, PLAYER_AGG)
PLAYER_ROLE_SPLITS_SQL = with_steps(
    "SELECT * EXCLUDE (total_yellow_cards, total_red_cards, total_goals, total_assists, "
    "total_minutes_played, total_squads_made, total_match_involvements) FROM _player_rollup",
    *_PLAYER_MARTS, PLAYER_AGG)
PLAYER_SUMMARY_SQL = with_steps("""
SELECT dp.player_name, r.*,
       CASE WHEN total_minutes_played <> 0 THEN total_goals * 90.0 / total_minutes_played END AS goals_per_90,
       CASE WHEN total_minutes_played <> 0 THEN total_assists * 90.0 / total_minutes_played END AS assists_per_90,
       CASE WHEN total_minutes_played <> 0 THEN (total_goals + total_assists) * 90.0 / total_minutes_played END
           AS goal_contribution_per_90,
       CASE WHEN total_minutes_played <> 0 THEN (total_yellow_cards + total_red_cards) * 90.0 / total_minutes_played END
           AS cards_per_90,
       CASE WHEN total_goals <> 0 THEN goals_when_started * 100.0 / total_goals END AS pct_goals_when_started,
       CASE WHEN total_goals <> 0 THEN goals_when_sub * 100.0 / total_goals END AS pct_goals_when_sub,
       CASE WHEN total_goals <> 0 THEN goals_when_squad * 100.0 / total_goals END AS pct_goals_when_squad,
       t.team_name, t.league_name, t.country_name, t.short_name
FROM _player_rollup r
LEFT JOIN _dim_players dp ON dp.player_id = r.player_id
LEFT JOIN _dim_teams t ON t.team_id = r.team_id""", *_PLAYER_MARTS, PLAYER_AGG)
MANAGER_CHANGES_SQL = with_steps("SELECT * FROM _manager_changes", *_PLAYER_MARTS, MANAGERS)
MANAGER_SPELLS_SQL = with_steps("SELECT * FROM _manager_spells", *_PLAYER_MARTS, MANAGERS)
TEAM_MANAGER_HISTORY_SQL = with_steps("SELECT * FROM _team_manager_history", *_PLAYER_MARTS, MANAGERS)
MANAGER_RESULTS_SQL = with_steps("SELECT * FROM _manager_results", *_PLAYER_MARTS, MANAGERS)
MANAGER_SUMMARY_SQL = with_steps("SELECT * FROM _manager_summary", *_PLAYER_MARTS, MANAGERS, MANAGER_SUMMARY)

REFERENCE_SQL = {
    "match_sides": MATCH_SIDES_SQL,
    "stage_matches": STAGE_MATCHES_SQL,
    "played_matches": PLAYED_MATCHES_SQL,
    "postponed_matches": POSTPONED_MATCHES_SQL,
    "latest_match_copies": LATEST_MATCH_COPIES_SQL,
    "stage_players": STAGE_PLAYERS_SQL,
    "player_status": PLAYER_STATUS_SQL,
    "player_event_lists": PLAYER_EVENT_LISTS_SQL,
    "dim_leagues": DIM_LEAGUES_SQL,
    "dim_teams": DIM_TEAMS_SQL,
    "dim_managers": DIM_MANAGERS_SQL,
    "dim_match": DIM_MATCH_SQL,
    "dim_venues": DIM_VENUES_SQL,
    "dim_players": DIM_PLAYERS_SQL,
    "fact_match": FACT_MATCH_SQL,
    "fact_team_match": FACT_TEAM_MATCH_SQL,
    "game_numbers": GAME_NUMBERS_SQL,
    "fact_player_match": FACT_PLAYER_MATCH_SQL,
    "attendance_by_home_team": ATTENDANCE_BY_HOME_TEAM_SQL,
    "league_table": LEAGUE_TABLE_SQL,
    "league_table_from_raw": LEAGUE_TABLE_FROM_RAW_SQL,
    "player_totals": PLAYER_TOTALS_SQL,
    "player_role_splits": PLAYER_ROLE_SPLITS_SQL,
    "player_summary": PLAYER_SUMMARY_SQL,
    "manager_changes": MANAGER_CHANGES_SQL,
    "manager_spells": MANAGER_SPELLS_SQL,
    "team_manager_history": TEAM_MANAGER_HISTORY_SQL,
    "manager_results": MANAGER_RESULTS_SQL,
    "manager_summary": MANAGER_SUMMARY_SQL,
}
