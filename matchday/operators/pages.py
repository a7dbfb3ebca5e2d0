"""Page-table extraction: fetched listing and match pages -> ids, headers, lineups and events.

Listing pages are read with native regular expressions. Match pages go through one
Arrow-batched Python pass (:func:`page_fragments`) that returns the raw texts of the
elements the jobs need; every rule after that - cleaning, token grammars, card
colours, classification, numbering - is a native Spark expression.

"Clean" means NFKC and then stripping white space, both done in the page pass; an empty
result is NULL. What is cut out of a text here is stripped again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from matchday.functions import html_fragments as H
from matchday.functions.numbering import spread_rows

# White space as Python's str.strip() sees it.
_WS = "".join(c for c in map(chr, range(0x3001)) if c.isspace())

# Goal minute inside a visible text block: digits, a straight or curly apostrophe,
# optional added time, optional pen or og, with spaces allowed between the parts.
GOAL_TIME_PATTERN = r"(?iU)(\d+\s*['’]\s*(?:\+\s*\d+)?\s*(?:pen|og)?)"

# Goal description: starts with Goal, Own Goal or Penalty, any case.
GOAL_DESCRIPTION_PATTERN = r"(?iU)^(Goal|Own Goal|Penalty)\b"

# Substitution piece: a name, white space, the minute, an apostrophe, optional added time.
SUBSTITUTION_PATTERN = r"(?U)(.+?)\s+(\d+)'(?:\+\d+)?$"

# Assist group: a name of word characters, spaces, dots, hyphens and apostrophes,
# then a parenthesised, comma-separated list of minutes.
ASSIST_PATTERN = r"(?U)([\w\s.\-'’]+)\s*\(([^)]+)\)"

# Listed match ids: the data-tipo-topic-id attribute of li elements.
LISTED_ID_PATTERN = r"""(?is)<li\b[^>]*?\sdata-tipo-topic-id\s*=\s*("[^"]*"|'[^']*')"""

PAGE_KEYS = ("match_id", "league_name", "period")


def strip_ws(c: Column) -> Column:
    return F.btrim(c, F.lit(_WS))


def clean(c: Column | str) -> Column:
    """Strip white space; empty text gives NULL."""
    s = strip_ws(F.col(c) if isinstance(c, str) else c)
    return F.when(s != F.lit(""), s)


def filled(c: Column | str) -> Column:
    """A text that the page pass has cleaned; empty text gives NULL."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c != F.lit(""), c)


# Listing pages ---------------------------------------------------------------------

def listed_matches(listing_pages: DataFrame) -> DataFrame:
    """Match ids listed on each fetched listing page, in page order, duplicates kept.

    Ids are pulled from the HTML where the page is read; repeated copies of a page
    are then dropped on (league, period, url, ids), so the de-duplicating shuffle
    carries the short id lists and never the pages.
    """
    quoted = F.regexp_extract_all("html", F.lit(LISTED_ID_PATTERN), 1)
    pages = (listing_pages.where(F.col("fetch_ok") & F.col("html").isNotNull())
             .select("league_name", "period", "url", quoted.alias("quoted")).dropDuplicates())
    return (pages.select("league_name", "period", "url", F.posexplode("quoted").alias("position", "q"))
            .select("league_name", "period", "url", F.col("position").cast("int"),
                    F.expr("substring(q, 2, length(q) - 2)").alias("match_id")))


# Match pages -----------------------------------------------------------------------

def page_fragments(pages: DataFrame, *more_keys: str) -> DataFrame:
    """The page pass: one row per page with the raw texts the page jobs read.

    ``pages`` needs ``match_id, league_name, period, html``, and ``more_keys``, which are
    handed on. The helper module is shipped to executors by value, so they need nothing but
    the standard library and pyarrow.
    """
    from pyspark import cloudpickle
    from pyspark.sql.pandas.types import to_arrow_schema

    cloudpickle.register_pickle_by_value(H)
    keys = [*PAGE_KEYS, *more_keys]
    key_schema = pages.select(*keys).schema
    out_schema = StructType(key_schema.fields + StructType.fromDDL(H.FRAGMENT_FIELDS).fields)
    arrow_schema = to_arrow_schema(out_schema)
    body = H.fragment_batches

    def run(batches):
        return body(batches, arrow_schema, keys)

    return pages.select(*keys, "html").mapInArrow(run, out_schema)


def latest_fragments(match_pages: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """The page pass over each match's latest page that was fetched (identical copies count once).

    With ``ids`` (match_id), only those matches are read.

    Pages are read where they are stored, if they are spread over the cluster, and only their
    fragments move, a small part of the HTML. The few pages that a later fetch replaced are read for nothing.
    """
    good = spread_rows(match_pages, F.col("fetch_ok") & F.col("html").isNotNull())
    if ids is not None:
        good = good.join(ids, "match_id", "left_semi")
    parsed = page_fragments(good.withColumn("_fetched", F.unix_micros("fetched_at")), "_fetched")
    values = [c for c in parsed.columns if c not in ("match_id", "_fetched")]
    return (parsed.groupBy("match_id").agg(F.max_by(F.struct(*values), "_fetched").alias("p")).select("match_id", "p.*"))


def match_headers(fragments: DataFrame) -> DataFrame:
    """Date text, venue and attendance text of each match page.

    The venue is the text after the first ``Venue:`` (the whole text without one);
    the attendance is the text after the last ``Attendance:``.
    """
    venue = F.col("venue_text")
    at = F.instr(venue, "Venue:")
    after_first = F.when(at > 0, F.substr(venue, at + 6)).otherwise(venue)
    return fragments.select(
        *PAGE_KEYS,
        filled("played_on_text").alias("played_on"),
        clean(after_first).alias("venue"),
        clean(F.substring_index("attendance_text", "Attendance:", -1)).alias("attendance"))


def team_sheets(fragments: DataFrame) -> DataFrame:
    """Name, score, possession, formation and manager per match page and side."""
    two = F.size("possession") >= 2
    sides = F.array(
        F.struct(F.lit("home").alias("side"), F.col("home_name").alias("team_name"),
                 filled("home_score_text").alias("score"),
                 F.when(two, filled(F.get("possession", 0))).alias("possession"),
                 filled(F.get("formations", 0)).alias("formation"),
                 filled("home_manager_text").alias("manager")),
        F.struct(F.lit("away").alias("side"), F.col("away_name").alias("team_name"),
                 filled("away_score_text").alias("score"),
                 F.when(two, filled(F.get("possession", 1))).alias("possession"),
                 filled(F.get("formations", 1)).alias("formation"),
                 filled("away_manager_text").alias("manager")))
    return fragments.select("match_id", F.inline(sides))


def _entries(fragments: DataFrame) -> DataFrame:
    return (fragments.where("lineup_complete")
            .select("match_id", F.inline("entries"))
            .withColumn("player_name", F.when(F.col("has_name"), filled("name_text"))
                        .otherwise(F.lit("Unknown"))))


def lineup_entries(fragments: DataFrame) -> DataFrame:
    """Every player listed in the four lineup lists; no rows when any list is missing."""
    return _entries(fragments).select(
        "match_id", "side", "list", "position", "player_name",
        F.when(F.col("has_shirt"), filled("shirt_text")).otherwise(F.lit("N/A")).alias("shirt"),
        F.coalesce(F.col("captain_text") == F.lit("(c)"), F.lit(False)).alias("is_captain"))


def _card_colour(src: Column) -> Column:
    return (F.when(src.contains("redcard") | src.contains("second-yellow-card"), F.lit("red"))
            .when(src.contains("yellowcard"), F.lit("yellow")))


def card_events(fragments: DataFrame) -> DataFrame:
    """One row per card image in a lineup entry, with its colour and minute text."""
    cards = F.filter(F.transform("images", lambda i: F.struct(_card_colour(i["src"]).alias("card"),
                                                              i["minute_text"].alias("minute_text"))),
                     lambda c: c["card"].isNotNull())
    return (_entries(fragments)
            .select("match_id", "side", "list", "position", "player_name",
                    F.posexplode(cards).alias("seq", "c"))
            .select("match_id", "side", "list", "position", "player_name",
                    F.col("seq").cast("int"), F.col("c.card").alias("card"),
                    filled("c.minute_text").alias("minute")))


def substitution_events(fragments: DataFrame) -> DataFrame:
    """Each listed substitution that reads as a name and a minute; added time dropped."""
    kept = F.filter("subs", lambda s: s.rlike(SUBSTITUTION_PATTERN))
    return (_entries(fragments)
            .select("match_id", "side", "list", "position", "player_name",
                    F.posexplode(kept).alias("seq", "piece"))
            .select("match_id", "side", "list", "position", "player_name",
                    F.col("seq").cast("int"),
                    strip_ws(F.regexp_extract("piece", SUBSTITUTION_PATTERN, 1)).alias("replaced_by"),
                    F.regexp_extract("piece", SUBSTITUTION_PATTERN, 2).try_cast("int").alias("minute")))


def _goal_type(description: Column) -> Column:
    d = F.lower(description)
    return (F.when(d.startswith("own goal"), F.lit("OWN_GOAL"))
            .when(d.startswith("penalty"), F.lit("PENALTY")).otherwise(F.lit("NORMAL")))


def goal_tokens(fragments: DataFrame) -> DataFrame:
    """Goal events with ``token``, the rank of the minute among its item's distinct minutes."""
    items = fragments.select("match_id", F.inline("goal_items"))
    description = F.get(F.filter("hidden", lambda h: h.rlike(GOAL_DESCRIPTION_PATTERN)), 0)
    found = F.transform("blocks", lambda b: F.regexp_extract(b, GOAL_TIME_PATTERN, 1))
    tokens = F.array_distinct(F.transform(
        F.filter(found, lambda t: t != F.lit("")),
        lambda t: F.regexp_replace(strip_ws(t), r"(?U)\s+", " ")))
    typed = (items.withColumn("scorer", filled("scorer_text"))
             .withColumn("description", description)
             .where(F.col("has_scorer") & F.col("scorer").isNotNull() & F.col("description").isNotNull())
             .withColumn("type", _goal_type(F.col("description"))))
    other = F.when(F.col("container") == "home", F.lit("away")).otherwise(F.lit("home"))
    return (typed.select("match_id", "container", F.col("item").cast("int"), "scorer", "type",
                         F.posexplode(tokens).alias("token", "time_text"))
            .select("match_id", "container", "item", "scorer", "time_text", "type",
                    F.when(F.col("type") == "OWN_GOAL", other).otherwise(F.col("container"))
                    .alias("credited_team_side"),
                    F.col("token").cast("int")))


GOAL_EVENT_COLUMNS = ("match_id", "container", "item", "scorer", "time_text", "type",
                      "credited_team_side")


def goal_events(fragments: DataFrame) -> DataFrame:
    """Goal events: scorer, minute text, goal type and the side credited."""
    return goal_tokens(fragments).select(*GOAL_EVENT_COLUMNS)


def assist_events(fragments: DataFrame) -> DataFrame:
    """One row per assist minute per player, per side, in text order."""
    sides = F.array(F.struct(F.lit("home").alias("side"), F.col("home_assist_text").alias("t")),
                    F.struct(F.lit("away").alias("side"), F.col("away_assist_text").alias("t")))
    per_side = fragments.select("match_id", F.inline(sides)).where(F.col("t").isNotNull())
    groups = F.arrays_zip(F.regexp_extract_all("t", F.lit(ASSIST_PATTERN), 1).alias("name"),
                          F.regexp_extract_all("t", F.lit(ASSIST_PATTERN), 2).alias("times"))
    assists = F.flatten(F.transform(groups, lambda g: F.transform(
        F.split(g["times"], ","),
        lambda t: F.struct(g["name"].alias("name"), strip_ws(t).alias("time_text")))))
    return (per_side.select("match_id", "side", F.posexplode(assists).alias("seq", "a"))
            .select("match_id", "side", F.col("seq").cast("int"),
                    clean("a.name").alias("player_name"), F.col("a.time_text")))


# Coverage --------------------------------------------------------------------------

HEADER_FIELDS = ("played_on", "venue", "attendance")
SHEET_FIELDS = ("team_name", "score", "possession", "formation", "manager")


def extraction_coverage(fragments: DataFrame) -> DataFrame:
    """How many pages of each league and month yield each field, so that changed markup shows.

    A field of the team sheets counts if both sides have it; the lineup, if any player is
    listed. Empty text is no value.
    """
    def has(field: str) -> Column:
        return F.coalesce(F.col(field) != "", F.lit(False))

    sheets = team_sheets(fragments).groupBy("match_id").agg(*(F.min(has(f)).alias(f) for f in SHEET_FIELDS))
    listed = lineup_entries(fragments).select("match_id", F.lit("x").alias("lineup")).distinct()
    pages = (match_headers(fragments).select(*PAGE_KEYS, *(has(f).alias(f) for f in HEADER_FIELDS))
             .join(sheets, "match_id", "left").join(listed, "match_id", "left").withColumn("lineup", has("lineup")))
    fields = F.explode(F.array(*(F.struct(F.lit(f).alias("field"), F.col(f).alias("found"))
                                 for f in (*HEADER_FIELDS, *SHEET_FIELDS, "lineup")))).alias("f")
    counts = (pages.select("league_name", "period", fields).groupBy("league_name", "period", "f.field")
              .agg(F.count(F.lit(1)).alias("pages"), F.count_if("f.found").cast("long").alias("filled")))
    return counts.withColumn("share", F.col("filled") / F.col("pages"))


# Described goal minutes ------------------------------------------------------------

# A minute in a hidden description: a number, optionally ' minutes' and ' plus N'.
DESCRIBED_MINUTE_PATTERN = r"(\d+)(?: minutes(?: plus (\d+))?)?"


def described_goals(fragments: DataFrame) -> DataFrame:
    """Goal minutes read from the hidden goal descriptions, in three text styles.

    * ``plain``: descriptions containing ``Goal``; minutes as ``45'`` or ``45' +2``.
    * ``own_goal_suffix``: as plain with a closing apostrophe on added time
      (``45' +2'``) and `` (OG)`` on every minute when the item's first text block
      mentions ``og``.
    * ``typed``: descriptions containing ``Goal`` or ``Penalty``; minutes as ``45'+2``
      followed by `` - P``, `` - O`` or `` - S`` from the text block at the same
      position (``pen`` wins over ``og``).
    """
    items = fragments.select("match_id", F.inline("goal_items")).where(F.col("has_scorer"))
    desc = F.concat_ws(", ", F.col("hidden"))
    minutes = F.regexp_extract_all(desc, F.lit(DESCRIBED_MINUTE_PATTERN), 1)
    extras = F.regexp_extract_all(desc, F.lit(DESCRIBED_MINUTE_PATTERN), 2)
    zipped = F.arrays_zip(minutes.alias("m"), extras.alias("x"))
    first_block = F.lower(F.coalesce(F.get("blocks", 0), F.lit("")))

    def style(name: str, cond: Column, fmt) -> DataFrame:
        return (items.where(cond)
                .select("match_id", "container", F.col("item").cast("int"),
                        filled("scorer_text").alias("scorer"), F.lit(name).alias("style"),
                        F.posexplode(zipped).alias("seq", "z"), "blocks")
                .select("match_id", "container", "item", "scorer", "style", F.col("seq").cast("int"),
                        fmt(F.col("z.m"), F.col("z.x"), F.col("seq")).alias("minute_text")))

    def plain(m, x, _):
        return F.when(x != "", F.concat(m, F.lit("' +"), x)).otherwise(F.concat(m, F.lit("'")))

    def suffix(m, x, _):
        base = F.when(x != "", F.concat(m, F.lit("' +"), x, F.lit("'"))).otherwise(F.concat(m, F.lit("'")))
        return F.when(first_block.contains("og"), F.concat(base, F.lit(" (OG)"))).otherwise(base)

    def typed(m, x, seq):
        block = F.lower(F.coalesce(F.get(F.col("blocks"), seq), F.lit("")))
        kind = (F.when(block.contains("pen"), F.lit(" - P")).when(block.contains("og"), F.lit(" - O"))
                .otherwise(F.lit(" - S")))
        base = F.when(x != "", F.concat(m, F.lit("'+"), x)).otherwise(F.concat(m, F.lit("'")))
        return F.concat(base, kind)

    has_goal = desc.contains("Goal")
    return (style("plain", has_goal, plain)
            .unionByName(style("own_goal_suffix", has_goal, suffix))
            .unionByName(style("typed", has_goal | desc.contains("Penalty"), typed)))
