"""Small hand-made inputs: match documents wrapped as loaded batch files.

All names, teams and values here are invented for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

from matchday.schemas import RAW_FILES


def team(name, manager, score, possession="50%", formation="4-4-2", players=None):
    return {"name": name, "manager": manager, "formation": formation, "score": score,
            "possession": possession, "players": players or {}}


def match(match_id, played_on, home, away, league="Northern League One", venue="Ash Park",
          attendance="12,345"):
    doc = {"match_id": match_id, "played_on": played_on, "venue": venue, "attendance": attendance,
           "League_Name": league}
    if home is not ...:
        doc["home_team"] = home
    if away is not ...:
        doc["away_team"] = away
    return doc


def raw_rows(*files, start=dt.datetime(2025, 3, 2, 2, 0, 0)):
    """Rows of the raw table: (file name, list of documents or raw body text)."""
    rows = []
    for i, (name, docs) in enumerate(files):
        body = docs if isinstance(docs, str) else json.dumps(docs, indent=2, ensure_ascii=False)
        rows.append((name, body, start + dt.timedelta(hours=i)))
    return rows


def raw_df(spark, *files, start=dt.datetime(2025, 3, 2, 2, 0, 0)):
    return spark.createDataFrame(raw_rows(*files, start=start), RAW_FILES)


def golden_season():
    """Five matches of three teams; m4 is postponed (no scores)."""
    return [
        match("m1", "Sat 1 Feb 2025", team("Ash", "Adair", "2"), team("Birch", "Brook", "1")),
        match("m2", "Sat 8 Feb 2025", team("Birch", "Brook", "0"), team("Cedar", "Cole", "0")),
        match("m3", "Sat 15 Feb 2025", team("Cedar", "Cole", "3"), team("Ash", "Dunn", "1")),
        match("m4", "Sat 22 Feb 2025", team("Ash", None, None), team("Cedar", None, None)),
        match("m5", "Sat 1 Mar 2025", team("Birch", "Brook", "0"), team("Ash", "Adair", "1")),
    ]
