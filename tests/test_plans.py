"""Plan shape of the staging jobs: each JSON element is parsed into a map once, and the
raw scan reads only the columns a job uses (match staging merges every copy, so it
needs no file name or load time)."""

from __future__ import annotations

import re

from matchday.operators import staging as S
from matchday.sources import tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_each_element_is_parsed_once(spark, data_dir):
    raw = tables.raw_files(spark, f"{data_dir}/sf0.001")
    for df in (S.stage_matches(raw), S.latest_match_copies(raw), S.stage_players(raw)):
        plan = _plan(df)
        assert len(re.findall(r"from_json\(MapType\(StringType,StringType", plan)) == 1, plan


def test_raw_scan_reads_only_the_columns_each_job_uses(spark, data_dir):
    raw = tables.raw_files(spark, f"{data_dir}/sf0.001")
    matches = re.findall(r"ReadSchema: (struct<[^>]*>)", _plan(S.stage_matches(raw)))
    assert matches == ["struct<json_body:string>"], matches
    players = re.findall(r"ReadSchema: (struct<[^>]*>)", _plan(S.stage_players(raw)))
    assert players == ["struct<file_name:string,json_body:string,load_timestamp:timestamp>"], players
