"""State sizes against counts of the groups that each job has met."""

from __future__ import annotations

from loglake.plans.sql_fragments import PAYLOAD_TEXT
from loglake.streaming import jobs
from tests.conftest import duck_for, tables_dir

GROUPS = f"""
WITH r AS (SELECT CAST("timestamp" AT TIME ZONE 'UTC' AS DATE) AS day, "timestamp" AS ts,
                  string_split({PAYLOAD_TEXT}, '|') AS t FROM sdp_messages),
     kept AS (SELECT day, ts, substr(t[2], 1, 10) AS d, t[5] AS app FROM r WHERE t[10] = 'sms' AND t[16] = 'mt'),
     ids AS (SELECT day, t[1] AS id FROM r WHERE len(t) >= 50 AND regexp_full_match(t[1], '[0-9]{{15}}'))
SELECT day, count(*) AS n,
       (SELECT count(*) FROM (SELECT DISTINCT ts, d, app FROM kept WHERE kept.day <= r.day)),
       (SELECT count(*) FROM (SELECT DISTINCT d, app FROM kept WHERE kept.day <= r.day)),
       (SELECT count(DISTINCT id) FROM ids WHERE ids.day <= r.day)
FROM r GROUP BY day
"""


def test_state_holds_a_row_for_every_group_so_far(spark):
    folder = tables_dir("sf0.001")
    got = {(r["job"], r["day"]): r for r in jobs.run_stream_state_growth_report(spark, folder).collect()}
    days = duck_for(folder).execute(GROUPS).fetchall()
    assert len(got) == 6 * len(days) > 0
    for day, n, complete, daily, ids in days:
        assert {got[job, day]["n_records"] for job, _ in got} == {n}
        assert [got[f"stream_{job}", day]["state_rows"] for job in ("complete_counts", "daily_counts_update", "dedup_by_transaction")] \
            == [complete, daily, ids]
        assert got["stream_count_by_arrival", day]["state_rows"] <= complete
        assert all(got[job, day]["state_bytes"] > 0 for job, _ in got)
