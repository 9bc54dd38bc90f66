"""Pieces of DuckDB SQL shared by the reference queries that test the Spark plans.

The reference queries restate each measure in plain SQL over the same tables (registered as
views under their table names), sharing no code with the Spark plans, so a test that compares
the two checks the Spark side independently.
"""

from __future__ import annotations

# Payload bytes as UTF-8 text with U+FFFD for each byte that can never occur in UTF-8 (C0, C1,
# F5-FF). It works on the hex form, two characters per byte, so multi-byte characters stay whole.
PAYLOAD_TEXT = (
    "decode(unhex(replace(regexp_replace(regexp_replace(hex(value), '(..)', '\\1 ', 'g'), "
    "'(C0|C1|F[5-9A-F]) ', 'EFBFBD ', 'g'), ' ', '')))"
)

# Every landed line and topic record as (layer, text, t), t the text split on every pipe.
LAYER_TEXTS = f"""(
  SELECT layer, text, string_split(text, '|') AS t FROM (
    SELECT 'files' AS layer, value AS text FROM sdp_log_lines
    UNION ALL
    SELECT 'topic' AS layer, {PAYLOAD_TEXT} AS text FROM sdp_messages
  )
)"""


def event_time(x: str) -> str:
    """A real time written exactly yyyy-MM-dd HH:mm:ss[.f{1,6}], as TIMESTAMP (UTC), else NULL."""
    return (
        f"(CASE WHEN regexp_full_match({x}, "
        "'[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\\.[0-9]{1,6})?') "
        f"THEN coalesce(try_strptime({x}, '%Y-%m-%d %H:%M:%S'), "
        f"try_strptime({x}, '%Y-%m-%d %H:%M:%S.%f')) END)"
    )


def money(x: str) -> str:
    """Digits with an optional point and one or two decimals as DECIMAL(38,2), else NULL."""
    return (
        f"(CASE WHEN regexp_full_match({x}, '[0-9]+(\\.[0-9]{{1,2}})?') "
        f"THEN CAST({x} AS DECIMAL(38,2)) END)"
    )


def sum_money(x: str) -> str:
    """Sum of the money amounts of a group, 0.00 when none is money."""
    return f"coalesce(sum({money(x)}), CAST(0 AS DECIMAL(38,2)))"


def calendar_day(x: str) -> str:
    """A real calendar day written exactly yyyy-MM-dd, as DATE, else NULL."""
    return (
        f"(CASE WHEN regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
        f"THEN CAST(try_strptime({x}, '%Y-%m-%d') AS DATE) END)"
    )


# One row per transaction id: its first occurrence's tokens t, n_seen, in_files, in_topic.
# Lines come before records; lines by (file_mtime, file_path, value), records by
# (timestamp, partition, offset).
UNIQUE_TRANSACTIONS = f"""(
  WITH occ AS (
    SELECT 0 AS layer, file_mtime AS time, file_path AS path, value AS line,
           NULL::INTEGER AS part, NULL::BIGINT AS off, value AS text
    FROM sdp_log_lines
    UNION ALL
    SELECT 1, "timestamp", NULL, NULL, "partition", "offset", {PAYLOAD_TEXT}
    FROM sdp_messages
  ), tok AS (
    SELECT *, string_split(text, '|') AS t FROM occ
  ), good AS (
    SELECT t[1] AS id, * FROM tok
    WHERE len(t) >= 50 AND regexp_full_match(t[1], '[0-9]{{15}}')
  ), ranked AS (
    SELECT *,
      row_number() OVER (PARTITION BY id ORDER BY layer, time, path, line, part, off) AS rn,
      count(*) OVER (PARTITION BY id) AS n_seen,
      bool_or(layer = 0) OVER (PARTITION BY id) AS in_files,
      bool_or(layer = 1) OVER (PARTITION BY id) AS in_topic
    FROM good
  )
  SELECT id, t, n_seen, in_files, in_topic FROM ranked WHERE rn = 1
)"""

# Report rows of the well-formed landed lines (50+ fields, field 2 of 10+ characters).
BATCH_REPORT_ROWS = """(
  SELECT substr(t[2], 1, 10) AS time_stamp, t[3] AS sp_id, t[17] AS ncs,
         t[32] AS operator_name, t[35] AS sp_revenue, t[50] AS total_amount_sp
  FROM (SELECT string_split(value, '|') AS t FROM sdp_log_lines)
  WHERE len(t) >= 50 AND length(t[2]) >= 10
)"""

# Report rows of every topic record, missing fields NULL.
SPEED_REPORT_ROWS = f"""(
  SELECT substr(t[2], 1, 10) AS time_stamp, t[3] AS sp_id, t[17] AS ncs,
         t[32] AS operator_name, t[35] AS sp_revenue, t[50] AS total_amount_sp
  FROM (SELECT string_split({PAYLOAD_TEXT}, '|') AS t FROM sdp_messages)
)"""

# SMS MT counts per (time_stamp, app_id) over both layers.
SMS_MT_DAILY_COUNTS = f"""(
  SELECT substr(t[2], 1, 10) AS time_stamp, t[5] AS app_id, count(*) AS count
  FROM {LAYER_TEXTS}
  WHERE t[10] = 'sms' AND t[16] = 'mt'
  GROUP BY 1, 2
)"""
