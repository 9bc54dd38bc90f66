"""Support cases from the topic: subscribers whose transactions keep failing.

Successive failures of a subscriber are one case until a success comes or a quiet time passes. Each
subscriber's events are kept as state and the cases are read off them in order of time, so a record
may arrive in any order: it can extend, split or join cases, and those that are gone are taken back.
With a watermark, a case is closed by a timer once no record can change it any more, and its events
leave the state.

Subscribers are dealt by hash to groups that share a state, because most have few events and a call
for each of them would take far longer than its events do.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from loglake.functions import field_of, has_fields, payload_text
from loglake.spec import MIN_REPORT_FIELDS, position_of

QUIET_HOURS, ALERT_FAILURES = 24, 3
HOUR_US = 3_600_000_000
FIELDS = ("opened", "last_failed", "n_failed", "alerted", "solved")
CHANGES = "msisdn STRING, opened BIGINT, last_failed BIGINT, n_failed BIGINT, alerted BIGINT, solved BIGINT, status STRING"
EVENTS = "msisdn ARRAY<STRING>, at ARRAY<BIGINT>, ok ARRAY<BOOLEAN>, id ARRAY<STRING>, told_msisdn ARRAY<STRING>, told ARRAY<BIGINT>"
#: Groups of subscribers; a stream keeps the number that its checkpoint began with.
GROUPS = 8192
OPEN, CLOSED, GONE = "open", "closed", "gone"

Event = tuple[int, bool, str]


def cases_of(events: Sequence[Event], quiet_us: int, alert_failures: int) -> list[tuple]:
    """The cases (see ``FIELDS``) in a subscriber's events (time in microseconds, success or not, id),
    which are in order, failures before successes of the same time."""
    cases: list[list] = []
    failed: set[str] = set()
    for at, ok, ident in events:
        case = cases[-1] if cases else None
        if ok:
            if case and case[5] is None:
                case[5] = at
                case[4] = at if at - case[1] <= quiet_us else None
            continue
        if case is None or case[5] is not None or at - case[1] > quiet_us:
            failed = set()
            case = [at, at, 0, None, None, None]  # the last one is the first success after the case
            cases.append(case)
        failed.add(ident)
        case[1], case[2] = at, len(failed)
        if case[3] is None and len(failed) >= alert_failures:
            case[3] = at
    return [tuple(case[:5]) for case in cases]


def failure_cases(records: DataFrame, watermark: str | None = None, quiet_hours: int = QUIET_HOURS,
                  alert_failures: int = ALERT_FAILURES, groups: int = GROUPS) -> DataFrame:
    """Changes of the cases of a stream of topic records, for update mode: the newest row of each
    subscriber and ``opened`` (its first failure) is how that case stands, with ``status`` open, closed or gone."""
    quiet_us = quiet_hours * HOUR_US

    def follow(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        events: dict[str, list[Event]] = defaultdict(list)
        told: dict[str, list[int]] = defaultdict(list)
        if state.exists:
            *held, told_msisdn, opened = state.get
            for msisdn, *event in zip(*held, strict=True):
                events[msisdn].append(tuple(event))
            for msisdn, first in zip(told_msisdn, opened, strict=True):
                told[msisdn].append(first)
        heard = set()
        for batch in batches:
            for msisdn, *event in zip(*(batch[name].tolist() for name in ("msisdn", "at", "ok", "id")), strict=True):
                events[msisdn].append(tuple(event))
                heard.add(msisdn)
        settled = state.getCurrentWatermarkMs() * 1000 if watermark else float("-inf")
        rows, timers = [], []
        for msisdn in list(events) if watermark else heard:
            own = sorted(events[msisdn])
            cases = cases_of(own, quiet_us, alert_failures)
            done = [case for case in cases if (case[4] or case[1] + quiet_us) < settled]
            rest = cases[len(done):]
            if done or msisdn in heard:
                rows += [(msisdn, *case, CLOSED if case in done else OPEN) for case in cases]
                gone = set(told[msisdn]) - {case[0] for case in cases}
                rows += [(msisdn, opened, None, None, None, None, GONE) for opened in gone]
            # Records before the watermark come no more, so only open cases still need events from then.
            events[msisdn] = own = [event for event in own if event[0] >= min([settled, *(case[0] for case in rest)])]
            told[msisdn] = [case[0] for case in rest]
            if own:
                timers.append((rest[0][1] if rest else own[-1][0]) + quiet_us)
        kept = [(msisdn, *event) for msisdn, own in events.items() for event in own]
        if kept:
            open_cases = [(msisdn, first) for msisdn, own in told.items() for first in own]
            state.update(tuple([row[i] for row in rows_of] for rows_of, n in ((kept, 4), (open_cases, 2)) for i in range(n)))
            if watermark:
                state.setTimeoutTimestamp(max(min(timers), settled) // 1000 + 1)
        elif state.exists:
            state.remove()
        yield pd.DataFrame(rows, columns=["msisdn", *FIELDS, "status"]).astype({name: "Int64" for name in FIELDS})

    source = records if watermark is None else records.withWatermark("timestamp", watermark)
    texts = source.select("timestamp", payload_text("value").alias("text")).where(has_fields("text", MIN_REPORT_FIELDS))
    events = texts.select("timestamp", F.unix_micros("timestamp").alias("at"), field_of("text", position_of("msisdn")).alias("msisdn"),
                          (field_of("text", position_of("response_code")) == "S1000").alias("ok"),
                          field_of("text", position_of("id")).alias("id")).where("msisdn <> ''")
    timer = GroupStateTimeout.EventTimeTimeout if watermark else GroupStateTimeout.NoTimeout
    grouped = events.withColumn("subscribers", F.pmod(F.xxhash64("msisdn"), F.lit(groups))).groupBy("subscribers")
    return grouped.applyInPandasWithState(follow, CHANGES, EVENTS, "update", timer)


def current_cases(changes: DataFrame) -> DataFrame:
    """The cases as they stand, from the newest change of each."""
    times = {"opened_at": "opened", "last_failed_at": "last_failed", "alerted_at": "alerted", "solved_at": "solved"}
    found = changes.where(F.col("status") != GONE).select(
        "msisdn", "n_failed", "status", *[F.timestamp_micros(column).alias(name) for name, column in times.items()])
    return found.select("msisdn", "opened_at", "last_failed_at", "n_failed", "alerted_at", "solved_at", "status")
