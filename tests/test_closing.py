"""Closed days stay as they were booked. All lines are made up."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from loglake.plans import closing
from tests.log_lines import line

TABLE = "value string, file_path string, file_mtime timestamp"


def test_later_lines_never_change_a_closed_day(spark, scratch):
    utc = dt.timezone.utc

    def landed(number: int, day: int, hour: int, revenue: str = "1.00", file: str = "f") -> tuple:
        text = line(id=f"{number:015d}", time_stamp="2026-03-02 10:00:00", sp_id="p", sp_revenue=revenue)
        return text, file, dt.datetime(2026, 3, day, hour, tzinfo=utc)

    early = [landed(1, 2, 11), landed(2, 3, 23, "2.5"), landed(2, 3, 23, "2.6"), landed(3, 2, 11, ""), ("", "f", dt.datetime(2026, 3, 2, tzinfo=utc))]
    late = [landed(4, 4, 0), landed(1, 5, 1, "9.00"), landed(5, 6, 1)]
    book, day = f"{scratch}/book", dt.date(2026, 3, 2)
    closing.close_days(spark.createDataFrame(early, TABLE), book, dt.date(2026, 3, 4))
    first = (day, day, "p", 3, Decimal("3.50"))
    assert [tuple(r) for r in closing.read_book(spark, book).collect()] == [first]
    # A rewritten landing folder would change the closed day if it were booked again.
    changed = spark.createDataFrame([landed(1, 2, 11, "7.00"), *early[1:], *late], TABLE)
    closing.close_days(changed, book, dt.date(2026, 3, 7))
    corrections = [(dt.date(2026, 3, d), day, "p", 1, Decimal("1.00")) for d in (4, 6)]
    assert sorted(tuple(r) for r in closing.read_book(spark, book).collect()) == [first, *corrections]
    assert closing.booked_revenue(spark.createDataFrame([], TABLE)).count() == 0
