"""The command-line batch layer over landed files written here (made-up log lines)."""

from __future__ import annotations

import os

from loglake.cli import main
from loglake.sources.views import read_view
from loglake.workspace import current_version


def _line(app: str, time_stamp: str = "2024-01-02 03:04:05") -> str:
    fields = [f"f{i}" for i in range(1, 61)]
    fields[1] = time_stamp
    fields[4] = app
    fields[9] = "sms"
    fields[15] = "mt"
    return "|".join(fields)


def _land(folder: str, name: str, lines: list[str]) -> None:
    os.makedirs(os.path.join(folder, "node01"), exist_ok=True)
    with open(os.path.join(folder, "node01", name), "w", encoding="utf-8") as handle:
        handle.write("\n".join(lines) + "\n")


def test_batch_view_command_strict_and_quarantine(spark, scratch):
    landing, view, quarantine = f"{scratch}/landing", f"{scratch}/view", f"{scratch}/q"
    _land(landing, "a.log", [_line("A"), _line("B") + "\r"])
    assert main(["batch-view", "--input", landing, "--view", view]) == 0
    rows = read_view(spark, view).collect()
    assert len(rows) == 2 and {r.total_amount_sp for r in rows} == {"f50"}

    _land(landing, "b.log", ["", _line("C", "2024-01")])
    assert main(["batch-view", "--input", landing, "--view", view]) == 2
    assert len(read_view(spark, view).collect()) == 2          # the earlier view stays

    assert main(["batch-view", "--input", landing, "--view", view, "--quarantine", quarantine]) == 0
    assert len(read_view(spark, view).collect()) == 2
    reasons = sorted(r.reason for r in spark.read.parquet(current_version(spark, quarantine)).collect())
    assert reasons == ["short_line", "short_time_stamp"]


def test_summary_command_counts_sms_mt(spark, scratch):
    landing = f"{scratch}/landing"
    _land(landing, "a.log", [_line("A"), _line("A"), _line("B")])
    assert main(["summary", "--input", landing, "--table", "cli_summary",
                 "--location", f"{scratch}/summary"]) == 0
    got = sorted(tuple(r) for r in spark.table("cli_summary").collect())
    assert got == [("2024-01-02", "A", 2), ("2024-01-02", "B", 1)]


def _run_until(spark, argv, done, timeout_s=180):
    """Run a blocking command in a thread, stop its query once ``done()`` holds."""
    import threading
    import time

    result = {}
    thread = threading.Thread(target=lambda: result.setdefault("code", main(argv)), daemon=True)
    thread.start()
    deadline = time.monotonic() + timeout_s
    try:
        while time.monotonic() < deadline and not done():
            time.sleep(0.5)
        assert done(), f"no result from {argv[0]} within {timeout_s} s"
    finally:
        for q in spark.streams.active:
            q.stop()
        thread.join(60)
    return result.get("code")


def test_spool_view_and_serve_commands(spark, scratch):
    spool, speed = f"{scratch}/spool", f"{scratch}/speed"
    batch = f"{scratch}/batch"
    _land(spool, "a.log", [_line("A"), ""])
    from loglake.workspace import path_exists

    def speed_rows():
        return path_exists(spark, speed) and read_view(spark, speed).count() == 2

    code = _run_until(spark, ["spool-view", "--spool", spool, "--view", speed,
                              "--checkpoint", f"{scratch}/ckpt1", "--trigger-seconds", "1"], speed_rows)
    assert code == 0
    assert sorted(r.sp_id or "" for r in read_view(spark, speed).collect()) == ["", "f3"]

    _land(f"{scratch}/landing", "b.log", [_line("B")])
    assert main(["batch-view", "--input", f"{scratch}/landing", "--view", batch]) == 0

    def published():
        try:
            return spark.table("cli_report").count() == 3
        except Exception:
            return False

    code = _run_until(spark, ["serve", "--batch-view", batch, "--speed-view", speed,
                              "--table", "cli_report", "--location", f"{scratch}/report",
                              "--checkpoint", f"{scratch}/ckpt2", "--period-seconds", "1"], published)
    assert code == 0


def test_summary_counts_a_view_that_spool_view_wrote(spark, scratch):
    """Made-up lines: one SMS to a subscriber streams in, the same has landed."""
    from loglake.spec import SUMMARY_INPUT
    from loglake.workspace import path_exists

    fields = [f"f{i}" for i in range(1, 61)]
    fields[1], fields[4], fields[9], fields[15] = "2026-03-01 10:00:00.000", "APP", "sms", "mt"
    spool, speed, landing = f"{scratch}/spool", f"{scratch}/speed", f"{scratch}/landing"
    _land(spool, "a.log", ["|".join(fields)])
    _land(landing, "b.log", ["|".join(fields)])
    assert _run_until(spark, ["spool-view", "--spool", spool, "--view", speed, "--layout", "summary",
                              "--checkpoint", f"{scratch}/ckpt", "--trigger-seconds", "1"],
                      lambda: path_exists(spark, speed) and read_view(spark, speed, SUMMARY_INPUT).count() == 1) == 0
    assert main(["summary", "--input", landing, "--speed-summary-input", speed, "--table", "cli_summary",
                 "--location", f"{scratch}/summary"]) == 0
    assert [tuple(r) for r in spark.table("cli_summary").collect()] == [("2026-03-01", "APP", 2)]


def test_reports_command_writes_every_report(spark, scratch):
    from tests.conftest import tables_dir

    from loglake.plans import traffic

    out = f"{scratch}/reports"
    assert main(["reports", "--tables", tables_dir("sf0.001"), "--out", out]) == 0
    written = set(os.listdir(out))
    assert {"unique_transactions", "app_catalog", "daily_summary", "late_messages"} <= written
    assert len(written) == 29
    direct = traffic.run_sms_mt_daily_counts(spark, tables_dir("sf0.001"))
    assert spark.read.parquet(f"{out}/daily_summary").exceptAll(direct).count() == 0
    assert spark.read.parquet(f"{out}/daily_summary").count() == direct.count()


def test_landed_file_reader_keeps_carriage_returns_and_blank_lines(spark, scratch):
    from loglake.operators.parse import parse_all_fields
    from loglake.sources.files import read_landed_lines

    landing = f"{scratch}/landing"
    _land(landing, "c.log", [_line("A") + "\r", "", _line("B")])
    rows = parse_all_fields(read_landed_lines(spark, landing)).collect()
    assert len(rows) == 3
    last_tokens = sorted(r.tokens[-1] for r in rows)
    assert last_tokens == ["", "f60", "f60\r"]
    assert all(r.file_path.endswith("/node01/c.log") for r in rows)


def test_spool_takes_a_late_file_with_an_old_modification_time(spark, scratch):
    import time

    from loglake.sources.files import stream_landed_lines
    from loglake.streaming.speed import start_spool_view

    spool, view, ckpt = f"{scratch}/spool", f"{scratch}/view", f"{scratch}/ckpt"
    _land(spool, "new.log", [_line("A")])
    start_spool_view(stream_landed_lines(spark, spool), view, ckpt, {"availableNow": True}).awaitTermination()
    _land(spool, "old.log", [_line("B")])
    month_ago = time.time() - 30 * 86400
    os.utime(os.path.join(spool, "node01", "old.log"), (month_ago, month_ago))
    start_spool_view(stream_landed_lines(spark, spool), view, ckpt, {"availableNow": True}).awaitTermination()
    assert sorted(r.file_path.rsplit("/", 1)[-1] for r in spark.read.parquet(view).collect()) == [
        "new.log", "old.log"]
