"""Erasure of subscribers from stored lines. All numbers and lines are made up."""

from __future__ import annotations

from loglake.plans import erasure
from loglake.workspace import current_version


def test_numbers_go_wherever_they_stand(spark, scratch):
    texts = {
        "a|0000000017|mask|5.00": "a|erased||5.00",
        "tel:0000000017|00000000170|x0000000017y": "tel:erased|00000000170|xerasedy",
        "0000000017|0000000027|0000000017": "erased||",
        "|0000000018|mask|": "|0000000018|mask|",
        "0000000017": "erased", "": "", None: None,
        "é 0000000027,0000000017|": "é erased,erased|",
    }
    rows = [(value, f"file {i}") for i, value in enumerate(texts)] * 2
    lines = spark.createDataFrame(rows, "value string, file_path string")
    numbers = spark.createDataFrame([("0000000017",), ("0000000027",), ("0000000017",), (None,), ("mask",)], "n string")
    erasure.erase_subscribers(lines, numbers, f"{scratch}/lines")
    stored = spark.read.parquet(current_version(spark, f"{scratch}/lines"))
    want = sorted(((texts[value], file) for value, file in rows), key=str)
    assert sorted(map(tuple, stored.collect()), key=str) == want
    erasure.erase_subscribers(stored, numbers, f"{scratch}/lines")
    again = spark.read.parquet(current_version(spark, f"{scratch}/lines"))
    assert sorted(map(tuple, again.collect()), key=str) == want
    assert erasure.without_subscribers(lines, numbers.limit(0)).count() == len(rows)
