"""The filter audit against filters applied one after another."""

from __future__ import annotations

import random
import re
from collections import defaultdict
from itertools import permutations

from pyspark.sql import functions as F

from loglake.llm import filter_audit

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def applied_in_turn(docs: list[tuple], labels: dict[int, tuple]) -> set[tuple]:
    holders = defaultdict(set)
    for doc_id, text, _ in docs:
        holders[text or ""].add(doc_id)
    parts = defaultdict(list)
    for doc_id, text, source in docs:
        text = text or ""
        found = WORD.findall(text)
        fails = {"A": len(found) < 200, "B": 100 * len(set(found)) < 50 * len(found),
                 "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text), "D": bool(re.search("[#$%&*|]", text)),
                 "E": doc_id is not None and any(i < doc_id for i in holders[text] if i is not None)}
        parts[source or ""].append(({name for name in fails if fails[name]}, *labels.get(doc_id, (0, 0))))
    out = set()
    for part, all_docs in parts.items():
        shapley, rows = defaultdict(int), []
        for order in permutations("ABCDE"):
            left, gone = all_docs, []
            for step, name in enumerate(order):
                removed = [d for d in left if name in d[0]]
                redundant = sum(name in d[0] for d in gone)
                left, gone = [d for d in left if name not in d[0]], gone + removed
                shapley[name] += len(removed)
                rows.append(("".join(order), step + 1, len(left), len(removed), redundant,
                             sum(d[0] == {name} for d in all_docs), sum(d[1] for d in removed), sum(d[2] for d in removed)))
        out |= {(part, *row, shapley[row[0][row[1] - 1]]) for row in rows}
    return out


def test_audit_of_odd_documents(spark, monkeypatch):
    pick, docs = random.Random(3), []
    bits = ["word", "Words", "AND", "é", "100%", " ", "a#b", "x\ty", "more", "text", "of", "it"]
    for doc_id in range(300):
        text = " ".join(pick.choice(bits[:pick.choice([3, 12])]) + str(pick.randrange(pick.choice([2, 500])))
                        for _ in range(pick.choice([0, 3, 199, 200, 260])))
        docs.append((doc_id, text, pick.choice(["a", "b", None, ""])))
    docs += [(doc_id + 400, docs[doc_id][1], pick.choice("ab")) for doc_id in range(0, 300, 3)]
    docs += [(None, docs[5][1], "a"), (900, None, "c"), (901, None, "c"), (7, docs[7][1], docs[7][2]), (902, "long " * 50000, "c")]
    labels = [(i, pick.choice([0, 1, None]), pick.choice([0, 1])) for i in range(0, 1000, 2)]
    of_doc = {i: (int(quality or 0), toxic) for i, quality, toxic in labels}
    table = spark.createDataFrame(docs, "doc_id long, text string, source string").withColumn("part", F.lit("clash"))
    known = spark.createDataFrame(labels, "doc_id long, quality int, toxic int").withColumn("text", F.lit("clash"))
    want = applied_in_turn(docs, of_doc)
    assert {tuple(r) for r in filter_audit.audit_filters(table, known).collect()} == want and len(want) == 4 * 600
    monkeypatch.setattr(filter_audit, "PARTS_HELD", 2)
    parts = iter(filter_audit._task_sums(iter([table.select("source", F.lit(0), F.lit(3)).toArrow().to_batches()[0]])))
    assert sum(len(batch) for batch in parts) > 3
    assert filter_audit.audit_filters(table.where("false"), known).count() == 0
    unlabelled = filter_audit.audit_filters(table, known.where("false"))
    assert unlabelled.agg(F.sum("good_lost") + F.sum("toxic_lost")).first()[0] == 0
