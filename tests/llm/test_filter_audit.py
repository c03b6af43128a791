"""The filter audit against plain counting, over several micro-batches. All texts are made up for the tests."""

from __future__ import annotations

import itertools
import re
from collections import Counter

from stockpulse.llm import filter_audit

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LONG = " ".join(f"w{i}" for i in range(250))
TEXTS = [None, "", LONG, LONG + " Ab", LONG + " #", "AB CD " * 150, "a b " * 120, "same same", "é" * 30_000, LONG.upper(), "  \n"]
SCHEMA = "doc_id long, text string, source string, id long, part string, marks int"


def rows_of(ids):
    return [(i, TEXTS[i % len(TEXTS)], [None, "s1", "s2"][i % 3], -1, "-", -1) for i in ids]


def expected(docs, labels):
    low = {}
    for i, text, *_ in docs:
        if i is not None:
            low[text or ""] = min(low.get(text or "", i), i)
    out, removed_by = {}, Counter()
    for i, text, source, *_ in docs:
        text = text or ""
        words = WORD.findall(text)
        fails = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
                 "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
                 "E": i is not None and low[text] < i}
        good, toxic = labels.get(i, (0, 0))
        for order in itertools.permutations("ABCDE"):
            gone = False
            for step, name in enumerate(order, 1):
                row = out.setdefault((source or "", "".join(order), step), Counter())
                here = fails[name] and not gone
                row["removed"] += here
                row["good_lost"] += here and good
                row["toxic_lost"] += here and toxic
                row["redundant"] += fails[name] and gone
                row["unique_fails"] += fails[name] and sum(fails.values()) == 1
                gone = gone or fails[name]
                row["kept"] += not gone
                removed_by[source or "", name] += here
    for (part, order, step), row in out.items():
        row["shapley"] = removed_by[part, order[step - 1]]
    return out


def check(found, docs, labels):
    want = expected(docs, labels)
    got = {(r.part, r.filter_order, r.step): r.asDict() for r in found.collect()}
    assert got.keys() == want.keys()
    for key, row in want.items():
        assert {name: got[key][name] for name in row} == dict(row), key


def test_smaller_ids_that_arrive_later_take_marks_back(spark, scratch):
    path, labels = f"{scratch}/documents.parquet", {i: (i % 2, i % 5 == 0) for i in range(0, 90, 3)}
    marks = [(i, int(q), int(t)) for i, (q, t) in labels.items()] + [(3, 0, 0), (None, 1, 1)]
    table = spark.createDataFrame(marks, "doc_id long, quality int, toxic int")
    first = [rows_of(range(60, 90)), rows_of(range(30, 60)), [*rows_of(range(5, 30)), (7, LONG, "s1", -1, "-", -1), (None, LONG, "s1", -1, "-", -1)]]
    for rows in first:
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(path)
    found = filter_audit.count_marks(spark, path, table, f"{scratch}/audit", batches=3)
    check(filter_audit.report(found), sum(first, []), labels)
    assert spark.read.parquet(f"{scratch}/audit/counters").where("n < 0").count()

    # New files with still smaller ids: the next run goes on from the stored state.
    spark.createDataFrame(rows_of(range(5)), SCHEMA).coalesce(1).write.mode("append").parquet(path)
    found = filter_audit.count_marks(spark, path, table, f"{scratch}/audit", batches=3)
    check(filter_audit.report(found), sum(first, []) + rows_of(range(5)), labels)


def test_empty_table(spark, scratch):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{scratch}/documents.parquet")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.audit(spark, f"{scratch}/documents.parquet", labels).count() == 0
