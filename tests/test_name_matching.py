"""Approximate names against a comparison of all pairs."""

from __future__ import annotations

import random
import re

from pensionlake.operators import name_matching


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def plain(name):
    return re.sub(r"\s", "", name or "").upper()


def varied(rng, name, n):
    letters = list(name)
    for _ in range(n):
        at = rng.randrange(len(letters) + 1)
        letters[at : at + rng.randrange(2)] = rng.choice(["", "甲", "x", "乙"])
    return "".join(letters)


def test_closest_names_miss_nothing(spark):
    rng = random.Random(4)
    base = ["".join(rng.choice("东方南北国家电力钢铁ABab") for _ in range(n)) + "有限公司" for n in (0, 1, 2, 5, 8, 20, 34, 35, 36, 37, 38, 40, 60) for _ in range(6)]
    aliases = [(name, str(rng.randrange(50))) for name in base] + [("甲", "1"), ("甲乙", "2"), ("", "3"), (" ", "4"), (None, "5"), ("A b", "7"), ("aB", "6")]
    names = [varied(rng, name, rng.randrange(4)) for name in base for _ in range(2)] + ["乙", "AB　", "", None, "公司", "𠀀方", "x" * 300]
    expected = {}
    for name in filter(plain, names):
        near = [(edits(plain(name), plain(alias)), company, alias) for alias, company in aliases if plain(alias)]
        if min(near)[0] <= 2:
            expected[name] = min(near)
    got = name_matching.closest_names(spark.createDataFrame([(n,) for n in names], "name string"),
                                      spark.createDataFrame(aliases, "alias string, company_id string")).collect()
    assert {r["name"]: (r["distance"], r["company_id"], r["alias"]) for r in got} == expected
    assert len(got) == len(expected) > 100


def test_forms_are_listed_by_hash_and_number(spark):
    texts = spark.createDataFrame([(1, "甲乙公司")], "text_no long, text string")
    listed = name_matching._listed(texts, "text", 2, True)
    assert listed.dtypes == [("text_no", "bigint"), ("key", "bigint")]
    assert listed.count() == 1 + 4 + 6
