"""The corpus pipeline's stages on tables with repeated, missing and clashing ids. All texts are made up for the tests."""

from __future__ import annotations

import random
from collections import Counter

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed: int, words: int, syllables: str = "ka lo mi re tu sa ne") -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice(syllables.split()) for _ in range(rng.randint(1, 4))) for _ in range(words))


@pytest.fixture
def stored(spark, scratch):
    """Writes rows (id, text, source) as a documents table and reads it back."""
    def store(rows):
        made = [(i, t, "en", s, len(t or "")) for i, t, s in rows]
        path = f"{scratch}/{len(made)}-{random.random()}.parquet"
        spark.createDataFrame(made, SCHEMA).repartition(3).write.parquet(path)
        return spark.read.parquet(path)
    return store


def texts(df) -> Counter:
    return Counter(r.text for r in df.collect())


def test_no_unique_text_is_lost_with_its_id(spark, stored):
    unique = [prose(i, 80) for i in range(6)]
    # Id 1 stands for three texts, one of them a copy; two rows have no id; one row is there twice.
    rows = [(0, unique[0], "a"), (1, unique[0], "a"), (1, unique[1], "a"), (1, unique[2], "b"), (None, unique[3], "b"), (None, unique[4], "b"),
            (None, unique[4], None), (7, unique[5], "a"), (7, unique[5], "a")]
    kept = corpus_pipeline.drop_near_duplicates(spark, stored(rows), "")
    assert texts(kept) == Counter(unique) and kept.schema.simpleString() == stored(rows).schema.simpleString()
    assert {r.doc_id for r in kept.collect() if r.text == unique[0]} == {0}


def test_passages_are_cut_from_all_but_one(spark, stored):
    shared = prose(50, 70)
    rows = [(1, f"{prose(60 + i, 40)} {shared} {prose(70 + i, 40)}", "a") for i in range(2)] + [(None, f"{shared} {prose(80, 40)}", "a"), (3, None, "a")]
    cut = corpus_pipeline.cut_repeated_passages(spark, stored(rows), "").collect()
    assert len(cut) == 4 and sum(shared in (r.text or "") for r in cut) == 1
    assert all(r.n_chars == len(r.text) for r in cut if r.text)
    assert all(prose(60 + i, 40) in " ".join(r.text or "" for r in cut) for i in range(2))


def test_the_mix_reaches_its_targets_with_repeated_ids(spark, stored):
    rows = [(i % 20, prose(100 + i, 30), "ab"[i % 2]) for i in range(200)] + [(None, prose(400 + i, 30), "c") for i in range(100)]
    mixed = corpus_pipeline.mix_sources(spark, stored(rows), "")
    counts = Counter(r.source for r in mixed.collect())
    # 300 texts at 5 : 2 : 1; source a stops at 3 times its size only from 300 on.
    assert all(abs(counts[s] - n) <= 1 for s, n in (("a", 187.5), ("b", 75), ("c", 37.5)))


def test_quality_is_judged_alike_in_all_scripts(spark, stored):
    cyrillic, chinese = "ка ло ми ре ту са не", "的 一 是 不 了 人 我 在 有 他"
    good = [(i, prose(i, 120), "a") for i in range(100)] + [(100 + i, prose(i, 120, cyrillic), "a") for i in range(100)]
    good += [(200 + i, "。".join(prose(1000 * i + k, 12, chinese).replace(" ", "") for k in range(20)), "a") for i in range(40)]
    bad = [(300 + i, "BUY NOW!!! " * 40 + "$$$ ### " * 20, "a") for i in range(40)]
    kept = {r.doc_id for r in corpus_pipeline.drop_low_quality(spark, stored(good + bad), "").collect()}
    assert all(sum(i in kept for i in part) >= 0.95 * len(part) for part in (range(100), range(100, 200), range(200, 240)))
    assert not kept & set(range(300, 340))


def test_every_stage_takes_an_empty_table(spark, stored):
    docs = stored([])
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, "").count() == 0


def test_the_last_stage_encodes_rows_without_ids(spark, stored):
    rows = corpus_pipeline.encode_texts(spark, stored([(None, "two words", "a"), (1, None, "a"), (1, "two words", "a")]), "").collect()
    assert Counter(r.decoded for r in rows) == {"two words": 2, "": 1}
