"""Stored tables: what a write leaves untouched, and how many folders a reader opens."""

from __future__ import annotations

from pathlib import Path

from candlewick.sources import store


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def _table(spark, rows):
    return spark.createDataFrame(rows, "symbol string, n long")


def _files(folder):
    return {str(p.relative_to(folder)): p.stat().st_mtime_ns for p in Path(folder).rglob("*.parquet") if "versions" not in p.parts}


def test_replacing_symbols_leaves_other_files_alone(spark, scratch):
    rows = [(f"S{i}", k) for i in range(50) for k in range(3)] + [(None, 1)]
    store.replace_groups(_table(spark, rows), scratch, "1", "symbol", buckets=16)
    assert _rows(store.read_latest(spark, scratch)) == sorted(rows, key=repr)
    before = _files(scratch)
    old_reader = store.read_latest(spark, scratch)
    store.replace_groups(_table(spark, [("S7", 70), ("NEW", 1)]), scratch, "2", "symbol")
    after = _files(scratch)
    want = [r for r in rows if r[0] != "S7"] + [("S7", 70), ("NEW", 1)]
    assert _rows(store.read_latest(spark, scratch)) == sorted(want, key=repr)
    assert before.items() <= after.items()  # nothing is rewritten in place
    new = spark.read.parquet(*(f"{scratch}/{name}" for name in after.keys() - before.keys()))
    assert new.count() < len(rows) / 3  # two buckets of sixteen
    assert _rows(old_reader) == sorted(rows, key=repr)  # a reader of the last version is not disturbed


def test_replacing_nothing_only_labels_the_version(spark, scratch):
    store.replace_groups(_table(spark, []), scratch, "1", "symbol")
    assert store.read_latest(spark, scratch).count() == 0
    store.replace_groups(_table(spark, [("A", 1)]), scratch, "2", "symbol")
    before = _files(scratch)
    store.replace_groups(_table(spark, []), scratch, "3", "symbol")
    assert _files(scratch) == before and store.current_version(spark, scratch) == "3"
    assert _rows(store.read_latest(spark, scratch)) == [("A", 1)]


def test_a_table_written_whole_moves_to_buckets(spark, scratch):
    store.write_version(_table(spark, [("A", 1), ("B", 2), ("C", 3)]), scratch, "1")
    store.replace_groups(_table(spark, [("B", 20)]), scratch, "2", "symbol", buckets=4)
    assert _rows(store.read_latest(spark, scratch)) == [("A", 1), ("B", 20), ("C", 3)]


def test_many_additions_stay_few_folders(spark, scratch):
    store.write_version(_table(spark, [("base", 0)]), scratch, "0")
    for i in range(1, 28):
        store.append_rows(_table(spark, [("x", i)]), scratch, str(i), merge_at=3)
        assert len(store._current(spark, scratch)[2]) <= 1 + 2 * 4
    assert _rows(store.read_latest(spark, scratch)) == sorted([("base", 0)] + [("x", i) for i in range(1, 28)], key=repr)
