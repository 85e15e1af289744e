"""Loads into a keyed store: order, repeats, a stop part way, and merged folders."""

import os

import pytest

from quill.sources.store import Changes, KeyedStore

COLUMNS = {"id": "bigint", "at": "int", "text": "string"}
# Made-up loads: new keys, late rows, ties, repeated rows, null keys, times and texts.
LOADS = [[(1, 5, "a"), (1, 4, "old"), (2, 1, "b"), (None, 1, "n")], [(1, 3, "late"), (2, 2, None), (3, None, "c"), (3, None, "c")],
         [(None, 2, "m"), (3, 0, "d"), (1, 5, "a")]]


def store_at(spark, folder, **options):
    return KeyedStore(spark, os.path.join(folder, "store"), COLUMNS, ["id"], ["at"], **options)


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def load(spark, values):
    return spark.createDataFrame([(t, i, a, 0) for i, a, t in values], "text string, id bigint, at int, more int").coalesce(1)


def test_each_load_is_counted_and_older_versions_stay(spark, scratch_dir):
    store = store_at(spark, scratch_dir)
    assert rows(store.read()) == []
    assert [store.merge(load(spark, x)) for x in LOADS] == [Changes(3, 0, 0, 3), Changes(1, 1, 1, 4), Changes(0, 2, 1, 4)]
    want = [(1, 5, "a"), (2, 2, None), (3, 0, "d"), (None, 2, "m")]
    assert rows(store.read()) == want
    assert store.merge(load(spark, LOADS[0])) == Changes(0, 0, 3, 4)
    assert store.merge(load(spark, [])) == Changes(0, 0, 0, 4)
    assert rows(store.read()) == want
    assert rows(store.read(store.versions()[0])) == [(1, 5, "a"), (2, 1, "b"), (None, 1, "n")]


def test_order_of_loads_and_merged_folders_do_not_matter(spark, scratch_dir):
    found = []
    for n, order in enumerate((LOADS, LOADS[::-1])):
        store = store_at(spark, os.path.join(scratch_dir, str(n)), loads_to_merge=n + 1)
        for values in order:
            store.merge(load(spark, values))
        found.append(rows(store.read()))
    assert all(x == found[0] for x in found)


def test_a_stopped_load_changes_nothing(spark, scratch_dir, monkeypatch):
    store = store_at(spark, scratch_dir)
    store.merge(load(spark, LOADS[0]))
    before = rows(store.read())

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setattr(KeyedStore, "_publish", stop)
        with pytest.raises(KeyboardInterrupt):
            store.merge(load(spark, LOADS[1]))
    assert rows(store.read()) == before
    assert store.merge(load(spark, LOADS[1])) == Changes(1, 1, 1, 4)
