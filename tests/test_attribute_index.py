"""The bitmap index against a filter over the latest rows, through changes and merges."""

import random

import pytest

from tributary.operators.attribute_index import add_to_index, matching_ids, merge_parts

COLUMNS = ["colour", "size", "id"]
SCHEMA = "id long, colour string, size int"


def batch(seed, count=150):
    """Made-up rows with negative, very large and neighbouring ids, and nulls."""
    pick = random.Random(seed)
    ids = [*range(-70, 70), 2**62, 2**62 + 63, -2**63, 2**63 - 1, *range(10**12, 10**12 + 60)]
    return {i: (i, pick.choice(["red", "Red", "", None]), pick.choice([1, 2, None])) for i in pick.sample(ids, count)}


def expected(rows, conditions):
    return sorted(r[0] for r in rows.values() if all(
        r[SCHEMA_PLACE[name]] is not None and str(r[SCHEMA_PLACE[name]]) == value for name, value in conditions))


SCHEMA_PLACE = {"id": 0, "colour": 1, "size": 2}
LOOKUPS = [[("colour", "red")], [("colour", ""), ("size", "2")], [("colour", "Red"), ("size", "1"), ("size", "1")],
           [("id", str(-2**63))], [("colour", "red"), ("colour", "Red")], [("size", "3")]]


def found(index, conditions):
    return sorted(r.id for r in matching_ids(index, conditions).collect())


def test_lookups_follow_changed_rows_without_a_rebuild(spark, tmp_path):
    latest = {}
    for part in range(3):
        rows = batch(part)
        latest |= rows
        frame = spark.createDataFrame([*rows.values(), (None, "red", 1)], SCHEMA)
        for _ in range(1 + part % 2):  # the second batch arrives twice
            index = add_to_index(frame, str(tmp_path / "index"), COLUMNS, part)
        for conditions in LOOKUPS:
            assert found(index, conditions) == expected(latest, conditions)
    merged = merge_parts(index, str(tmp_path / "merged"))
    assert merged.groupBy("column", "value", "word").count().where("count > 1").count() == 0
    for conditions in LOOKUPS:
        assert found(merged, conditions) == expected(latest, conditions)
    more = batch(9, 40)
    index = add_to_index(spark.createDataFrame(list(more.values()), SCHEMA), str(tmp_path / "merged"), COLUMNS, 3)
    assert found(index, LOOKUPS[0]) == expected(latest | more, LOOKUPS[0])


def test_a_lookup_reads_only_the_columns_it_names(spark, tmp_path):
    index = add_to_index(spark.createDataFrame([(1, "red", 1)], SCHEMA), str(tmp_path / "index"), COLUMNS)
    plan = matching_ids(index, [("colour", "red")])._jdf.queryExecution().toString()
    assert "PartitionFilters: [isnotnull(column" in plan and "EqualTo(value,red)" in plan
    with pytest.raises(ValueError):
        matching_ids(index, [])
