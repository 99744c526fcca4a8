import json

import numpy as np
import pytest

from tests.oracle import assert_same, duck
from tributary.plans import profiles as pr

ORACLES = [
    (pr.count_by_label, pr.COUNT_BY_LABEL_SQL),
    (pr.label_by_rule, pr.LABEL_BY_RULE_SQL),
    (pr.binarize_age, pr.BINARIZE_AGE_SQL),
    (pr.bucketize_age, pr.BUCKETIZE_AGE_SQL),
    (pr.impute_profile_age, pr.IMPUTE_PROFILE_AGE_SQL),
    (pr.assemble_profile_vector, pr.ASSEMBLE_PROFILE_VECTOR_SQL),
    (pr.interact_profile_features, pr.INTERACT_PROFILE_FEATURES_SQL),
    (pr.index_profile_names, pr.INDEX_PROFILE_NAMES_SQL),
    (pr.restore_name_from_index, pr.RESTORE_NAME_FROM_INDEX_SQL),
    (pr.one_hot_profile_categories, pr.ONE_HOT_PROFILE_CATEGORIES_SQL),
    (pr.profile_sql_features, pr.PROFILE_SQL_FEATURES_SQL),
    (pr.mean_age_by_degree, pr.MEAN_AGE_BY_DEGREE_SQL),
    (pr.join_profile_features, pr.JOIN_PROFILE_FEATURES_SQL),
    (pr.profile_attribute_lookup, pr.PROFILE_ATTRIBUTE_LOOKUP_SQL),
]


@pytest.mark.parametrize("job,sql", ORACLES, ids=[j.__name__ for j, _ in ORACLES])
@pytest.mark.parametrize("which", ["small_root", "odd_root"])
def test_profiles_match_sql(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert_same(job(spark, root), duck(sql, root))


def test_quantile_buckets_law(spark, odd_root):
    got = pr.age_quantile_buckets(spark, odd_root).toPandas()
    known = got.dropna(subset=["age"])
    assert got[got.age.isna()].bucket.isna().all()
    # bucket never decreases with age and equal ages share a bucket
    per_age = known.groupby("age").bucket.agg(["min", "max"])
    assert (per_age["min"] == per_age["max"]).all()
    assert per_age["min"].is_monotonic_increasing
    n = len(known)
    ages = np.sort(known.age.to_numpy())
    for j in (1, 2):
        split = known[known.bucket >= j].age.min()
        rank_lo = np.searchsorted(ages, split, side="left")
        rank_hi = np.searchsorted(ages, split, side="right")
        target = j * n / 3
        assert rank_lo - 0.001 * n - 1 <= target <= rank_hi + 0.001 * n + 1


def test_index_vector_slots(spark, odd_root):
    got = pr.index_vector_slots(spark, odd_root).toPandas()
    src = pr.distinct_profiles(spark, odd_root).toPandas().dropna(subset=["day_of_week", "degree", "age"])
    merged = src.merge(got, on="id")
    assert len(merged) == len(src) == len(got)
    dows = sorted(merged.day_of_week.unique())
    for _, r in merged.iterrows():
        assert r.indexed[0] == dows.index(r.day_of_week) + (0 if 0 in dows else 0)
        assert r.indexed[1] == sorted(merged.degree.unique()).index(r.degree)
        assert r.indexed[2] == r.age


def test_hash_features_totals(spark, small_root):
    got = pr.hash_profile_features(spark, small_root).toPandas()
    src = pr.distinct_profiles(spark, small_root).toPandas().set_index("id")
    for _, r in got.iterrows():
        p = src.loc[r.id]
        expected = sum(1 for c in ("name", "declare") if p[c] is not None) + \
            sum(float(p[c]) for c in ("gender", "age") if not np.isnan(p[c]))
        assert abs(sum(r.features) - expected) < 1e-6
        assert len(r.features) == 12


def test_encode_profiles_round_trip(spark, odd_root):
    got = pr.encode_profiles_as_records(spark, odd_root).toPandas()
    src = pr.distinct_profiles(spark, odd_root).toPandas()
    assert got.key.is_unique and len(got) == len(src)
    row = src.iloc[0]
    obj = json.loads(got.set_index("key").loc[str(row.id)].value)
    assert obj["id"] == row.id
    for _, r in src.head(200).iterrows():
        obj = json.loads(got.set_index("key").loc[str(r.id)].value)
        if r["name"] is None:
            assert "name" not in obj
        else:
            assert obj["name"] == r["name"]


def test_long_mean_registered(spark):
    from tributary.operators.features import register_aggregates
    register_aggregates(spark, "mean_of_longs", "count_of_longs")
    df = spark.createDataFrame([(1, 2), (1, None), (2, None), (1, 5)], "g int, v long")
    df.createOrReplaceTempView("_t")
    got = {r.g: r.m for r in spark.sql("SELECT g, mean_of_longs(v) AS m FROM _t GROUP BY g").collect()}
    # Arrow returns an empty group's NaN as null; the job's merge step turns it into NaN.
    assert got[1] == 3.5 and got[2] is None
    with pytest.raises(ValueError):
        register_aggregates(spark, "", "x")


def test_joined_features_are_never_sent_whole_to_all_tasks(spark, small_root, capsys):
    pr.join_profile_features(spark, small_root).explain()
    plan = capsys.readouterr().out
    assert plan.count("SortMergeJoin") == 2 and "Broadcast" not in plan
