import pytest

from tests.oracle import assert_same, duck
from tributary.functions.numbers import parse_int32_value
from tributary.plans import accounts as ac

ORACLES = [
    (ac.preview_accounts, ac.PREVIEW_ACCOUNTS_SQL),
    (ac.date_shift_parts, ac.DATE_SHIFT_PARTS_SQL),
    (ac.accounts_created_on_day, ac.ACCOUNTS_CREATED_ON_DAY_SQL),
]


@pytest.mark.parametrize("job,sql", ORACLES, ids=[j.__name__ for j, _ in ORACLES])
@pytest.mark.parametrize("which", ["small_root", "odd_root"])
def test_accounts_match_sql(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert_same(job(spark, root), duck(sql, root))


def test_created_on_day_rejects_bad_date(spark, small_root):
    with pytest.raises(ValueError):
        ac.accounts_created_on_day(spark, small_root, "2026-13-45")
    assert ac.accounts_created_on_day(spark, small_root, "1999-01-01").count() == 0


@pytest.mark.parametrize("text,value", [
    ("34", 34), ("+7", 7), ("-12", -12), ("３２", 32), (" 27 ", None), ("34.0", None), ("", None),
    (None, None), ("thirty", None), ("123456789012345678", None), ("2147483647", 2147483647),
    ("2147483648", None), ("-2147483648", -2147483648), ("1_000", None), ("٣", 3),
])
def test_parse_int32_value(text, value):
    assert parse_int32_value(text) == value


def test_parse_age_text_registered(spark, odd_root):
    got = ac.parse_age_text(spark, odd_root, "age_of_text").collect()
    assert all(r.age == parse_int32_value(r.age_text) for r in got)
    assert spark.sql("SELECT age_of_text('０７') AS a").first().a == 7
    with pytest.raises(ValueError):
        ac.parse_age_text(spark, odd_root, "")
