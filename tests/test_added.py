import pytest

from tests.oracle import assert_same, duck
from tributary.plans import logs, profiles, topics

CASES = [(topics.consumer_lag, topics.CONSUMER_LAG_SQL), (logs.log_level_counts, logs.LOG_LEVEL_COUNTS_SQL),
         (profiles.profiles_json_round_trip, profiles.PROFILES_JSON_ROUND_TRIP_SQL)]


@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
@pytest.mark.parametrize("which", ["small_root", "odd_root"])
def test_added_queries_match_sql(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert_same(job(spark, root), duck(sql, root))
