import pytest

from tests.oracle import assert_same, duck
from tributary.plans import topics as tp

ORACLES = [
    (tp.decode_user_records, tp.DECODE_USER_RECORDS_SQL),
    (tp.quarantine_user_records, tp.QUARANTINE_USER_RECORDS_SQL),
    (tp.resume_positions, tp.RESUME_POSITIONS_SQL),
]


@pytest.mark.parametrize("job,sql", ORACLES, ids=[j.__name__ for j, _ in ORACLES])
@pytest.mark.parametrize("which", ["small_root", "odd_root"])
def test_topics_match_sql(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert_same(job(spark, root), duck(sql, root))


def test_decoding_rules(spark):
    # Made-up topic values covering each decoding rule.
    values = [
        b'{"id": 7, "age": "34", "name": "A", "gender": 1}',
        b'{"id":"8","age":34.0,"name":5,"degree":"x1"}',
        b'{"id":9,"age":2147483648,"declare":" yes"}',
        b'{"id":10,"age":"-3","label":true}',
        b'{"id":11',
        b'plain words',
        b'\xff\xfe{"id":12}',
        b'[1,2]',
        b'{"age":40}',
        None,
    ]
    rows = [(b"k", v, "user-info", 0, i, None, 0) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, "
                                     "offset long, timestamp timestamp, timestamp_type int")
    decoded = tp.decode_user_info(df)
    got = {r.offset: r for r in tp.decoded_rows(decoded).collect()}
    assert (got[0].id, got[0].age, got[0].name, got[0].gender) == (7, 34, "A", 1)
    assert (got[1].id, got[1].age, got[1].name, got[1].degree) == (8, None, None, None)
    assert (got[2].id, got[2].age, got[2].declare) == (9, None, " yes")
    assert (got[3].age, got[3].label) == (-3, None)
    assert set(got) == {0, 1, 2, 3, 8}
    reasons = {r.offset: r.reason for r in tp.rejected_rows(decoded).collect()}
    assert reasons == {4: "not_json", 5: "not_json", 6: "invalid_utf8", 7: "not_json",
                       8: "missing_id", 9: "not_json"}
