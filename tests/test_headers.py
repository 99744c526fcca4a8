from pyspark.sql import functions as F
from tributary.streaming.files import with_headers


def _events(spark):
    # Made-up log events: headers vary in case, padding and presence.
    rows = [("a", 0, {"state": "CZ"}), ("b", 0, {"state": "US"}), ("c", 0, {"state": "us"}),
            ("d", 0, {"state": " US"}), ("e", 0, {"host": "h1"}), ("f", 0, None),
            ("g", 0, {"state": "DE", "file": "old"})]
    return spark.createDataFrame(rows, "file_path string, byte_offset long, headers map<string,string>")


def test_headers_added_and_replaced(spark):
    out = _events(spark).select("file_path", with_headers(F.col("headers"), {"headerKey1": "value1"},
                                                          F.col("file_path")).alias("h"))
    got = {r.file_path: r.h for r in out.collect()}
    assert got["f"] == {"headerKey1": "value1", "file": "f"}
    assert got["g"] == {"state": "DE", "file": "g", "headerKey1": "value1"}
    assert got["e"]["host"] == "h1"
