"""Zone-less times, strict CSV lines and chains without a length limit."""

import datetime

import pytest
from pyspark.sql import functions as F

from fundtrace.functions.columns import parse_event_time
from fundtrace.sources.feed import read_transfer_csv
from tests.helpers import at


@pytest.fixture(params=["UTC", "America/New_York", "Asia/Tokyo"])
def zone(spark, request):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", request.param)
    yield request.param
    spark.conf.set("spark.sql.session.timeZone", before)


def transfer(txn, text, arrived, src="A", dst="B", amount=10.0, currency="Euro"):
    return (txn, text, "1", src, "2", dst, amount, currency, amount, currency, "Wire", 0, arrived)


def test_event_time_text_must_end_after_the_minutes(spark):
    texts = spark.createDataFrame([("2024/03/01 10:00",), ("2024/03/01 10:00\n",)], "t string")
    assert [r[0] for r in texts.select(parse_event_time(F.col("t"))).collect()] == [datetime.datetime(2024, 3, 1, 10), None]


@pytest.mark.parametrize("fields", [10, 12])
def test_a_count_rejects_lines_of_a_wrong_length(spark, tmp_path, fields):
    line = ["2024/03/01 10:00", "1", "A", "2", "B", "1.0", "Euro", "1.0", "Euro", "Wire", "0", "more"]
    (tmp_path / "t.csv").write_text(",".join("abcdefghijk") + "\n" + ",".join(line[:fields]) + "\n")
    with pytest.raises(Exception, match="MALFORMED|malformed"):
        read_transfer_csv(spark, str(tmp_path)).groupBy().count().collect()
