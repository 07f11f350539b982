"""Session helpers."""

from fundtrace import session
from fundtrace.operators import ingest
from fundtrace.sources.feed import read_feed
from tests.helpers import at, feed_rows


def test_shuffles_start_with_more_partitions_for_a_larger_feed(spark, monkeypatch):
    row = lambda i: (i, "2024/03/01 10:00", "1", "a", "2", "b", 1.0, "Euro", 1.0, "Euro", "ACH", 0, at(1, 11))
    path = session.fresh_path(spark, "sized-feed")
    feed_rows(spark, [row(i) for i in range(40)]).write.parquet(path)
    monkeypatch.setattr(session, "SHUFFLE_ROWS", 2)
    joins = "spark.sql.adaptive.coalescePartitions.minPartitionSize"
    spark.conf.set(joins, "1b")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1b")
    try:
        sizes = ingest.clean(read_feed(spark, path)).rdd.glom().map(len).collect()
    finally:
        for key in (joins, "spark.sql.adaptive.advisoryPartitionSizeInBytes", session._PARTITIONS_KEY):
            spark.conf.unset(key)
    assert sum(sizes) == 40 and len([n for n in sizes if n]) > 8
