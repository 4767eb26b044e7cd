"""Versioned publishing: each version in its own folder, replays skipped, readers unaffected."""

from hitparade.session import work_path
from hitparade.sources.versioned import (current_version, publish_next, publish_version,
                                         published_versions, read_version)


def test_versions(spark):
    table = work_path(spark, "test_versions")
    v1 = spark.createDataFrame([(1, "a"), (2, "b")], "id int, v string")
    assert publish_version(v1, table, 1)
    reader = read_version(spark, table, 1)
    v2 = reader.where("id = 2")
    assert publish_version(v2, table, 2)
    assert not publish_version(v1, table, 2)
    assert sorted(r.id for r in reader.collect()) == [1, 2]
    assert [r.id for r in read_version(spark, table).collect()] == [2]
    assert published_versions(spark, table) == [1, 2]
    assert publish_next(v1, table) == 3 and current_version(spark, table) == 3
