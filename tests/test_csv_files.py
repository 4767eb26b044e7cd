"""Rows come back unchanged from CSV files."""

from hitparade.sources.csv_files import FORMAT, read_csv


def test_round_trip(spark, tmp_path):
    schema = "id bigint, name string, size int, share double, seen boolean"
    rows = [(1, " outer spaces ", 3, 0.5, True), (2, 'a "quoted", word', None, None, False), (3, "two\nlines", 4, 1e-7, None),
            (4, "", 5, float("inf"), True), (5, None, 6, -0.25, True), (6, "back\\slash\\", 7, 2.0, False),
            (7, "carriage\rreturn", 8, 3.0, True), (2**40, "Motörhead 🎸", 9, 4.0, True)]
    path = str(tmp_path / "out")
    spark.createDataFrame(rows, schema).coalesce(2).write.options(**FORMAT).csv(path)
    back = read_csv(spark, path)
    assert [f.dataType.simpleString() for f in back.schema] == ["bigint", "string", "int", "double", "boolean"]
    assert sorted(map(tuple, back.collect())) == sorted(rows)


def test_known_types_win(spark, tmp_path):
    path = str(tmp_path / "out")
    spark.createDataFrame([(1, "007")], "id bigint, code string").write.options(**FORMAT).csv(path)
    assert read_csv(spark, path, {"id": "bigint", "code": "string"}).collect() == [(1, "007")]
