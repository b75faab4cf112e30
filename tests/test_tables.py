import pytest
from pyspark.sql import functions as F

from millrace.sources.tables import table_overwrite, table_scan


@pytest.mark.parametrize("named", [True, False])
def test_overwrite_takes_effect_whole_or_not_at_all(spark, tmp_path, named):
    target = "replaced_rows" if named else str(tmp_path / "rows")
    first = spark.range(5).withColumn("name", F.lit("old"))
    try:
        table_overwrite(first, target, first.schema)
        before = table_scan(spark, target)
        broken = spark.range(9).withColumn("name", F.when(F.col("id") == 8, F.raise_error(F.lit("stops halfway"))).otherwise("new"))
        with pytest.raises(Exception, match="stops halfway"):
            table_overwrite(broken, target, first.schema)
        assert sorted(map(tuple, table_scan(spark, target).collect())) == [(i, "old") for i in range(5)]

        doubled = table_scan(spark, target).select("name", (F.col("id") * 2).alias("id"))  # reads the table it replaces
        table_overwrite(doubled, target, first.schema)
        after = table_scan(spark, target)
        assert after.columns == ["id", "name"] and sorted(r.id for r in after.collect()) == [0, 2, 4, 6, 8]
        assert before.count() == 5

        wider = first.withColumn("more", F.lit(1))
        table_overwrite(wider, target, wider.schema)
        assert table_scan(spark, target).columns == ["id", "name", "more"]
    finally:
        if named:
            spark.sql(f"DROP TABLE IF EXISTS {target}")


def test_scan_of_plain_parquet_files(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "plain"))
    assert table_scan(spark, str(tmp_path / "plain")).count() == 3
