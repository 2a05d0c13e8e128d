"""A table of few features has very many cells of each; numbers made up for the tests."""

from pyspark.sql import functions as F

from metafold.operators.profiling import categorical_view, row_counts

CELLS = "ds string, row_id long, attr string, kind string, x double, s string, label string"


def _one_feature(spark):
    rows = [("wide", i, "x", "numeric", float(i * 37 % 900), None, str(i % 900 > 400)) for i in range(900)]
    return spark.createDataFrame(rows, CELLS).repartition(6)


def test_cells_of_a_feature_are_binned_in_many_tasks(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        cells = _one_feature(spark)
        view = categorical_view(cells, row_counts(cells))
        assert view.count() == 900
        assert view.select(F.spark_partition_id().alias("task")).distinct().count() > 1
        assert view.select("value").distinct().count() == 9
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
