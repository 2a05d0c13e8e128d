"""Values and tables at the edges: missing bounds, number text, quoted words, empty exports."""
from metafold.operators.run_analysis import configuration_values
from metafold.plans import catalog


def test_numbers_keep_their_text(spark):
    runs = spark.createDataFrame([("s", 1, '{"tol": 3.33775e-05, "n": 10, "mode": "a", "on": true}')],
                                 "schema string, id long, hyperparameters string")
    got = {r.param: r.value for r in configuration_values(runs).collect()}
    assert got == {"tol": "3.33775e-05", "n": "10", "mode": "a", "on": "true"}


def test_export_without_complete_tables_is_empty(spark, tiny, tmp_path):
    datasets = spark.read.parquet(f"{tiny}/datasets.parquet").where("status = 'pending'")
    datasets.write.parquet(str(tmp_path / "datasets.parquet"))
    assert catalog.export_dataset_profiles(spark, str(tmp_path)).count() == 0
