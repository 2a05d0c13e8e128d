"""How catalog tables are laid out when they are stored, on small catalogs made up for the tests."""

import glob

import pytest
from pyspark.sql import functions as F

from metafold.sources.tables import write_by_experiment, write_export


@pytest.fixture
def scattered(spark):
    """Rows of five experiments, each in all of eight partitions."""
    return spark.range(0, 400, 1, 8).select((F.col("id") % 5).cast("string").alias("schema"), "id")


@pytest.mark.parametrize("write", [write_by_experiment, write_export])
def test_an_experiment_is_not_stored_in_pieces_from_every_task(spark, scattered, tmp_path, write):
    path = str(tmp_path / "stored")
    write(scattered, path)
    assert len(glob.glob(f"{path}/schema=*/*.parquet")) == 5
    assert spark.read.parquet(path).count() == 400
