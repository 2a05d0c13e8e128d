"""Search jobs: the trials a default sweep or a random search would run next."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from metafold.operators import search
from metafold.sources.tables import read_table


def default_trials(spark: SparkSession, root: str, max_depth: int = 4) -> DataFrame:
    return search.default_trials(read_table(spark, root, "datasets"),
                                 read_table(spark, root, "search_space"), max_depth)


def random_trials(spark: SparkSession, root: str, seed: int = 42, max_depth: int = 4) -> DataFrame:
    return search.random_trials(read_table(spark, root, "datasets"),
                                read_table(spark, root, "runs"),
                                read_table(spark, root, "search_space"), seed, max_depth)
