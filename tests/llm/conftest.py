"""Fixtures for the text operator tests."""

import pytest
from pyspark.sql import DataFrameWriter

from embergrid.llm.tokens import Encoder


@pytest.fixture(scope="session")
def encoder(spark):
    return Encoder(spark)


@pytest.fixture(scope="session")
def corpus_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture
def no_broadcast(spark):
    """Disable automatic broadcast joins so that joins are planned as they would be on large inputs."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture
def stored_frames(spark, monkeypatch):
    """Capture every DataFrame that is written to Parquet or checkpointed during the test."""
    captured_dfs, df_class = [], type(spark.range(0))
    original_parquet = DataFrameWriter.parquet
    original_checkpoint = df_class.checkpoint
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        lambda self, path: captured_dfs.append(self._df)
        or original_parquet(self, path),
    )
    monkeypatch.setattr(
        df_class,
        "checkpoint",
        lambda df: captured_dfs.append(df) or original_checkpoint(df),
    )
    return captured_dfs
