"""Shared fixtures: a local Spark session and the test table folders."""

from __future__ import annotations

import os
import shutil
import sys
import tempfile
import time
from pathlib import Path

import pytest
from pyspark.sql import SparkSession, Window
from pyspark.sql import functions as F

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))

from feedloom.plans import tables

# Collected timestamps are naive datetimes in the process time zone: make it UTC.
os.environ["TZ"] = "UTC"
time.tzset()


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="feedloom-test-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("feedloom-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.checkpoint.dir", checkpoints)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def _data_root() -> Path:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return Path(root)


@pytest.fixture(scope="session")
def small_dir() -> str:
    """The smallest scale of the tables."""
    return str(_data_root() / "sf0.001")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    """A small copy of the tables with nulls, repeated rows and repeated keys."""
    path = _data_root().parent / "odd" if not (_data_root() / "odd").exists() else _data_root() / "odd"
    if not path.exists():
        pytest.skip("no odd tables beside the scale folders")
    return str(path)


@pytest.fixture(params=["small", "odd"])
def tables_dir(request, small_dir) -> str:
    """Each table folder in turn: the smallest scale and the odd copy."""
    if request.param == "small":
        return small_dir
    return request.getfixturevalue("odd_dir")


@pytest.fixture(params=["partition", "random", "time"])
def split_topic(request, spark, small_dir, monkeypatch):
    """The topic dump as a folder of files, some of which land later: (tables folder, function that lands the rest).

    Jobs take one file a batch.
    """
    monkeypatch.setattr(tables, "BATCH_BYTES", 1)
    work = Path(tempfile.mkdtemp(prefix="feedloom-split-"))
    order = {"partition": F.col("partition") % 4, "random": F.pmod(F.xxhash64("offset", "value"), F.lit(4)), "time": F.ntile(4).over(Window.orderBy("timestamp"))}
    records = spark.read.parquet(f"{small_dir}/topic_records.parquet").withColumn("part", order[request.param].cast("int"))
    records.repartition(1).write.partitionBy("part").parquet(str(work / "parts"))
    (work / "topic_records.parquet").mkdir()
    shutil.copy(f"{small_dir}/offset_commits.parquet", work)

    def land(*parts):
        for part in parts:
            for k, file in enumerate((work / f"parts/part={part}").glob("*.parquet")):
                shutil.copy(file, work / "topic_records.parquet" / f"{part}-{k}.parquet")

    low = 1 if request.param == "time" else 0
    land(*range(low + 1, low + 4))
    yield str(work), lambda: land(low)
