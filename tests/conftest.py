import math
import os
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import SparkSession

DATA_DIR = Path(os.environ["TEST_DATA_DIR"])
TABLES = ["trips", "resent_trips", "passengers", "zones", "doc_files"]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    scratch = tmp_path_factory.mktemp("spark")
    session = (SparkSession.builder.master("local[*]")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.warehouse.dir", str(scratch / "warehouse"))
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(str(scratch / "checkpoints"))
    yield session


@pytest.fixture(scope="session")
def small_dir():
    return str(DATA_DIR / "sf0.001")


@pytest.fixture(scope="session")
def odd_dir():
    return str(DATA_DIR / "odd")


def duck(base_dir: str):
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for t in TABLES:
        p = Path(base_dir) / f"{t}.parquet"
        if p.exists():
            con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{p}'")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, "" if x is None else type(x).__name__, x if x is not None else 0) for x in row)


def rows_of(df):
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_key)


def sql_rows(base_dir: str, sql: str):
    return sorted((tuple(_norm(v) for v in r) for r in duck(base_dir).sql(sql).fetchall()), key=_key)


def assert_same(df, base_dir: str, sql: str):
    """The DataFrame has the SQL's columns and, as a multiset, its rows (floats to 9 digits)."""
    assert df.columns == duck(base_dir).sql(sql).columns
    got, want = rows_of(df), sql_rows(base_dir, sql)
    assert len(got) == len(want)
    assert got == want


@pytest.fixture(scope="session")
def built_dir(spark, tmp_path_factory):
    from tests.builders import write_tables

    return write_tables(spark, str(tmp_path_factory.mktemp("tables")))


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    from tests.builders import write_empty_tables

    return write_empty_tables(spark, str(tmp_path_factory.mktemp("empty")))
