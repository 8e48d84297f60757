import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

from helpmatch.schema import TABLE_NAMES


@pytest.fixture(scope="session")
def spark():
    shared = tempfile.mkdtemp(prefix="helpmatch-tests-")
    session = (SparkSession.builder.master("local[4]")
               .appName("helpmatch-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.checkpoint.dir", shared)
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(shared)
    yield session


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


def duck(folder):
    """A DuckDB connection with one view per table stored in ``folder``."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in TABLE_NAMES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    if isinstance(value, list):
        return tuple(norm(v) for v in value)
    return value


def _order(row):
    return tuple((v is None, str(v)) for v in row)


def rows_of(df):
    return sorted((tuple(norm(v) for v in r) for r in df.collect()), key=_order)


def sql_rows(con, sql):
    return sorted((tuple(norm(v) for v in r) for r in con.execute(sql).fetchall()), key=_order)
