"""Each query with SQL beside it equals that SQL run by DuckDB on the same tables."""

from pathlib import Path

import duckdb
import pytest

from tests.conftest import bag
from tidemark.plans import loyalty

SQL_DIR = Path(loyalty.__file__).parent / "sql"
NAMES = sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def run_sql(data_dir: Path, name: str):
    con = duckdb.connect()
    for f in data_dir.glob("*.parquet"):
        con.execute(f"CREATE VIEW {f.stem} AS SELECT * FROM read_parquet('{f}')")
    return con.execute((SQL_DIR / f"{name}.sql").read_text()).fetchall()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_query_matches_sql(spark, data_root, name, scale):
    data_dir = data_root / scale
    got = getattr(loyalty, name)(spark, str(data_dir)).collect()
    assert bag(got) == bag(run_sql(data_dir, name))
