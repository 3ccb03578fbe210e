"""Queries that DuckDB SQL can state exactly, compared with that SQL."""

import duckdb
import pytest

from pagepulse.plans import unpacking
from tests.conftest import data_dir


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_topic_records_sql(spark, scale):
    folder = data_dir(scale)
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    con.execute(f"CREATE VIEW rum_messages AS SELECT * FROM '{folder}/rum_messages.parquet'")
    want = sorted(con.sql(unpacking.TOPIC_RECORDS_SQL).fetchall(), key=lambda r: (r[1], r[2]))
    got = sorted((tuple(r) for r in unpacking.read_topic_records(spark, folder).collect()), key=lambda r: (r[1], r[2]))
    assert len(got) == len(want)
    assert got == want
