"""Every batch query against its DuckDB statement, on small and on odd tables."""

import pytest

from aerolake.plans import batch
from compare import assert_same_rows, duckdb_result

STATED = sorted(name[:-4].lower() for name in dir(batch) if name.endswith("_SQL"))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", STATED)
def test_query_matches_reference_sql(spark, data_dir, folder, name):
    path = f"{data_dir}/{folder}"
    expected = duckdb_result(path, getattr(batch, name.upper() + "_SQL"))
    assert_same_rows(getattr(batch, name)(spark, path), expected)


def test_every_stated_query_exists():
    assert len(STATED) >= 40
    for name in STATED:
        assert callable(getattr(batch, name))


@pytest.mark.parametrize("name", ["zone_hour_counts", "summary_table", "co2_listing", "hourly_co2_series"])
def test_sorted_outputs_are_sorted(spark, data_dir, name):
    rows = getattr(batch, name)(spark, f"{data_dir}/sf0.001").collect()
    keys = [(r["zone"], -1 if r["hour"] is None else r["hour"]) for r in rows]
    assert keys == sorted(keys)
