"""Jobs compared with reference SQL run in DuckDB over the same tables."""

import math

import duckdb
import pytest

from fdscope.jobs import cleaning, evidence
from fdscope.jobs.oracle import ORACLE_SQL

JOBS = {
    "fd_violating_groups": evidence.fd_violating_groups,
    "pair_frequencies": evidence.pair_frequencies,
    "conditional_distribution": evidence.conditional_distribution,
    "delta_group_ranges": evidence.delta_group_ranges,
    "distinct_rows": cleaning.distinct_rows,
    "dedupe_by_row_number": cleaning.dedupe_by_row_number,
    "limit_rows": cleaning.limit_rows,
    "drop_index_column": cleaning.drop_index_column,
    "drop_incomplete_rows": cleaning.drop_incomplete_rows,
    "tag_month": cleaning.tag_month,
    "late_rows_report": cleaning.late_rows_report,
    "fill_missing_positions": cleaning.fill_missing_positions,
}


def _norm(value):
    if isinstance(value, float):
        return "NaN" if math.isnan(value) else round(value, 9)
    return value


def _rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


@pytest.mark.parametrize("name", sorted(JOBS))
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_job_matches_reference_sql(spark, data_dir, name, scale):
    folder = f"{data_dir}/{scale}"
    con = duckdb.connect()
    con.execute(f"CREATE VIEW readings AS SELECT * FROM read_parquet('{folder}/readings.parquet')")
    expected = con.execute(ORACLE_SQL[name]).fetchall()
    got = JOBS[name](spark, folder)
    assert _rows([tuple(r) for r in got.collect()]) == _rows(expected)
