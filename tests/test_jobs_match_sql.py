"""Every job that has a DuckDB statement returns exactly the statement's rows."""

import pytest

from kibitz.plans import jobs, jobs_sql
from tests.compare import assert_same

ORDERED = {"flag_suspicious_players", "rating_distribution", "top_infraction_time_controls"}
NAMES = sorted(n for n in jobs_sql.statements() if hasattr(jobs, n))


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_job_matches_statement(spark, data_root, name, scale):
    tables_dir = f"{data_root}/{scale}"
    df = getattr(jobs, name)(spark, tables_dir)
    assert_same(df, jobs_sql.statements()[name], tables_dir, ordered=name in ORDERED)
