"""Arrival reports compared with their reference SQL run in DuckDB."""

from __future__ import annotations

import pytest
from conftest import assert_same_rows, duckdb_result

from arrivals_engine.plans import arrival_reports as r

CASES = [
    (r.cleaned_arrivals, r.CLEANED_ARRIVALS_SQL),
    (r.arrivals_per_state_month, r.ARRIVALS_PER_STATE_MONTH_SQL),
    (r.female_arrivals_per_state_month, r.FEMALE_ARRIVALS_PER_STATE_MONTH_SQL),
    (r.mean_birth_year_per_state_month, r.MEAN_BIRTH_YEAR_PER_STATE_MONTH_SQL),
    (r.female_share_per_state_month, r.FEMALE_SHARE_PER_STATE_MONTH_SQL),
    (r.female_arrival_rows, r.FEMALE_ARRIVAL_ROWS_SQL),
    (r.female_counts_renamed, r.FEMALE_COUNTS_RENAMED_SQL),
    (r.arrival_row_count, r.ARRIVAL_ROW_COUNT_SQL),
    (r.arrival_summary, r.ARRIVAL_SUMMARY_SQL),
    (r.gender_shares_per_state_month, r.GENDER_SHARES_PER_STATE_MONTH_SQL),
    (r.arrivals_per_state_year_month, r.ARRIVALS_PER_STATE_YEAR_MONTH_SQL),
    (r.age_band_distribution, r.AGE_BAND_DISTRIBUTION_SQL),
    (r.top_states_by_arrivals, r.TOP_STATES_BY_ARRIVALS_SQL),
    (r.peak_month_per_state, r.PEAK_MONTH_PER_STATE_SQL),
    (r.decoded_arrivals, r.DECODED_ARRIVALS_SQL),
    (r.arrivals_per_port, r.ARRIVALS_PER_PORT_SQL),
    (r.stay_length_by_state, r.STAY_LENGTH_BY_STATE_SQL),
    (r.year_over_year_arrivals, r.YEAR_OVER_YEAR_ARRIVALS_SQL),
    (r.visa_mix_per_state_month, r.VISA_MIX_PER_STATE_MONTH_SQL),
    (r.port_state_flows, r.PORT_STATE_FLOWS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_reference_sql(spark, small_dir, query, sql):
    assert_same_rows(query(spark, small_dir).toPandas(), duckdb_result(small_dir, sql))


@pytest.mark.parametrize("query,sql", CASES[:9], ids=[q.__name__ for q, _ in CASES[:9]])
def test_odd_rows(spark, query, sql):
    import os

    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    assert_same_rows(query(spark, odd).toPandas(), duckdb_result(odd, sql))


def test_summary_laws(spark, small_dir):
    summary = r.arrival_summary(spark, small_dir).toPandas()
    assert (summary["f_count"] > 0).all()
    assert (summary["f_count"] <= summary["count"]).all()
    totals = r.arrivals_per_state_month(spark, small_dir).toPandas()
    cleaned = r.arrival_row_count(spark, small_dir).collect()[0]["row_count"]
    assert totals["age"].sum() == cleaned
