"""Every exact job against the SQL stating its expected result (DuckDB)."""

from __future__ import annotations

import os

import pytest

from caseflow.plans import intake_jobs as i
from caseflow.plans import layer_jobs as lj
from caseflow.plans import record_jobs as r
from caseflow.plans import study_jobs as st
from sql_compare import compare

PAIRS = [
    (lj.bronze_clean, r.CLEANED_RECORDS_SQL),
    (r.layer_gate, r.CLEANED_RECORDS_SQL),
    (lj.partitioned_layer_roundtrip, r.CLEANED_RECORDS_SQL),
    (lj.write_flat, r.CLEANED_RECORDS_SQL),
    (lj.write_by_state, r.PARTITION_ROWS_BY_STATE_SQL),
    (r.drop_empty_rows, r.RECORDS_WITHOUT_EMPTY_ROWS_SQL),
    (r.drop_duplicate_rows, r.DISTINCT_RECORDS_SQL),
    (r.decode_codes, r.DECODED_RECORDS_SQL),
    (r.stratum_key, r.STRATUM_KEYS_SQL),
    (r.encode_binary, r.BINARY_INDICATORS_SQL),
    (r.sum_flags, r.SERVICE_TOTALS_SQL),
    (r.min_max_normalize, r.AGE_MIN_MAX_SQL),
    (r.lowercase_columns, r.LOWERCASE_RECORDS_SQL),
    (r.cast_to_float, r.FLOAT_RECORDS_SQL),
    (r.normalize_and_standardize, r.AGE_NUMMHS_SCALED_SQL),
    (r.stratum_fractions, r.STRATA_WITH_FRACTION_SQL),
    (r.except_distinct, r.YEAR_2021_NOT_GENDER_2_SQL),
    (r.gold_demographics, r.DEMOGRAPHICS_MART_SQL),
    (r.gold_diagnosis, r.DIAGNOSIS_MART_SQL),
    (r.gold_service_utilization, r.SERVICE_MART_SQL),
    (r.gold_outcomes, r.OUTCOME_MART_SQL),
    (r.state_service_rates, r.STATE_SERVICE_RATES_SQL),
    (r.service_use_by_age_group, r.SERVICE_USE_BY_AGE_SQL),
    (r.substance_by_primary_diagnosis, r.SUBSTANCE_BY_DIAGNOSIS_SQL),
    (r.repeat_clients_across_years, r.REPEAT_CLIENTS_SQL),
    (r.diagnosis_prevalence_by_demographics, r.DIAGNOSIS_PREVALENCE_SQL),
    (r.comorbidity_pairs, r.COMORBIDITY_PAIRS_SQL),
    (r.top_primary_diagnoses_by_state, r.TOP_PRIMARY_DIAGNOSES_SQL),
    (r.yearly_state_trend, r.YEARLY_STATE_TREND_SQL),
    (r.regional_rollup, r.REGIONAL_ROLLUP_SQL),
    (r.service_summary, r.SERVICES_BY_YEAR_STATE_SQL),
    (r.service_combination_counts, r.SERVICE_COMBINATIONS_SQL),
    (r.demographic_crosstab, r.RACE_BY_GENDER_SQL),
    (r.missing_code_rates, r.MISSING_CODE_RATES_SQL),
    (r.stratum_shares, r.STRATUM_SHARES_SQL),
    (r.geography_consistency, r.GEOGRAPHY_CONFLICTS_SQL),
    (r.nummhs_consistency, r.NUMMHS_MISMATCHES_SQL),
    (r.duplicate_row_report, r.REPEATED_ROWS_SQL),
    (r.code_domain_violations, r.UNLISTED_CODES_SQL),
    (r.caseid_conflicts, r.CASEID_CONFLICTS_SQL),
    (r.column_cardinality, r.COLUMN_CARDINALITY_SQL),
    (r.group_size_skew, r.GROUP_SIZE_SKEW_SQL),
    (r.partition_scores, r.PARTITION_SCORES_SQL),
    (r.partition_advisor, r.PARTITION_PICK_SQL),
    (r.bronze_profile, r.BRONZE_PROFILE_SQL),
    (r.column_bounds, r.COLUMN_BOUNDS_SQL),
    (r.null_counts, r.NULL_COUNTS_SQL),
    (r.null_gate, r.REQUIRED_COLUMN_NULLS_SQL),
    (i.csv_scan_typed, i.TYPED_LANDED_ROWS_SQL),
    (i.quarantine_bad_lines, i.QUARANTINED_LINES_SQL),
    (i.file_intake_report, i.DELIVERY_REPORT_SQL),
    (i.redelivered_files, i.REDELIVERY_CHANGES_SQL),
    (i.late_delivery_impact, i.LATE_DELIVERY_IMPACT_SQL),
    (lj.bronze_ingest, i.LATEST_DELIVERY_ROWS_SQL),
    (st.bronze_history, st.RECORD_PERIODS_SQL),
    (st.deidentified_release, st.RELEASE_IN_GROUPS_OF_TEN_SQL),
    (st.yearly_code_drift, st.CODE_DRIFT_SQL),
    (st.employment_factors, st.EMPLOYMENT_ODDS_SQL),
    (st.state_adjusted_rates, st.STATE_ADJUSTED_RATES_SQL),
    (st.bronze_lineage, st.LINE_FATES_SQL),
    (st.client_profiles, st.CLIENT_PROFILES_SQL),
]


@pytest.mark.parametrize("job, sql", PAIRS, ids=[j.__name__ for j, _ in PAIRS])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_expected_sql(spark, data_dir, folder, job, sql):
    root = os.path.join(data_dir, folder)
    if not os.path.isdir(root):
        pytest.skip(f"no {folder} folder")
    assert compare(job(spark, root), root, sql) == []
