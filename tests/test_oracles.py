"""Each job against its DuckDB statement, on the dirty table copy and on the smallest scale."""

import os

import pytest

from conftest import data_root, duckdb_rows, multiset
from gale.plans import anomaly, fleet, grid, profiles, questions, specs, telemetry, upsert, users
from gale.streaming import word_counts

CASES = [
    (telemetry.telemetry_ingest, telemetry.TELEMETRY_INGEST_SQL),
    (telemetry.turbine_readings_extract, telemetry.TURBINE_READINGS_EXTRACT_SQL),
    (telemetry.turbine_ids, telemetry.TURBINE_IDS_SQL),
    (telemetry.telemetry_correlation, telemetry.TELEMETRY_CORRELATION_SQL),
    (anomaly.scaled_features_global, anomaly.SCALED_FEATURES_GLOBAL_SQL),
    (anomaly.scaled_features_by_turbine, anomaly.SCALED_FEATURES_BY_TURBINE_SQL),
    (telemetry.reading_time_epoch, telemetry.READING_TIME_EPOCH_SQL),
    (telemetry.received_time_text, telemetry.RECEIVED_TIME_TEXT_SQL),
    (telemetry.turbine_reading_stats, telemetry.TURBINE_READING_STATS_SQL),
    (telemetry.telemetry_quality_report, telemetry.TELEMETRY_QUALITY_REPORT_SQL),
    (telemetry.duplicate_reading_conflicts, telemetry.DUPLICATE_READING_CONFLICTS_SQL),
    (telemetry.late_readings_by_day, telemetry.LATE_READINGS_BY_DAY_SQL),
    (telemetry.power_curve_by_model, telemetry.POWER_CURVE_BY_MODEL_SQL),
    (specs.turbine_spec_validation, specs.TURBINE_SPEC_VALIDATION_SQL),
    (specs.readings_with_specs, specs.READINGS_WITH_SPECS_SQL),
    (specs.rotor_band_rates, specs.ROTOR_BAND_RATES_SQL),
    (grid.grid_cluster_profile, grid.GRID_CLUSTER_PROFILE_SQL),
    (grid.grid_dominant_clusters, grid.GRID_DOMINANT_CLUSTERS_SQL),
    (grid.grid_distance_scores, grid.GRID_DISTANCE_SCORES_SQL),
    (grid.grid_density_scores, grid.GRID_DENSITY_SCORES_SQL),
    (grid.grid_flags_density, grid.GRID_FLAGS_DENSITY_SQL),
    (grid.grid_flags_distance, grid.GRID_FLAGS_DISTANCE_SQL),
    (grid.grid_labels, grid.GRID_LABELS_SQL),
    (grid.grid_anomaly_counts, grid.GRID_ANOMALY_COUNTS_SQL),
    (grid.grid_clustering_cost, grid.GRID_CLUSTERING_COST_SQL),
    (fleet.rotor_fault_episodes, fleet.ROTOR_FAULT_EPISODES_SQL),
    (fleet.turbine_energy_monthly, fleet.TURBINE_ENERGY_MONTHLY_SQL),
    (fleet.turbine_performance_ratio, fleet.TURBINE_PERFORMANCE_RATIO_SQL),
    (fleet.anemometer_check, fleet.ANEMOMETER_CHECK_SQL),
    (questions.tag_monthly_activity, questions.TAG_MONTHLY_ACTIVITY_SQL),
    (questions.questions_ingest, questions.QUESTIONS_INGEST_SQL),
    (questions.question_tag_report, questions.QUESTION_TAG_REPORT_SQL),
    (questions.tag_count_equal, questions.TAG_COUNT_EQUAL_SQL),
    (questions.frequent_tags, questions.FREQUENT_TAGS_SQL),
    (users.user_lines_parse, users.USER_LINES_PARSE_SQL),
    (users.occupation_counts, users.OCCUPATION_COUNTS_SQL),
    (profiles.profile_json_decode, profiles.PROFILE_JSON_DECODE_SQL),
    (upsert.telemetry_incremental_upsert, upsert.TELEMETRY_INCREMENTAL_UPSERT_SQL),
    (word_counts.stream_word_counts, word_counts.STREAM_WORD_COUNTS_SQL),
]


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, job, sql, scale):
    data_dir = os.path.join(data_root(), scale)
    if job is upsert.telemetry_incremental_upsert:
        result = job(spark, data_dir, days_per_commit=120)
    else:
        result = job(spark, data_dir)
    rows = result.collect()
    cols, expected = duckdb_rows(sql, data_dir)
    assert result.columns == cols
    # Many energy sums end in a 5 at the eighth digit, where rounding to seven would differ.
    digits = 9 if job is fleet.turbine_energy_monthly else 7
    assert multiset(rows, digits) == multiset(expected, digits)
