"""Every query against its SQL statement, on the odd-row and the smallest tables."""

import pytest

from cdnlens.plans import capacity, deliveries, log_jobs, nightly, people, reports, sensors_words, storage
from cdnlens.streaming import ingest as streaming
from tests.compare import assert_same_rows, duck_rows, spark_rows

CASES = {
    "prefetch_rules": (capacity.prefetch_rules, capacity.PREFETCH_RULES_SQL),
    "sensor_gaps_filled": (sensors_words.sensor_gaps_filled, sensors_words.SENSOR_GAPS_FILLED_SQL),
    "extract_log_fields": (log_jobs.extract_log_fields, log_jobs.EXTRACT_LOG_FIELDS_SQL),
    "log_time_to_epoch": (log_jobs.log_time_to_epoch, log_jobs.LOG_TIME_TO_EPOCH_SQL),
    "normalize_log_time": (log_jobs.normalize_log_time, log_jobs.NORMALIZE_LOG_TIME_SQL),
    "raw_line_rejects": (log_jobs.raw_line_rejects, log_jobs.RAW_LINE_REJECTS_SQL),
    "dedupe_shipped_lines": (log_jobs.dedupe_shipped_lines, log_jobs.DEDUPE_SHIPPED_LINES_SQL),
    "late_lines_by_day": (log_jobs.late_lines_by_day, log_jobs.LATE_LINES_BY_DAY_SQL),
    "audit_shipped_files": (deliveries.audit_shipped_files, deliveries.AUDIT_SHIPPED_FILES_SQL),
    "normalize_log_lines": (log_jobs.normalize_log_lines, log_jobs.NORMALIZE_LOG_LINES_SQL),
    "ingest_raw_logs_direct": (
        log_jobs.ingest_raw_logs_direct,
        log_jobs.INGEST_RAW_LOGS_DIRECT_SQL,
    ),
    "raw_logs_to_daily_traffic": (
        log_jobs.raw_logs_to_daily_traffic,
        log_jobs.RAW_LOGS_TO_DAILY_TRAFFIC_SQL,
    ),
    "parse_log_records": (log_jobs.parse_log_records, log_jobs.PARSE_LOG_RECORDS_SQL),
    "flag_malformed_records": (
        log_jobs.flag_malformed_records,
        log_jobs.FLAG_MALFORMED_RECORDS_SQL,
    ),
    "build_log_table": (log_jobs.build_log_table, log_jobs.PARSE_LOG_RECORDS_SQL),
    "staged_log_ingest": (log_jobs.staged_log_ingest, log_jobs.STAGED_LOG_INGEST_SQL),
    "scan_day_partitions": (
        storage.store_and_reload_by_day,
        storage.STORE_AND_RELOAD_BY_DAY_SQL,
    ),
    "upsert_shipped_lines": (storage.upsert_shipped_lines, storage.UPSERT_SHIPPED_LINES_SQL),
    "export_user_favorites": (
        storage.export_user_favorites,
        storage.EXPORT_USER_FAVORITES_SQL,
    ),
    "daily_url_visits": (reports.daily_url_visits, reports.DAILY_URL_VISITS_SQL),
    "daily_url_visits_sql": (reports.daily_url_visits_sql, reports.DAILY_URL_VISITS_SQL_SQL),
    "daily_url_traffic": (reports.daily_url_traffic, reports.DAILY_URL_TRAFFIC_SQL),
    "daily_url_traffic_sql": (reports.daily_url_traffic_sql, reports.DAILY_URL_TRAFFIC_SQL),
    "top_k_urls_by_visits": (reports.top_k_urls_by_visits, reports.TOP_K_URLS_BY_VISITS_SQL),
    "top_urls_per_day": (reports.top_urls_per_day, reports.TOP_URLS_PER_DAY_SQL),
    "top_clients_by_traffic": (
        reports.top_clients_by_traffic,
        reports.TOP_CLIENTS_BY_TRAFFIC_SQL,
    ),
    "error_urls_per_day": (reports.error_urls_per_day, reports.ERROR_URLS_PER_DAY_SQL),
    "origin_traffic_by_url": (reports.origin_traffic_by_url, reports.ORIGIN_TRAFFIC_BY_URL_SQL),
    "daily_request_totals": (reports.daily_request_totals, reports.DAILY_REQUEST_TOTALS_SQL),
    "hourly_traffic": (reports.hourly_traffic, reports.HOURLY_TRAFFIC_SQL),
    "status_code_mix": (reports.status_code_mix, reports.STATUS_CODE_MIX_SQL),
    "cache_hit_ratio": (reports.cache_hit_ratio, reports.CACHE_HIT_RATIO_SQL),
    "referer_traffic": (reports.referer_traffic, reports.REFERER_TRAFFIC_SQL),
    "user_agent_traffic": (reports.user_agent_traffic, reports.USER_AGENT_TRAFFIC_SQL),
    "traffic_by_method_protocol": (
        reports.traffic_by_method_protocol,
        reports.TRAFFIC_BY_METHOD_PROTOCOL_SQL,
    ),
    "derive_day_key": (reports.derive_day_key, reports.DERIVE_DAY_KEY_SQL),
    "ip_family_mix": (reports.ip_family_mix, reports.IP_FAMILY_MIX_SQL),
    "pop_daily_traffic": (log_jobs.pop_daily_traffic, log_jobs.POP_DAILY_TRAFFIC_SQL),
    "response_time_percentiles": (
        reports.response_time_percentiles,
        reports.RESPONSE_TIME_PERCENTILES_SQL,
    ),
    "approx_top_urls": (reports.approx_top_urls, reports.APPROX_TOP_URLS_EXACT_SQL),
    "streaming_raw_log_ingest": (
        streaming.streaming_raw_log_ingest,
        streaming.STREAMING_RAW_LOG_INGEST_SQL,
    ),
    "streaming_fused_ingest": (
        streaming.streaming_fused_ingest,
        streaming.STREAMING_FUSED_INGEST_SQL,
    ),
    "streaming_daily_url_traffic": (
        streaming.streaming_daily_url_traffic,
        streaming.STREAMING_DAILY_URL_TRAFFIC_SQL,
    ),
    "arrival_delay_by_day": (deliveries.arrival_delay_by_day, deliveries.ARRIVAL_DELAY_BY_DAY_SQL),
    "restore_comma_fields": (log_jobs.restore_comma_fields, log_jobs.RESTORE_COMMA_FIELDS_SQL),
    "nightly_traffic_run": (nightly.nightly_traffic_run, nightly.NIGHTLY_TRAFFIC_RUN_SQL),
    "billing_bandwidth_p95": (capacity.billing_bandwidth_p95, capacity.BILLING_BANDWIDTH_P95_SQL),
    "avoidable_origin_fetches": (capacity.avoidable_origin_fetches, capacity.AVOIDABLE_ORIGIN_FETCHES_SQL),
    "cache_capacity_plan": (capacity.cache_capacity_plan, capacity.CACHE_CAPACITY_PLAN_SQL),
    "client_visits": (capacity.client_visits, capacity.CLIENT_VISITS_SQL),
    "client_peak_rates": (capacity.client_peak_rates, capacity.CLIENT_PEAK_RATES_SQL),
    "people_names": (people.people_names, people.PEOPLE_NAMES_SQL),
    "people_names_sql": (people.people_names_sql, people.PEOPLE_NAMES_SQL),
    "people_age_offset": (people.people_age_offset, people.PEOPLE_AGE_OFFSET_SQL),
    "people_older_than": (people.people_older_than, people.PEOPLE_OLDER_THAN_SQL),
    "people_age_equals_filter": (
        people.people_age_equals_filter,
        people.PEOPLE_AGE_EQUALS_FILTER_SQL,
    ),
    "people_count_by_age": (people.people_count_by_age, people.PEOPLE_COUNT_BY_AGE_SQL),
    "people_sorted_by_age": (people.people_sorted_by_age, people.PEOPLE_SORTED_BY_AGE_SQL),
    "people_self_join_by_age": (
        people.people_self_join_by_age,
        people.PEOPLE_SELF_JOIN_BY_AGE_SQL,
    ),
    "people_age_pair_counts": (people.people_age_pair_counts, people.PEOPLE_AGE_PAIR_COUNTS_SQL),
    "young_people_from_text": (people.young_people_from_text, people.YOUNG_PEOPLE_FROM_TEXT_SQL),
    "sensor_counts": (sensors_words.sensor_counts, sensors_words.SENSOR_COUNTS_SQL),
    "sensor_row_count": (sensors_words.sensor_row_count, sensors_words.SENSOR_ROW_COUNT_SQL),
    "sensor_daily_stats": (sensors_words.sensor_daily_stats, sensors_words.SENSOR_DAILY_STATS_SQL),
    "comma_word_count": (sensors_words.comma_word_count, sensors_words.COMMA_WORD_COUNT_SQL),
    "top_words": (sensors_words.top_words, sensors_words.TOP_WORDS_SQL),
}


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(spark, data_root, folder, name):
    job, sql = CASES[name]
    data_dir = f"{data_root}/{folder}"
    assert_same_rows(spark_rows(job(spark, data_dir)), duck_rows(data_dir, sql))
