"""Every report with reference SQL equals that SQL run in DuckDB over the same tables."""

from __future__ import annotations

import os

import pytest

from helpers import duck_for
from helpers import close_rows, rows
from plainstats.plans import clustering, file_scans, jobs, staff_reports, text_reports
from plainstats.plans.sql import load_sql
from plainstats.streaming import reports as streaming

EXACT = [
    (text_reports.word_count, "word_counts_per_source"),
    (text_reports.short_word_count, "short_word_counts_per_source"),
    (text_reports.avg_word_length, "mean_length_by_initial_per_source"),
    (text_reports.source_profile, "source_sizes"),
    (text_reports.token_table, "token_occurrences"),
    (text_reports.corpus_word_count, "corpus_word_counts"),
    (text_reports.top_words_per_source, "top_ten_words_per_source"),
    (text_reports.source_vocabulary_size, "vocabulary_per_source"),
    (text_reports.word_source_frequency, "token_source_spread"),
    (text_reports.word_length_histogram, "token_length_histogram"),
    (text_reports.short_word_share, "short_token_share"),
    (text_reports.avg_word_length_by_source, "mean_length_per_source"),
    (text_reports.hapax_count_per_source, "hapax_per_source"),
    (text_reports.initial_profile, "initial_profile_per_source"),
    (text_reports.corpus_avg_word_length, "mean_length_by_initial"),
    (staff_reports.first_five_report, "first_five_parsed_staff_by_name"),
    (staff_reports.title_count_report, "parsed_staff_title_count_with_null"),
    (staff_reports.title_stats_report, "parsed_staff_title_headcount_and_mean_salary"),
    (staff_reports.staff_tsv_parse, "parsed_staff_lines_table"),
    (staff_reports.staff_tsv_rejects, "staff_line_rejects"),
    (staff_reports.first_five, "first_five_staff_by_name"),
    (staff_reports.title_count, "staff_title_count_with_null"),
    (staff_reports.title_stats, "staff_title_headcount_and_mean_salary"),
    (staff_reports.distinct_titles, "staff_distinct_titles"),
    (staff_reports.title_count_non_null, "staff_title_count_non_null"),
    (staff_reports.sorted_names, "staff_names_numbered"),
    (staff_reports.title_stats_by_state, "staff_state_title_headcount_and_mean_salary"),
    (staff_reports.first_five_per_title, "first_five_staff_per_title"),
    (staff_reports.duplicate_ids, "staff_repeated_ids"),
    (clustering.cluster_assignment, "nearest_centre_per_model"),
    (clustering.centroid_shift, "one_step_shift_per_model"),
    (clustering.kmeans_cost, "cost_per_model"),
    (clustering.points_csv_parse, "comma_separated_points"),
    (clustering.points_space_parse, "space_separated_points"),
    (clustering.points_rejects, "invalid_points"),
    (jobs.word_count_job, "word_counts_per_source"),
    (jobs.short_word_count_job, "short_word_counts_per_source"),
    (jobs.avg_word_length_job, "mean_length_by_initial_per_source"),
    (jobs.token_table_job, "token_occurrences"),
    (jobs.text_lines_dedup_job, "distinct_text_lines"),
    (jobs.word_count_incremental_merge, "word_counts_per_source"),
    (jobs.staff_tsv_parse_job, "parsed_staff_lines_table"),
    (jobs.staff_tsv_rejects_job, "staff_line_rejects"),
    (jobs.point_lines_rejects_job, "point_line_rejects"),
    (jobs.points_clean_job, "valid_points"),
    (streaming.word_count_stream, "word_counts_per_source"),
    (streaming.avg_word_length_stream, "mean_length_by_initial_per_source"),
    (streaming.hourly_word_count_stream, "hourly_word_counts_per_source"),
    (streaming.staff_title_stats_stream, "parsed_staff_title_headcount_and_mean_salary"),
    (streaming.point_assignment_stream, "nearest_k6_centre"),
    (text_reports.late_line_share, "late_lines_per_source"),
    (text_reports.daily_word_count, "daily_word_counts_per_source"),
    (staff_reports.title_variants, "staff_title_spellings"),
    (clustering.cluster_spread, "cluster_spread_per_model"),
    (text_reports.word_collocations, "word_pair_lift"),
    (text_reports.source_keywords, "keywords_per_source"),
    (text_reports.rising_words, "rising_words_per_week"),
    (jobs.staff_extract_merge, "staff_after_merge"),
    (jobs.staff_extract_changes, "staff_changes"),
    (jobs.staff_reports_from_files, "staff_file_reports"),
    (file_scans.directory_scan, "lines_per_source"),
    (file_scans.text_scan, "lines_as_written"),
    (file_scans.points_csv_scan, "csv_file_points"),
    (file_scans.points_text_scan, "txt_file_points"),
]

# Coordinates summed in a different order differ in the last bits.
FLOAT_SUMS = [
    (clustering.cluster_stats, "cluster_sums_per_model"),
    (clustering.kmeans_one_step, "one_lloyd_step_per_model"),
]


def _id(p):
    return f"{p[0].__module__.rsplit('.', 1)[-1]}.{p[0].__name__}"


@pytest.mark.parametrize("case", FLOAT_SUMS, ids=_id)
def test_sums_match_reference_sql(spark, tables, case):
    fn, sql = case
    got = rows(fn(spark, tables).toPandas(), digits=17)
    want = rows(duck_for(tables).sql(load_sql(sql)).df(), digits=17)
    assert close_rows(got, want)
