"""Every job by name.  Each takes ``(spark, base_dir)`` and returns a DataFrame."""

from __future__ import annotations

from rivulet.plans import events, feed, people, resume, text, values, visitors, visits, words
from rivulet.streaming import landing, recorded

JOBS = {
    "parse_word_lines": words.parse_word_lines,
    "word_lines_quarantine": words.word_lines_quarantine,
    "zone_formatted_event_times": words.zone_formatted_event_times,
    "event_window_pv_uv_sorted": recorded.event_window_pv_uv_sorted,
    "sliding_word_counts": words.sliding_word_counts,
    "finished_minute_pv_uv": words.finished_minute_pv_uv,
    "finished_minute_word_counts": words.finished_minute_word_counts,
    "running_minute_pv_uv_update": words.running_minute_pv_uv_update,
    "late_word_rows": words.late_word_rows,
    "late_row_drop_counts": words.late_row_drop_counts,
    "word_watermark_history": words.word_watermark_history,
    "first_arrival_per_word": words.first_arrival_per_word,
    "event_lag_by_hour": words.event_lag_by_hour,
    "ingest_word_lines_table": recorded.ingest_word_lines_table,
    "resume_minute_pv_uv_after_stop": resume.resume_minute_pv_uv_after_stop,
    "sql_split_tokens": text.sql_split_tokens,
    "space_split_tokens_with_time": text.space_split_tokens_with_time,
    "word_count_complete": recorded.word_count_complete,
    "arrival_minute_vocabulary": recorded.arrival_minute_vocabulary,
    "arrival_minute_word_counts": recorded.arrival_minute_word_counts,
    "sentence_time_lines_to_words": text.sentence_time_lines_to_words,
    "kafka_line_publish": text.kafka_line_publish,
    "parse_visit_lines": visits.parse_visit_lines,
    "approx_visitors_per_hour": visits.approx_visitors_per_hour,
    "dedup_visits_by_uid": visits.dedup_visits_by_uid,
    "dedup_visits_uid_word": visits.dedup_visits_uid_word,
    "dedup_visits_all_columns": visits.dedup_visits_all_columns,
    "dedup_visits_within_watermark": visits.dedup_visits_within_watermark,
    "dedup_then_minute_pv_uv": visits.dedup_then_minute_pv_uv,
    "parse_profile_lines": people.parse_profile_lines,
    "parse_age_lines": people.parse_age_lines,
    "age_stream_enrichment": recorded.age_enrichment,
    "unknown_names_in_age_stream": people.unknown_names_in_age_stream,
    "enriched_ages_by_sex_per_window": people.enriched_ages_by_sex_per_window,
    "profile_age_interval_join": people.profile_age_interval_join,
    "profile_age_unbounded_join": people.profile_age_unbounded_join,
    "profile_age_left_outer_join": people.profile_age_left_outer_join,
    "interval_join_pairs_per_window": people.interval_join_pairs_per_window,
    "late_join_rows": people.late_join_rows,
    "join_watermark_history": people.join_watermark_history,
    "resume_interval_join_after_stop": resume.resume_interval_join_after_stop,
    "kafka_record_view": recorded.record_view_stream,
    "nonword_tokens": feed.nonword_tokens,
    "kafka_word_count_update": recorded.token_count_update,
    "kafka_messages_per_key": recorded.messages_per_key,
    "kafka_minute_vocabulary": feed.kafka_minute_vocabulary,
    "kafka_sliding_word_counts": feed.kafka_sliding_word_counts,
    "kafka_retry_dedup": feed.kafka_retry_dedup,
    "kafka_finished_minute_pv_uv": feed.kafka_finished_minute_pv_uv,
    "word_count_upsert_table": recorded.word_count_upsert_table,
    "region_union_sum": values.region_union_sum,
    "value_increment": values.value_increment,
    "finished_minute_corrections": words.finished_minute_corrections,
    "hourly_top_words": words.hourly_top_words,
    "visitor_sessions": visitors.visitor_sessions,
    "visitor_retention": visitors.visitor_retention,
    "dedup_visits_within_watermark_fixed": visits.dedup_visits_within_watermark_fixed,
    "people_dimension_refresh": people.people_dimension_refresh,
    "kafka_late_record_counts": feed.kafka_late_record_counts,
    "feed_quality_by_hour": recorded.feed_quality_by_hour,
    "stream_job_events": events.stream_job_events,
    "landed_feed_tables": landing.landed_feed_tables,
    "minute_results_changelog": recorded.minute_results_changelog,
    "age_lines_with_sex_at_the_time": people.age_lines_with_sex_at_the_time,
    "latest_message_per_key": recorded.latest_message_per_key,
    "feed_outages_by_hour": events.feed_outages_by_hour,
    "unknown_name_repairs": people.unknown_name_repairs,
    "next_word_of_visitors": visitors.next_word_of_visitors,
}
