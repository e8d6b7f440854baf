"""Catalog of the named batch jobs, for the command line and for tests.

Each job is a function ``(spark, data_dir) -> DataFrame`` over a folder with
one Parquet file per log.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from . import alphabet, forecast, greetings, orders, recovery, reports, stores, words

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    # orders log
    "order_log_decode": orders.order_log_decode,
    "order_log_rejects": orders.order_log_rejects,
    "order_decode_failfast": orders.order_decode_failfast,
    "order_log_encode": orders.order_log_encode,
    "order_revenue_feeds": orders.order_revenue_feeds,
    "order_log_republish": orders.order_log_republish,
    "store_order_count": orders.store_order_count,
    "store_revenue_total": orders.store_revenue_total,
    "late_order_records": orders.late_order_records,
    "store_windowed_order_count": orders.store_windowed_order_count,
    "store_windowed_revenue": orders.store_windowed_revenue,
    "store_windowed_count_with_store": orders.store_windowed_count_with_store,
    "store_order_count_with_store": orders.store_order_count_with_store,
    "store_revenue_with_store": orders.store_revenue_with_store,
    "order_asof_store": orders.order_asof_store,
    # reports
    "store_revenue_reconciliation": reports.store_revenue_reconciliation,
    "order_lateness_by_grace": reports.order_lateness_by_grace,
    "orders_deduplicated": reports.orders_deduplicated,
    "item_sales_by_state_day": reports.item_sales_by_state_day,
    "item_pairs_bought_together": reports.item_pairs_bought_together,
    "log_intake_audit": reports.log_intake_audit,
    "store_sales_report": reports.store_sales_report,
    "store_demand_forecast": forecast.store_demand_forecast,
    # orders left out elsewhere
    "order_rejects_recovered": recovery.order_rejects_recovered,
    "parked_orders": recovery.parked_orders,
    # stores changelog
    "store_log_decode": stores.store_log_decode,
    "store_log_rejects": stores.store_log_rejects,
    "store_snapshot": stores.store_snapshot,
    "store_version_history": stores.store_version_history,
    # greetings log
    "greetings_uppercase": greetings.greetings_uppercase,
    "greeting_rejects": greetings.greeting_rejects,
    "greetings_error_budget": greetings.greetings_error_budget,
    "greetings_text_upper": greetings.greetings_text_upper,
    "greetings_sink_size_guard": greetings.greetings_sink_size_guard,
    # words log
    "word_table_latest": words.word_table_latest,
    "words_table_snapshot": words.words_table_snapshot,
    "words_table_changelog": words.words_table_changelog,
    "word_count_by_key": words.word_count_by_key,
    "word_concat_by_key": words.word_concat_by_key,
    "word_set_by_key": words.word_set_by_key,
    "word_distinct_count_approx": words.word_distinct_count_approx,
    "word_distinct_trailing_week": words.word_distinct_trailing_week,
    "word_tumbling_counts": words.word_tumbling_counts,
    "word_hopping_counts": words.word_hopping_counts,
    "word_sliding_counts": words.word_sliding_counts,
    "late_word_records": words.late_word_records,
    # abbreviations and descriptions
    "alphabet_word_table_join": alphabet.alphabet_word_table_join,
    "alphabet_word_join_changelog": alphabet.alphabet_word_join_changelog,
    "abbreviation_asof_description": alphabet.abbreviation_asof_description,
    "abbreviation_global_lookup": alphabet.abbreviation_global_lookup,
    "abbreviation_interval_join": alphabet.abbreviation_interval_join,
}
