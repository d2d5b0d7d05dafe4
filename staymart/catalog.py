"""Every job of the mart by name, each a function of (spark, source folder) -> DataFrame.

Used by the command line (``python -m staymart``) and the tests.
"""

from __future__ import annotations

from staymart.plans import (
    approx,
    buckets,
    calendar,
    comparables,
    hosts,
    keywords,
    listings,
    models,
    pricing,
    refresh,
    reviews,
    scores,
    spellings,
    summaries,
    topics,
    warehouse,
)
from staymart.streaming import calendar as calendar_streams
from staymart.streaming import reviews as review_streams

JOBS = {
    # hosts and bookings
    "booking_curve": calendar.booking_curve,
    "host_cohort_performance": hosts.host_cohort_performance,
    "superhost_review_effect": hosts.superhost_review_effect,
    # warehouse
    "dim_room_types": warehouse.dim_room_types,
    "dim_neighbourhoods": warehouse.dim_neighbourhoods,
    "dim_times": warehouse.dim_times,
    "listing_sentiment": warehouse.listing_sentiment_job,
    "listing_days": warehouse.listing_days_job,
    "build_facts": warehouse.build_facts,
    "warehouse_full_rebuild": warehouse.warehouse_full_rebuild,
    "warehouse_restart_after_failure": warehouse.warehouse_restart_after_failure,
    "warehouse_integrity_checks": warehouse.warehouse_integrity_checks,
    "warehouse_incremental_refresh": refresh.warehouse_incremental_refresh,
    "facts_append_load": warehouse.facts_append_load,
    "facts_stored_layout": warehouse.facts_stored_layout,
    "times_stored_layout": warehouse.times_stored_layout,
    "facts_rollup_city_month": warehouse.facts_rollup_city_month,
    "facts_cube_city_room_band": warehouse.facts_cube_city_room_band,
    "fact_sketch_rollup": summaries.fact_sketch_rollup,
    "neighbourhood_spellings": spellings.neighbourhood_spellings,
    # listings
    "listings_latest_snapshot": listings.listings_latest_snapshot,
    "listings_history_scd2": listings.listings_history_scd2,
    "host_portfolio_summary": listings.host_portfolio_summary,
    "comparable_listing_prices": comparables.comparable_listing_prices,
    "multi_city_hosts": listings.multi_city_hosts,
    "top_hosts_per_city": listings.top_hosts_per_city,
    "host_concentration": listings.host_concentration_job,
    "neighbourhood_price_rank": listings.neighbourhood_price_rank_job,
    "price_by_city_room_type": listings.price_by_city_room_type_job,
    "price_outliers": listings.price_outliers_job,
    "minimum_stay_mix": listings.minimum_stay_mix_job,
    "geo_grid_density": listings.geo_grid_density_job,
    "neighbourhood_name_collisions": listings.neighbourhood_name_collisions_job,
    "listings_validation": listings.listings_validation,
    "listings_without_calendar": listings.listings_without_calendar_job,
    # calendar
    "calendar_latest_snapshot": calendar.calendar_latest_snapshot,
    "calendar_feed_union": calendar.calendar_feed_union,
    "calendar_price_validation": calendar.calendar_price_validation,
    "calendar_snapshot_changes": calendar.calendar_snapshot_changes,
    "daily_supply_by_city": calendar.daily_supply_by_city,
    "availability_heatmap": calendar.availability_heatmap_job,
    "occupancy_by_neighbourhood_month": calendar.occupancy_by_neighbourhood_month_job,
    "estimated_revenue_by_neighbourhood": calendar.estimated_revenue_by_neighbourhood,
    "weekend_price_premium": calendar.weekend_price_premium,
    "seasonal_price_index": calendar.seasonal_price_index_job,
    "longest_booked_streak": calendar.longest_booked_streak_job,
    "listing_price_vs_calendar": calendar.listing_price_vs_calendar_job,
    "listing_day_price_bands": calendar.listing_day_price_bands_job,
    "sampled_listing_days": calendar.sampled_listing_days,
    "orphan_calendar_listings": calendar.orphan_calendar_listings,
    "host_city_rollup": calendar.host_city_rollup_job,
    "bucketed_listing_days": buckets.bucketed_listing_days,
    "listing_days_as_of": pricing.listing_days_as_of,
    "dated_price_bands": pricing.dated_price_bands,
    # delivered scores
    "listing_average_sentiment": scores.listing_average_sentiment_job,
    "negative_only_listings": scores.negative_only_listings,
    "sentiment_by_neighbourhood": scores.sentiment_by_neighbourhood_job,
    "sentiment_by_price_band": scores.sentiment_by_price_band_job,
    "review_scores_ingest": scores.review_scores_ingest,
    "scores_csv_export": scores.scores_csv_export,
    # review dumps
    "parse_review_dumps": reviews.parse_review_dumps,
    "review_header_quarantine": reviews.review_header_quarantine,
    "review_preamble_lines": reviews.review_preamble_lines,
    "review_encoding_anomalies": reviews.review_encoding_anomalies,
    "listing_review_recency": reviews.listing_review_recency,
    "listing_review_gap": reviews.listing_review_gap,
    "review_language_mix": reviews.review_language_mix,
    "review_volume_by_city_month": reviews.review_volume_by_city_month,
    "review_length_distribution": reviews.review_length_distribution,
    "duplicate_review_texts": reviews.duplicate_review_texts,
    "review_token_frequency": reviews.review_token_frequency,
    "lexicon_coverage_by_city": reviews.lexicon_coverage_by_city,
    "review_keyword_search": reviews.review_keyword_search,
    "review_topics": topics.review_topics,
    "neighbourhood_review_keywords": keywords.neighbourhood_review_keywords,
    "top_reviewed_listings_per_city": reviews.top_reviewed_listings_per_city,
    "score_reviews": reviews.score_reviews,
    "reviews_to_listing_sentiment": reviews.reviews_to_listing_sentiment,
    "monthly_sentiment_trend": reviews.monthly_sentiment_trend,
    "reviews_to_facts": reviews.reviews_to_facts,
    "review_csv_export": reviews.review_csv_export,
    "review_dump_text_roundtrip": reviews.review_dump_text_roundtrip,
    "listings_csv_roundtrip": listings.listings_csv_roundtrip,
    # approximate aggregates, similarity and graphs
    "approx_price_quantiles": approx.approx_price_quantiles,
    "approx_distinct_reviewed_listings": approx.approx_distinct_reviewed_listings,
    "approx_top_review_tokens": approx.approx_top_review_tokens,
    "near_duplicate_reviews": reviews.near_duplicate_reviews,
    "review_similarity_components": reviews.review_similarity_components,
    # models
    "price_model_training": models.price_model_training,
    "review_polarity_classifier": models.review_polarity_classifier,
    "listing_location_clusters": models.listing_location_clusters,
    "occupancy_forecast": models.occupancy_forecast_job,
    # streams
    "stream_calendar_current_state": calendar_streams.stream_calendar_current_state,
    "stream_daily_booked_nights": calendar_streams.stream_daily_booked_nights,
    "stream_price_change_alerts": calendar_streams.stream_price_change_alerts,
    "stream_review_dump_parse": review_streams.stream_review_dump_parse,
    "stream_listing_sentiment_counts": review_streams.stream_listing_sentiment_counts,
    "stream_review_volume_windows": review_streams.stream_review_volume_windows,
}

# Jobs whose result equals the reference SQL of another name.
SQL_OF = {
    "warehouse_full_rebuild": "build_facts",
    "warehouse_restart_after_failure": "build_facts",
    "facts_append_load": "build_facts",
    "bucketed_listing_days": "listing_days",
}
