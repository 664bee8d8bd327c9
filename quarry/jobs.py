"""Named batch jobs, each a function of (spark, tables_dir) returning a DataFrame."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from quarry.plans import climate, discussions, post_weather, posts, sentiment, students, synthetic, weather, wine

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    "parse_readings": weather.run_parse_readings,
    "us_stations": weather.run_us_stations,
    "state_monthly_means": weather.run_state_monthly_means,
    "hottest_month_per_state": weather.run_hottest_month_per_state,
    "coldest_month_per_state": weather.run_coldest_month_per_state,
    "temperature_stability": weather.run_temperature_stability,
    "stability_rank": weather.run_stability_rank,
    "station_reading_counts": weather.run_station_reading_counts,
    "state_month_median_temp": weather.run_state_month_median_temp,
    "station_outages": weather.run_station_outages,
    "state_month_coverage": weather.run_state_month_coverage,
    "weather_sql": weather.run_weather_sql,
    "weather_subtotals": climate.run_weather_subtotals,
    "approx_temperature_quantiles": climate.run_temperature_quantiles,
    "post_weather": post_weather.run_post_weather,
    "posts_by_weather": post_weather.run_posts_by_weather,
    "parse_posts": posts.run_parse_posts,
    "top_favourites_post": posts.run_top_favourites_post,
    "most_frequent_country": posts.run_most_frequent_country,
    "top_countries": posts.run_top_countries,
    "country_counts_export": posts.run_country_counts_export,
    "post_word_frequencies": posts.run_post_word_frequencies,
    "posts_mentioning_term": posts.run_posts_mentioning_term,
    "post_json_canonical": posts.run_post_json_canonical,
    "approx_top_countries": posts.run_approx_top_countries,
    "approx_top_post_words": posts.run_approx_top_post_words,
    "approx_distinct_posters_by_country": posts.run_approx_distinct_posters_by_country,
    "posts_quarantine_counts": posts.run_posts_quarantine_counts,
    "quoted_posts": posts.run_quoted_posts,
    "quote_threads": discussions.run_quote_threads,
    "post_author_sessions": discussions.run_author_sessions,
    "shared_authors_by_country": discussions.run_shared_authors,
    "archive_most_frequent_country": posts.run_archive_most_frequent_country,
    "wine_summary": wine.run_wine_summary,
    "wine_quality_model": wine.run_quality_model,
    "wine_color_counts": wine.run_wine_color_counts,
    "wine_acidity_plus_100": wine.run_wine_acidity_plus_100,
    "wine_table_load": wine.run_wine_table_load,
    "wine_table_replace": wine.run_wine_table_replace,
    "student_gpa": students.run_student_gpa,
    "student_table_load": students.run_student_table_load,
    "student_search": students.run_student_search,
    "student_name_range_search": students.run_student_name_range_search,
    "student_search_options": students.run_answer_searches,
    "student_name_suggestions": students.run_name_suggestions,
    "student_gpa_birth_search": students.run_range_search,
    "students_by_sex": students.run_students_by_sex,
    "student_average_age": students.run_student_average_age,
    "gpa_statistics": students.run_gpa_statistics,
    "course_credit_sum": students.run_course_credit_sum,
    "normalize_surnames": students.run_normalize_surnames,
    "generate_people": synthetic.run_generate_people,
    "generate_grades": synthetic.run_generate_grades,
    "shuffle_courses": synthetic.run_shuffle_courses,
    "sentiment_missing_profile": sentiment.run_missing_profile,
    "sentiment_row_counts": sentiment.run_row_counts,
    "sentiment_class_balance": sentiment.run_class_balance,
    "labelled_posts_tail": sentiment.run_last_labelled,
    "sentiment_clean_text": sentiment.run_clean_text,
    "sentiment_tokens": sentiment.run_tokens,
    "sentiment_top_terms_by_label": sentiment.run_top_terms_by_label,
    "sentiment_top_bigrams_by_label": sentiment.run_top_bigrams_by_label,
    "sentiment_tfidf": sentiment.run_tfidf,
    "sentiment_tfidf_leak": sentiment.run_weights_with_and_without_test_rows,
    "post_sentiment_scores": sentiment.run_post_scores,
    "sentiment_split": sentiment.run_split,
    "sentiment_train_label_counts": sentiment.run_train_label_counts,
    "sentiment_model_train": sentiment.run_model_train,
    "sentiment_model_all_rows_features": sentiment.run_model_features_fitted_on_all_rows,
    "sentiment_predictions": sentiment.run_predictions,
    "sentiment_confusion_matrix": sentiment.run_confusion_matrix,
    "sentiment_accuracy": sentiment.run_accuracy,
    "sentiment_stemmed_text": sentiment.run_stemmed_text,
}
