"""Registry of jobs by name. Each job takes a SparkSession and a data directory, and returns a DataFrame."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from reelmart.incremental import (
    availability,
    diffs,
    history,
    merges,
    refresh,
    watermark,
)
from reelmart.learning import casting, patterns, predictors
from reelmart.network import collaboration, duplicates, pairs
from reelmart.plans import builds, daily, declared, gated, load, recovery, report, suite
from reelmart.quality import audits, drift, freshness, impact, profile, quarantine
from reelmart.reports import dimensions, estimates, genres, people, rankings, stored
from reelmart.streaming import credits, files, monitors, titles

Job = Callable[..., DataFrame]

JOB_GROUPS: dict[str, tuple[Job, ...]] = {
    "Daily runs": (
        daily.daily_run,
        daily.daily_changed_merge,
        gated.gated_build,
        recovery.daily_run_restart,
        load.raw_load,
        load.raw_schema_evolution,
        load.load_titles_csv,
        load.load_credits_csv,
        builds.stage_layer_build,
        merges.fact_layer_merge,
        declared.declared_fact_merge,
        report.run_report,
    ),
    "Models": (
        builds.show_details_stage,
        builds.credits_stage,
        builds.scores_votes_stage,
        builds.popularity_fact,
        builds.actors_dominating_fact,
        builds.content_type_share_fact,
    ),
    "Merges and refreshes": (
        merges.popularity_fact_merge,
        merges.actors_dominating_fact_merge,
        merges.content_type_share_fact_merge,
        merges.actors_recent_merge,
        merges.merge_key_guard,
        merges.popularity_changed_merge,
        watermark.popularity_watermark_merge,
        watermark.share_watermark_merge,
        refresh.share_affected_refresh,
        refresh.actors_affected_refresh,
        refresh.stale_fact_rows,
    ),
    "Changes over time": (
        diffs.titles_snapshot_diff,
        diffs.credits_snapshot_diff,
        history.title_history,
        availability.title_availability,
        history.genre_share_history,
        history.credits_as_of,
        history.late_rows_report,
    ),
    "Data quality": (
        suite.data_test_suite,
        suite.failure_audit,
        suite.data_test_changes,
        freshness.source_freshness,
        quarantine.quarantine_bad_rows,
        impact.bad_row_impact,
        audits.delivery_audit,
        audits.delivery_volume_check,
        audits.number_cast_audit,
        audits.title_credit_gaps,
        audits.name_collisions,
        profile.raw_column_profile,
        drift.export_drift,
    ),
    "Streams": (
        files.stream_file_ingest,
        titles.stream_stage_titles,
        titles.stream_popularity_upsert,
        titles.stream_content_type_share,
        credits.stream_credits_dedup,
        credits.stream_actor_genre_counts,
        monitors.stream_title_credit_wait,
        monitors.stream_quality_windows,
        monitors.stream_freshness_gaps,
    ),
    "Reports": (
        rankings.actor_rank_in_genre,
        rankings.top_actors_per_genre,
        people.actor_appearances_by_person,
        rankings.top_titles_per_genre,
        rankings.popularity_movers,
        genres.country_genre_share,
        genres.genre_score_summary,
        genres.genre_trend_by_year,
        genres.catalog_rollup,
        genres.director_genre_ratings,
        dimensions.title_list_bridge,
        dimensions.person_dimension,
        dimensions.title_cast_export,
        stored.warehouse_genre_report,
    ),
    "Estimates": (
        estimates.approx_actors_per_genre,
        estimates.approx_score_quantiles,
        estimates.approx_frequent_actors,
        estimates.approx_running_people,
    ),
    "Networks": (
        pairs.actor_director_pairs,
        pairs.costar_pairs,
        pairs.name_spelling_variants,
        pairs.similar_cast_titles,
        duplicates.duplicate_title_clusters,
        collaboration.collaboration_components,
        collaboration.actor_influence_rank,
        collaboration.degrees_of_separation,
        collaboration.collaboration_communities,
    ),
    "Learning": (
        predictors.imdb_score_model,
        predictors.genre_tagger,
        predictors.age_certification_model,
        patterns.genre_association_rules,
        patterns.title_segments,
        casting.casting_recommendations,
    ),
}

JOBS: dict[str, Job] = {
    job.__name__: job for jobs in JOB_GROUPS.values() for job in jobs
}
