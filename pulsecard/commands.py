"""Registry of CLI commands, grouped by topic."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from pulsecard.jobs import (
    dashboard,
    database_release,
    erasure,
    extract,
    feed_archive,
    feed_parity,
    feed_roll,
    filter_totals,
    goal_tables,
    ingest,
    month_reload,
    onboarding,
    research_release,
    respondent_sketches,
    snapshot_sync,
    summary_refresh,
    upsert,
    validation,
)
from pulsecard.models import (
    classification,
    clustering,
    effects,
    forecast,
    imputation,
    questions,
    regression,
    uncertainty,
    weighting,
)
from pulsecard.plans import surveys
from pulsecard.plans.dashboard import (
    drilldowns,
    feed,
    intake,
    measures,
    scorecards,
    summaries,
)
from pulsecard.plans.goals import (
    assignment,
    attainment,
    coverage,
    loading,
    planning,
    vocabulary,
)
from pulsecard.plans.quality import (
    completeness,
    integrity,
    reconciliation,
    sampling,
    spelling,
)
from pulsecard.plans.trends import (
    comments,
    explanations,
    patients,
    returns,
    scores,
    visits,
)
from pulsecard.sql import reports
from pulsecard.streaming import answers, progress, scoreboards

Command = Callable[..., DataFrame]

COMMAND_GROUPS: dict[str, tuple[Command, ...]] = {
    "Loading answers": (
        onboarding.onboard_warehouse,
        extract.extract_warehouse,
        ingest.ingest_response_files,
        validation.response_validation,
        upsert.response_upsert,
        snapshot_sync.sync_responses,
        month_reload.reload_months,
        erasure.erase_patients,
    ),
    "Publishing the dashboard": (
        dashboard.dashboard_refresh,
        dashboard.dashboard_feed,
        dashboard.feed_export_csv,
        database_release.publish_feed,
        database_release.publish_reports,
        reports.sql_report_calls,
        reports.sql_feed_preview,
        reports.sql_drilldown,
        dashboard.scored_responses,
        dashboard.scored_responses_by_department,
        feed_roll.feed_window_roll,
        feed_archive.feed_period_archive,
        summary_refresh.summary_incremental_refresh,
        filter_totals.dashboard_filter_totals,
        filter_totals.chosen_totals,
        respondent_sketches.approx_respondents_rollup,
        research_release.release_for_research,
    ),
    "Summaries and scorecards": (
        summaries.response_summary,
        summaries.question_summary,
        scorecards.domain_month_counts,
        scorecards.domain_scorecard,
        scorecards.scores_excluding_domains,
        scorecards.domain_override_scores,
        scorecards.service_line_rollup,
        scorecards.physician_scorecard,
        measures.domain_mean_scores,
        measures.overall_mean_vs_goal,
        measures.scores_by_date_basis,
        measures.answer_distribution,
        intake.live_intake,
        drilldowns.drilldown_by_question,
        drilldowns.drilldown_rows,
        drilldowns.drilldown_respondents,
        surveys.survey_age_segments,
        surveys.survey_wide_table,
    ),
    "Keeping goals": (
        planning.goal_proposals,
        loading.load_goals,
        goal_tables.goal_tables_setup,
        goal_tables.correct_goal_labels,
        goal_tables.promote_goals,
        goal_tables.goal_upsert,
        goal_tables.goal_release,
    ),
    "Checking goals": (
        feed.dashboard_feed_staging,
        feed.feed_with_area,
        assignment.goal_audit_rows,
        assignment.goal_audit_monthly,
        assignment.goal_audit_yearly,
        assignment.goal_audit_assigned,
        vocabulary.compare_goal_domains,
        vocabulary.compare_goal_domains_to_questions,
        vocabulary.compare_vocabularies,
        coverage.goal_key_conflicts,
        coverage.goal_coverage_gaps,
        coverage.goal_match_normalized,
        coverage.goal_change_impact,
    ),
    "Trends and benchmarks": (
        attainment.goal_attainment_year_to_date,
        attainment.below_goal_streaks,
        planning.department_percentile_ranks,
        scores.rolling_top_box_trend,
        scores.year_over_year_scores,
        scores.reporting_window_backfill,
        explanations.score_change_breakdown,
        explanations.scores_by_stay_length,
        returns.daily_dual_calendar_volume,
        returns.response_rate,
        returns.return_lag_triangle,
        returns.approx_return_lag_quantiles,
        patients.repeat_patient_change,
        visits.survey_visit_history,
        comments.comment_rating_drivers,
    ),
    "Data quality": (
        integrity.orphan_key_audit,
        integrity.conflicting_answers,
        integrity.lookup_fanout_audit,
        integrity.duplicate_survey_groups,
        reconciliation.survey_count_reconciliation,
        reconciliation.feed_summary_reconciliation,
        reconciliation.score_restatement,
        reconciliation.age_segment_check,
        reconciliation.service_match_normalized,
        spelling.label_dictionary,
        feed_parity.compare_feeds,
        completeness.question_skip_rates,
        completeness.straight_lining_rates,
        completeness.load_latency,
        sampling.audit_sample,
    ),
    "Streams": (
        answers.stream_scored_answers,
        scoreboards.stream_daily_top_box,
        scoreboards.stream_goal_tracking,
        progress.stream_survey_assembly,
        progress.stream_low_score_alerts,
    ),
    "Statistics and models": (
        questions.question_correlations,
        questions.improvement_priorities,
        questions.domain_reliability,
        uncertainty.top_box_control_chart,
        uncertainty.bootstrap_score_intervals,
        regression.key_driver_regression,
        regression.case_mix_adjusted_scores,
        effects.adjusted_physician_effects,
        weighting.raked_survey_weights,
        clustering.respondent_segments,
        imputation.missing_rating_imputation,
        classification.recommend_top_box_model,
        classification.response_propensity,
        forecast.score_forecast,
    ),
}

COMMANDS: dict[str, Command] = {
    command.__name__: command
    for commands in COMMAND_GROUPS.values()
    for command in commands
}
