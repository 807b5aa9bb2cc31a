"""Every job and report as a function of (spark, base_dir).

``base_dir`` holds the input tables as ``{base_dir}/{name}.parquet`` (pings,
main_summary, search_log, cipher_key, ping_lines). Each function declares its plan
over the whole tables and returns a DataFrame; jobs that must write (sinks,
backfills, streams, models) write under a fresh folder of the shared work root
named by ``spark.checkpoint.dir`` and return what they stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pingsmith.operators import addon_sets as AS
from pingsmith.operators import approx as A
from pingsmith.operators import effects as E
from pingsmith.operators import extracts as X
from pingsmith.operators import graph as G
from pingsmith.operators import history as H
from pingsmith.operators import metrics as M
from pingsmith.operators import ml as ML
from pingsmith.operators import partner_state as PS
from pingsmith.operators import rollup as R
from pingsmith.operators.sampling import sample_clients
from pingsmith.plans import backfill as BF
from pingsmith.plans import daily as D
from pingsmith.plans import ingest as I
from pingsmith.plans import profile_merge as PM
from pingsmith.plans import state_tables as ST
from pingsmith.plans.nightly import NightlyRun, current_profile
from pingsmith.session import fresh_dir
from pingsmith.sources import json_paths as JP
from pingsmith.sources.pings import PARTITION_COLUMNS, PING_SCHEMA, flatten_pings
from pingsmith.sources.sinks import by_partition, table_path, write_days
from pingsmith.sources.study import StoredStudyData, StudyData
from pingsmith.sources.tables import key_check


def _data(spark: SparkSession, base_dir: str) -> StudyData:
    return StudyData(spark, base_dir)


# ------------------------------------------------------------------ extracts


def enrolments_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """The enrolment table's rows for every submission day in the store."""
    d = _data(spark, base_dir)
    return X.enrolments(d.pings(X.ENROLMENT_DOC_TYPE, None, d.application), d.addon_id)


def experiment_events_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """The experiment-event table's rows (partner IDs decrypted) for every submission day."""
    d = _data(spark, base_dir)
    key = d.key  # checked before the pings are touched
    return X.experiment_events(d.pings(X.EVENT_DOC_TYPE, None, d.application), key, d.addon_id)


def container_events_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """The container table's rows for every submission day."""
    d = _data(spark, base_dir)
    return X.container_events(d.pings(X.EVENT_DOC_TYPE, None, d.application))


def _stored_days(spark: SparkSession, base_dir: str, table: str) -> DataFrame:
    """Write the daily table ``table`` for every submission day into a fresh folder and return what it stored."""
    d = _data(spark, base_dir)
    key, files, build = next(t[1:] for t in BF.daily_tables(d) if t[0] == table)
    rows = build(None)
    path = write_days(rows, table_path(fresh_dir(spark, table), table), key, files)
    return spark.read.schema(rows.schema).parquet(path).drop(key)


def stored_enrolments(spark: SparkSession, base_dir: str) -> DataFrame:
    """The enrolment job with its writes: one file for each submission day."""
    return _stored_days(spark, base_dir, D.ENROLMENT_TABLE)


def stored_experiment_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """The experiment-event job with its writes: 80 files for each submission day with enough events."""
    return _stored_days(spark, base_dir, D.EVENT_TABLE)


def stored_container_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """The container job with its writes: 80 files for each submission day with enough events."""
    return _stored_days(spark, base_dir, D.CONTAINER_TABLE)


def search_log_typed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Replace the typed search table (one file) in a fresh folder and return what it stored."""
    d = _data(spark, base_dir)
    root = fresh_dir(spark, "search")
    D.run_search_log(d, root)
    return spark.read.parquet(table_path(root, D.SEARCH_TABLE))


def search_log_strict_bools(spark: SparkSession, base_dir: str) -> DataFrame:
    return X.search_log_strict(_data(spark, base_dir).search_log)


def daily_extract(spark: SparkSession, base_dir: str) -> DataFrame:
    """The daily run for the latest submission day in the store, written to a fresh folder."""
    d = _data(spark, base_dir)
    day = D.latest_submission_day(d)
    return D.daily_report(d, fresh_dir(spark, "daily"), day, save=True)


def extract_backfill_resume(spark: SparkSession, base_dir: str) -> DataFrame:
    """Backfill the three daily tables over the store's whole submission-day range."""
    d = _data(spark, base_dir)
    bounds = d.pings().agg(F.min("submissionDate").alias("lo"), F.max("submissionDate").alias("hi")).first()
    return BF.backfill(d, fresh_dir(spark, "backfill"), bounds["lo"], bounds["hi"])


# ------------------------------------------------------------------ rollup


def enrolled_first_seen(spark: SparkSession, base_dir: str) -> DataFrame:
    return _data(spark, base_dir).cohort


def cohort_usage_window(spark: SparkSession, base_dir: str) -> DataFrame:
    return _data(spark, base_dir).cohort_window


def usage_client_day(spark: SparkSession, base_dir: str) -> DataFrame:
    return _data(spark, base_dir).usage_side


def experiment_client_day(spark: SparkSession, base_dir: str) -> DataFrame:
    return _data(spark, base_dir).event_side()


def profile_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Replace the profile table (declared schema, one file) in a fresh folder and return what it stored."""
    path = ST.write_profile(_data(spark, base_dir), f"{fresh_dir(spark, 'profile')}/profile_daily")
    return spark.read.parquet(path)


def profile_from_stored_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Replace the profile table from the stored daily tables, without going back to the pings; return what it stored."""
    path = ST.write_profile(StoredStudyData(spark, base_dir), f"{fresh_dir(spark, 'profile')}/profile_daily")
    return spark.read.parquet(path)


def profile_daily_compat(spark: SparkSession, base_dir: str) -> DataFrame:
    return _data(spark, base_dir).profile(compat=True)


def profile_daily_dedup_enrolments(spark: SparkSession, base_dir: str) -> DataFrame:
    return _data(spark, base_dir).profile(dedupe_enrolments=True)


def profile_reconcile_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.reconcile(*_data(spark, base_dir).sides())


def profile_daily_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge the latest submission day into a profile built from all earlier days."""
    d = _data(spark, base_dir)
    day = D.latest_submission_day(d)
    return PM.upsert_day_from_scratch(d, fresh_dir(spark, "profile"), day)


def nightly_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build the profile of the ping store, take in the landed lines, and return the profile after the run."""
    root = fresh_dir(spark, "nightly")
    NightlyRun(_data(spark, base_dir), root).run()
    return current_profile(spark, root)


# ------------------------------------------------------------------ reports


def enrolled_daily_active(spark: SparkSession, base_dir: str) -> DataFrame:
    d = _data(spark, base_dir)
    return M.enrolled_daily_active(d.usage, d.cohort)


def experiment_event_counts_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.event_counts_daily(_data(spark, base_dir).experiment_rows(decrypt=False))


def addon_version_share(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.addon_version_share(_data(spark, base_dir).enrolment_rows())


def enrolment_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    d = _data(spark, base_dir)
    return M.enrolment_retention(d.cohort, d.usage)


def uninstall_rate_by_version(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.uninstall_rate_by_version(_data(spark, base_dir).experiment_rows(decrypt=False))


def search_entry_point_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.search_entry_point_metrics(_data(spark, base_dir).search_typed)


def search_log_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.search_log_daily(_data(spark, base_dir).search_typed)


def session_hours_by_channel_os(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.session_hours_by_channel_os(_data(spark, base_dir).usage)


def default_browser_share(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.default_browser_share(_data(spark, base_dir).usage)


def engine_search_totals_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.engine_search_totals_daily(_data(spark, base_dir).usage)


def top_engines_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.top_engines_daily(M.engine_search_totals_daily(_data(spark, base_dir).usage))


def container_usage_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.container_usage_daily(_data(spark, base_dir).container_rows())


def container_event_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.container_event_sources(_data(spark, base_dir).container_rows())


def profile_weekly(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.profile_weekly(_data(spark, base_dir).profile())


def client_lifetime(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.client_lifetime(_data(spark, base_dir).profile())


def partner_id_map(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.partner_id_map(_data(spark, base_dir).experiment_rows())


def partner_search_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    d = _data(spark, base_dir)
    return M.partner_search_activity(d.search_typed, M.partner_id_map(d.experiment_rows()))


def partner_vs_telemetry_searches(spark: SparkSession, base_dir: str) -> DataFrame:
    d = _data(spark, base_dir)
    activity = M.partner_search_activity(d.search_typed, M.partner_id_map(d.experiment_rows()))
    return M.partner_vs_telemetry_searches(activity, M.search_counts_flat(d.usage))


def search_counts_flat(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.search_counts_flat(_data(spark, base_dir).usage)


def enrolled_vs_other_usage(spark: SparkSession, base_dir: str) -> DataFrame:
    d = _data(spark, base_dir)
    return M.enrolled_vs_other_usage(d.usage, d.cohort)


def enrolment_geo(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.enrolment_geo(_data(spark, base_dir).enrolment_rows())


def enrolment_cube(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.enrolment_cube(_data(spark, base_dir).enrolment_rows())


def addon_funnel(spark: SparkSession, base_dir: str) -> DataFrame:
    d = _data(spark, base_dir)
    return M.addon_funnel(d.enrolment_rows(), d.experiment_rows(decrypt=False))


def time_to_uninstall(spark: SparkSession, base_dir: str) -> DataFrame:
    d = _data(spark, base_dir)
    return M.time_to_uninstall(d.cohort, d.experiment_rows(decrypt=False))


def lapsed_clients(spark: SparkSession, base_dir: str) -> DataFrame:
    d = _data(spark, base_dir)
    return M.lapsed_clients(d.cohort, d.usage)


def session_counts_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.session_counts_daily(_data(spark, base_dir).experiment_rows(decrypt=False))


def new_enrolments_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.new_enrolments_daily(_data(spark, base_dir).cohort)


def rolling_active_7d(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.rolling_active_7d(_data(spark, base_dir).usage)


def noisy_clients(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.noisy_clients(_data(spark, base_dir).pings())


def addon_penetration_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    d = _data(spark, base_dir)
    return M.addon_penetration_daily(d.pings(app=d.application), d.addon_id)


def event_timing_client_day(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.event_timing_client_day(_data(spark, base_dir).experiment_rows(decrypt=False))


# ------------------------------------------------------------------ history


def client_attributes_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store the history, extend it by the latest profile day, and return the stored table."""
    return ST.history_with_last_day(_data(spark, base_dir).profile(), fresh_dir(spark, "history"))


def client_latest_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge the latest submission day into the stored state of all earlier days."""
    d = _data(spark, base_dir)
    return ST.latest_with_last_day(d, fresh_dir(spark, "latest"), D.latest_submission_day(d))


def version_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    return H.version_changes(_data(spark, base_dir).enrolment_rows())


def sampled_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return sample_clients(_data(spark, base_dir).profile(), fraction=0.1, seed=42)


# ------------------------------------------------------------------ approximate


def approx_distinct_clients_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.approx_distinct_clients_daily(_data(spark, base_dir).pings())


def approx_session_hours_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.approx_session_hours_quantiles(_data(spark, base_dir).usage)


def approx_top_engines(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.approx_top_engines(_data(spark, base_dir).usage)


def approx_distinct_partner_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.approx_distinct_partner_ids(_data(spark, base_dir).experiment_rows())


# ------------------------------------------------------------------ graph and models


def partner_identity_components(spark: SparkSession, base_dir: str) -> DataFrame:
    return G.partner_identity_components(M.partner_id_map(_data(spark, base_dir).experiment_rows()))


def client_usage_segments(spark: SparkSession, base_dir: str) -> DataFrame:
    return ML.client_usage_segments(_data(spark, base_dir).profile())


def uninstall_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Train on the first-week features, store the model, and return every client's score."""
    d = _data(spark, base_dir)
    feats = ML.uninstall_features(d.cohort, d.usage, d.enrolment_rows(), d.experiment_rows(decrypt=False))
    model, scored = ML.train_uninstall_model(feats)
    ML.save_model(model, fresh_dir(spark, "uninstall-model"), scored)
    return scored


# ------------------------------------------------------------------ quality


def ping_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store every day's clean and rejected study pings; return the rejected ones, each with its first failing check."""
    return ST.quarantine_all_days(_data(spark, base_dir), fresh_dir(spark, "quarantine"))


def cipher_key_check(spark: SparkSession, base_dir: str) -> DataFrame:
    return key_check(_data(spark, base_dir).key_lines)


# ------------------------------------------------------------------ ingestion


def pings_json_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ingest the landed JSON lines into a fresh store and return the stored pings flattened."""
    d = _data(spark, base_dir)
    root = fresh_dir(spark, "json-ingest")
    I.ingest_ping_lines(spark, I.landed_lines(spark, d.path("ping_lines")), f"{root}/pings", f"{root}/quarantine")
    return I.flat_store(spark, f"{root}/pings")


# ------------------------------------------------------------------ linkage and timing


def partner_link_coverage_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    d = _data(spark, base_dir)
    return M.partner_link_coverage_daily(d.experiment_rows(), d.search_typed)


def enrolment_to_event_lag(spark: SparkSession, base_dir: str) -> DataFrame:
    d = _data(spark, base_dir)
    return M.enrolment_to_event_lag(d.enrolment_rows(), d.cohort)


def engine_share_cohort_vs_other(spark: SparkSession, base_dir: str) -> DataFrame:
    d = _data(spark, base_dir)
    return M.engine_share_cohort_vs_other(d.usage, d.cohort)


def usage_before_after_first_day(spark: SparkSession, base_dir: str) -> DataFrame:
    d = _data(spark, base_dir)
    return M.usage_before_after_first_day(d.cohort, d.usage)


def partner_search_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Search sessions of every partner client in the search log."""
    return M.partner_search_sessions(_data(spark, base_dir).search_typed)


# ------------------------------------------------------------------ effects of the add-on


def addon_effect_by_cohort(spark: SparkSession, base_dir: str) -> DataFrame:
    d = _data(spark, base_dir)
    return E.addon_effect_by_cohort(d.cohort, d.usage)


def version_change_usage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Usage around the version changes in the stored enrolment table."""
    d = StoredStudyData(spark, base_dir)
    return E.version_change_usage(d.enrolment_rows(), d.usage)


def addon_survival_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    d = _data(spark, base_dir)
    return E.addon_survival_curve(d.enrolment_rows(), d.experiment_rows(decrypt=False), d.usage)


def matched_controls(spark: SparkSession, base_dir: str) -> DataFrame:
    d = _data(spark, base_dir)
    return E.matched_controls(d.cohort, d.usage)


def addon_combinations(spark: SparkSession, base_dir: str) -> DataFrame:
    d = _data(spark, base_dir)
    return AS.addon_combinations(d.pings(app=d.application), d.experiment_rows(decrypt=False))


def searches_by_last_event(spark: SparkSession, base_dir: str) -> DataFrame:
    d = _data(spark, base_dir)
    return PS.searches_by_last_event(d.search_typed, d.experiment_rows())


def ping_schema_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    return JP.ping_schema_drift(_data(spark, base_dir).ping_lines)
