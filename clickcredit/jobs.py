"""Runnable jobs: each takes a Spark session and the folder holding the input
tables (``<tables_dir>/<name>.parquet``) and returns a lazy ``DataFrame``.

These are the entry points a scheduler or a notebook calls; the logic lives in
``operators`` and ``plans``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickcredit import operators as ops
from clickcredit.functions.calendar import (
    calendar_day,
    day_label,
    month_label,
    week_label,
    year_label,
)
from clickcredit.functions.predicates import is_purchase
from clickcredit.operators.sequences import sessionize
from clickcredit.plans import attribution_analysis as analysis
from clickcredit.plans import diagnostics, landing_pages, maintenance, modeling, nightly, reports, spend_audit, storage
from clickcredit.plans import campaign_watch, cohort_value, lead_days, restatement, touch_paths, value_intervals
from clickcredit.schemas import AD_FEED, ATTRIBUTED_REPORT, LEADS, SESSIONS
from clickcredit.sources.csv_reports import read_report_csv, write_report_csv
from clickcredit.sources.tables import (
    load_tables,
    read_ad_feeds,
    read_lead_forms,
    read_lead_updates,
    read_leads,
    read_sessions,
)
from clickcredit.streaming.store import StateStore


# --- scans -------------------------------------------------------------------


def scan_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Site visits with their declared types, every row as delivered."""
    return read_sessions(spark, tables_dir).select(*SESSIONS.fieldNames())


def scan_leads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales leads with their declared types, every row as delivered."""
    return read_leads(spark, tables_dir).select(*LEADS.fieldNames())


def scan_ad_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both spend exports in one relation tagged by ``feed``."""
    return read_ad_feeds(spark, tables_dir).select("feed", *AD_FEED.fieldNames())


# --- clicks and leads --------------------------------------------------------


def paid_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits from paid media with utm tag names."""
    return ops.paid_sessions(read_sessions(spark, tables_dir))


def purchase_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every lead with its purchase flag."""
    return read_leads(spark, tables_dir).select(
        "lead_id", "status_id", "closing_reason", is_purchase().alias("is_purchase")
    )


def recency_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each visitor's paid clicks numbered from the most recent."""
    return ops.recency_rank(ops.paid_sessions(read_sessions(spark, tables_dir)))


def latest_paid_session(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each visitor's most recent paid click."""
    return ops.latest_paid_session(ops.paid_sessions(read_sessions(spark, tables_dir)))


def click_lead_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every paid click paired with every later lead of its visitor."""
    t = load_tables(spark, tables_dir)
    return ops.click_lead_pairs(ops.paid_sessions(t.sessions), t.leads)


def click_lead_left_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Paid clicks with their later leads, clicks without one kept once."""
    t = load_tables(spark, tables_dir)
    return ops.click_lead_left_join(ops.paid_sessions(t.sessions), t.leads)


def attribute_visitors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visitor attribution: last paid click and one lead at or after it."""
    t = load_tables(spark, tables_dir)
    return ops.attribute_visitors(ops.paid_sessions(t.sessions), t.leads)


def attribute_leads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lead attribution: last paid click that precedes a lead, with that lead."""
    t = load_tables(spark, tables_dir)
    return ops.attribute_leads(ops.paid_sessions(t.sessions), t.leads)


def first_paid_click_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First paid click per visitor with the first lead at or after it."""
    t = load_tables(spark, tables_dir)
    return ops.first_click_attribution(ops.paid_sessions(t.sessions), t.leads)


# --- funnel and spend --------------------------------------------------------


def campaign_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visitors, leads, purchases and revenue per campaign-day."""
    t = load_tables(spark, tables_dir)
    return ops.campaign_funnel(ops.attribute_visitors(ops.paid_sessions(t.sessions), t.leads))


def daily_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spend per feed and campaign-day."""
    return ops.daily_spend_by_feed(load_tables(spark, tables_dir).feeds())


def combined_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both feeds' daily spend stacked without merging shared keys."""
    return ops.combined_spend(load_tables(spark, tables_dir).feeds())


def calendar_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Year, month, week and day labels of every distinct visit date."""
    days = read_sessions(spark, tables_dir).select(calendar_day("visit_date").alias("visit_date")).distinct()
    return days.select(
        "visit_date",
        year_label("visit_date").alias("years"),
        month_label("visit_date").alias("months"),
        week_label("visit_date").alias("weeks"),
        day_label("visit_date").alias("by_days"),
    )


def _daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = load_tables(spark, tables_dir)
    return reports.campaign_daily(t.sessions, t.leads, t.feeds())


def campaign_daily(spark: SparkSession, tables_dir: str, output_base: str | None = None) -> DataFrame:
    """Every campaign-day's funnel, revenue and ad cost, stored as a table for the reports."""
    root = storage.job_root(spark, "campaign_daily", output_base)
    return storage.save_table(spark, _daily(spark, tables_dir), "campaign_daily", root)


def _as_csv(spark: SparkSession, report: DataFrame, name: str, output_base: str | None) -> DataFrame:
    """Writes a short, ordered report as one CSV file with a header and returns it as read back."""
    path = storage.new_version(storage.job_root(spark, name, output_base))
    write_report_csv(report, path)
    return read_report_csv(spark, path, report.schema)


def conversion_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Conversion percentages of every campaign-day."""
    return reports.conversion_rates(campaign_funnel(spark, tables_dir))


def unit_costs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cost per visitor, lead and purchase of every campaign-day."""
    return reports.unit_costs(_daily(spark, tables_dir))


def campaign_roi(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return on spend of every campaign-day."""
    return reports.campaign_roi(_daily(spark, tables_dir))


def campaign_payback_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days from each campaign's first spend until its attributed revenue to
    date covers its spend to date."""
    t = load_tables(spark, tables_dir)
    funnel = ops.campaign_funnel(ops.attribute_visitors(ops.paid_sessions(t.sessions), t.leads))
    return reports.campaign_payback(funnel, ops.combined_spend(t.feeds()))


# --- reports -----------------------------------------------------------------


def top_attributed_leads(spark: SparkSession, tables_dir: str, output_base: str | None = None) -> DataFrame:
    """The ten largest attributed leads, written as a CSV report."""
    t = load_tables(spark, tables_dir)
    return _as_csv(spark, reports.top_attributed_leads(t.sessions, t.leads), "top_attributed_leads", output_base)


def top_campaign_days(spark: SparkSession, tables_dir: str, output_base: str | None = None) -> DataFrame:
    """The fifteen campaign-days with the most revenue, written as a CSV report."""
    return _as_csv(spark, reports.top_campaign_days(_daily(spark, tables_dir)), "top_campaign_days", output_base)


def weekly_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Funnel and conversion per week label and source."""
    return reports.weekly_funnel(_daily(spark, tables_dir))


def day_of_month_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Funnel and conversion per day-of-month label and source."""
    return reports.day_of_month_funnel(_daily(spark, tables_dir))


def monthly_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Funnel and conversion per calendar month and source."""
    return reports.monthly_funnel(_daily(spark, tables_dir))


def unit_economics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Campaign-days with labels, unit costs and return on spend."""
    return reports.unit_economics(_daily(spark, tables_dir))


def unit_economics_integer_division(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unit economics with whole-number unit costs."""
    return reports.unit_economics(_daily(spark, tables_dir), integer_division=True)


def source_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole-period economics per source."""
    return reports.source_summary(_daily(spark, tables_dir))


def campaign_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole-period economics per tag triple."""
    return reports.campaign_summary(_daily(spark, tables_dir))


# --- analyses of the attribution --------------------------------------------


def _attributed_leads(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = load_tables(spark, tables_dir)
    return ops.attribute_leads(ops.paid_sessions(t.sessions), t.leads)


def conversion_lag_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact median and 90th-percentile click-to-lead lag per source."""
    return analysis.conversion_lag_by_source(_attributed_leads(spark, tables_dir))


def approx_conversion_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch-based click-to-lead lag percentiles per source."""
    return analysis.approx_conversion_lag(_attributed_leads(spark, tables_dir))


def approx_amount_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch-based quartiles of purchase amounts per source."""
    return analysis.approx_amount_quantiles(_attributed_leads(spark, tables_dir))


def approx_distinct_visitors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clicks and estimated distinct paid visitors per campaign-day."""
    return analysis.approx_distinct_visitors(ops.paid_sessions(read_sessions(spark, tables_dir)))


def cumulative_revenue_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily attributed revenue per source with its running total."""
    return analysis.cumulative_revenue_by_source(campaign_funnel(spark, tables_dir))


def week_over_week_visitors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attributed visitors per source and week with the weekly change."""
    return analysis.week_over_week_visitors(campaign_funnel(spark, tables_dir))


def weekly_roi_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three campaigns with the best return on spend per week."""
    return analysis.weekly_roi_rank(_daily(spark, tables_dir))


def lost_leads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leads that lead attribution credits and visitor attribution loses."""
    t = load_tables(spark, tables_dir)
    paid = ops.paid_sessions(t.sessions)
    return analysis.lost_leads(ops.attribute_leads(paid, t.leads), ops.attribute_visitors(paid, t.leads))


def attribution_rule_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leads and revenue per campaign under both attribution rules."""
    t = load_tables(spark, tables_dir)
    paid = ops.paid_sessions(t.sessions)
    return analysis.attribution_rule_diff(
        ops.attribute_leads(paid, t.leads), ops.attribute_visitors(paid, t.leads)
    )


def unattributed_leads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leads without a paid click at or before them, with the reason."""
    t = load_tables(spark, tables_dir)
    return analysis.unattributed_leads(t.sessions, ops.paid_sessions(t.sessions), t.leads)


def linear_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leads and revenue split equally over all preceding paid clicks."""
    t = load_tables(spark, tables_dir)
    return analysis.linear_attribution(ops.paid_sessions(t.sessions), t.leads)


def time_decay_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leads and revenue spread over all preceding paid clicks, weighted
    towards the clicks nearest the lead (weights halve every seven days)."""
    t = load_tables(spark, tables_dir)
    return analysis.time_decay_attribution(ops.paid_sessions(t.sessions), t.leads)


def position_based_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leads and revenue credited 40% to the first preceding paid click, 40%
    to the last and 20% to the clicks between."""
    t = load_tables(spark, tables_dir)
    return analysis.position_based_attribution(ops.paid_sessions(t.sessions), t.leads)


def shapley_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Conversions credited to sources by Shapley values."""
    t = load_tables(spark, tables_dir)
    return analysis.shapley_attribution(ops.paid_sessions(t.sessions), t.leads)


def campaign_pair_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shared visitors of every pair of paid campaigns."""
    return analysis.campaign_pair_overlap(ops.paid_sessions(read_sessions(spark, tables_dir)))


def landing_page_conversion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits, visitors, leads, purchases and revenue per landing page."""
    t = load_tables(spark, tables_dir)
    return landing_pages.landing_page_conversion(t.sessions, t.leads)


def visitor_cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly first-paid-visit cohorts and their return in later weeks."""
    sessions = read_sessions(spark, tables_dir)
    return analysis.visitor_cohort_retention(sessions, ops.paid_sessions(sessions))


def markov_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Conversions credited to sources by Markov removal effects."""
    t = load_tables(spark, tables_dir)
    return analysis.markov_attribution(ops.paid_sessions(t.sessions), t.leads)


def sessionized_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits grouped into browsing sessions split by 30 idle minutes."""
    return sessionize(read_sessions(spark, tables_dir))


def sliding_week_visitors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct paid visitors per source over 7-day windows sliding by a day."""
    return analysis.sliding_week_visitors(ops.paid_sessions(read_sessions(spark, tables_dir)))


def touch_path_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visitors and conversions of each distinct path of paid sources, a row per step."""
    t = load_tables(spark, tables_dir)
    return touch_paths.touch_path_frequencies(ops.paid_sessions(t.sessions), t.leads)


def campaign_value_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per attributed visitor of each campaign with its 95% bootstrap interval."""
    return value_intervals.campaign_value_intervals(attribute_visitors(spark, tables_dir))


def campaign_day_restatement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visitors of each campaign-day as first reported and as known today."""
    return restatement.campaign_day_restatement(read_sessions(spark, tables_dir))


def acquisition_cohort_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue to date of the visitors won by each source in each month, against its cost."""
    t = load_tables(spark, tables_dir)
    return cohort_value.acquisition_cohort_value(ops.paid_sessions(t.sessions), t.leads, t.feeds())


# --- data quality --------------------------------------------------------------


def session_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct visit row once."""
    return diagnostics.session_dedup(read_sessions(spark, tables_dir))


def duplicate_sessions_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact repeats of visit rows per day."""
    return diagnostics.duplicate_sessions_report(read_sessions(spark, tables_dir))


def heavy_hitter_visitors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten visitors with the most visit rows."""
    return diagnostics.heavy_hitter_visitors(read_sessions(spark, tables_dir))


def late_session_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Late and early loaded visit rows per visit day."""
    return diagnostics.late_session_audit(read_sessions(spark, tables_dir))


def paid_share_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of paid visits per day."""
    return diagnostics.paid_share_by_day(read_sessions(spark, tables_dir))


def tag_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tag spellings that differ only in case or surrounding white space."""
    t = load_tables(spark, tables_dir)
    return diagnostics.tag_variants(t.sessions, t.feeds())


def lead_status_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count and value of distinct leads per status and closing reason."""
    leads = read_leads(spark, tables_dir).dropDuplicates(["lead_id"])
    return leads.groupBy("status_id", "closing_reason").agg(
        F.count(F.lit(1)).alias("leads"),
        F.sum("amount").alias("amount_total"),
    ).withColumn("is_purchase", is_purchase())


# --- spend audit -----------------------------------------------------------------


def spend_feed_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Campaign-days reported by both feeds."""
    t = load_tables(spark, tables_dir)
    return spend_audit.spend_feed_overlap(t.ya_ads, t.vk_ads)


def orphan_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spend on campaign-days without an attributed visitor."""
    t = load_tables(spark, tables_dir)
    funnel = ops.campaign_funnel(ops.attribute_visitors(ops.paid_sessions(t.sessions), t.leads))
    return spend_audit.orphan_spend(ops.daily_spend_by_feed(t.feeds()), funnel)


def spend_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily spend against attributed cost."""
    t = load_tables(spark, tables_dir)
    return spend_audit.spend_reconciliation(t.feeds(), reports.campaign_daily(t.sessions, t.leads, t.feeds()))


# --- loading and maintaining stored tables -------------------------------------
#
# These jobs write tables.  ``output_base`` defaults to the shared folder named
# by ``spark.checkpoint.dir``; each table gets a fresh version folder and the
# catalog table of the same name is switched to it (see plans.storage).


def csv_report_export(spark: SparkSession, tables_dir: str, output_base: str | None = None) -> DataFrame:
    """Writes the attributed-leads report as CSV to a fresh folder and reads
    it back with the declared types."""
    report = top_attributed_leads(spark, tables_dir, output_base)
    path = storage.new_version(storage.job_root(spark, "csv_report_export", output_base))
    write_report_csv(report, path)
    return read_report_csv(spark, path, ATTRIBUTED_REPORT)


def ingest_sessions(spark: SparkSession, tables_dir: str, output_base: str | None = None) -> DataFrame:
    """Cleans raw visits: exact repeats dropped, rows without a usable visitor
    or time quarantined with the reason."""
    root = storage.job_root(spark, "ingest_sessions", output_base)
    good, bad = maintenance.split_sessions(read_sessions(spark, tables_dir))
    storage.save_table(spark, bad, "sessions_quarantine", f"{root}/quarantine")
    return storage.save_table(spark, good, "sessions_clean", f"{root}/clean")


def ingest_leads(spark: SparkSession, tables_dir: str, output_base: str | None = None) -> DataFrame:
    """Cleans the CRM export: one row per well-formed lead id, malformed rows
    quarantined."""
    root = storage.job_root(spark, "ingest_leads", output_base)
    good, bad = maintenance.split_leads(read_leads(spark, tables_dir))
    storage.save_table(spark, bad, "leads_quarantine", f"{root}/quarantine")
    return storage.save_table(spark, good, "leads_clean", f"{root}/clean")


def ingest_ad_spend(spark: SparkSession, tables_dir: str, output_base: str | None = None) -> DataFrame:
    """Stacks both spend exports into one table tagged by feed; rows without a
    spend value are quarantined."""
    root = storage.job_root(spark, "ingest_ad_spend", output_base)
    good, bad = maintenance.split_ad_spend(load_tables(spark, tables_dir).feeds())
    storage.save_table(spark, bad, "ad_spend_quarantine", f"{root}/quarantine")
    return storage.save_table(spark, good, "ad_spend", f"{root}/clean")


def _stored(store: StateStore, name: str) -> tuple[int, dict[str, str]]:
    """The next run's number, and the buckets in which the last one left a table."""
    last = store.last_commit()
    return (0, {}) if last is None else (last[0] + 1, last[1][name])


def leads_upsert(spark: SparkSession, tables_dir: str, output_base: str | None = None) -> DataFrame:
    """Merges the CRM change feed into the stored lead table.

    The first run starts from the export.  Later ones start from the table as
    the last run left it, so changes of earlier feeds stay, and take leads
    that the export has gained since.  A deleted lead stays deleted.
    """
    store = StateStore(spark, storage.job_root(spark, "leads_upsert", output_base, tables_dir))
    batch, files = _stored(store, "leads")
    state = maintenance.lead_state(read_leads(spark, tables_dir).dropDuplicates(["lead_id"]))
    if files:
        known = store.read_buckets(files, maintenance.LEAD_STATE)
        state = known.unionByName(state.join(known.select("lead_id"), "lead_id", "left_anti"))
    state = maintenance.fold_lead_changes(state, read_lead_updates(spark, tables_dir))
    files = store.update_buckets(batch, "leads", state, "lead_id", files)
    store.commit(batch, {"leads": files})
    if files:
        storage.publish_view(spark, "leads_current", store.root, list(files.values()), LEADS.fieldNames(), "NOT _deleted")
    return maintenance.live_leads(store.read_buckets(files, maintenance.LEAD_STATE))


def lead_history(spark: SparkSession, tables_dir: str, output_base: str | None = None) -> DataFrame:
    """Stores every version of every lead with its validity interval.

    The first run starts from the export; later ones add the leads and changes
    that the stored history lacks, which close the versions before them.
    """
    store = StateStore(spark, storage.job_root(spark, "lead_history", output_base, tables_dir))
    batch, files = _stored(store, "history")
    versions, changes = maintenance.lead_versions(read_leads(spark, tables_dir)), read_lead_updates(spark, tables_dir)
    history = maintenance.lead_history(versions, changes)
    if files:
        known = maintenance.stored_versions(store.read_buckets(files, history.schema))
        versions = known.unionByName(maintenance.unknown_changes(versions, known))
        history = maintenance.lead_history(versions, maintenance.unknown_changes(changes, known))
    files = store.update_buckets(batch, "history", history, "lead_id", files)
    store.commit(batch, {"history": files})
    if files:
        storage.publish_view(spark, "lead_history", store.root, list(files.values()), history.columns)
    return store.read_buckets(files, history.schema)


def conversion_upload_feed(spark: SparkSession, tables_dir: str, output_base: str | None = None) -> DataFrame:
    """Sales to report to the ad platform whose click won them, with later corrections, kept as a table."""
    store = StateStore(spark, storage.job_root(spark, "conversion_upload_feed", output_base, tables_dir))
    t, changes = load_tables(spark, tables_dir), read_lead_updates(spark, tables_dir)
    origins = lead_days.lead_origins(t.leads, changes, ops.paid_sessions(t.sessions))
    return lead_days.report_conversions(store, _lead_versions(spark, tables_dir), origins)


def dashboard_refresh(spark: SparkSession, tables_dir: str, output_base: str | None = None) -> DataFrame:
    """Builds the campaign-day table once and writes the three dashboard
    reports as tables, returning each report's written row count.

    The shared campaign-day table is written to the shared folder and read
    back, so the three reports neither recompute attribution nor depend on
    its lineage.
    """
    root = storage.job_root(spark, "dashboard_refresh", output_base)
    daily = storage.cut_lineage(spark, _daily(spark, tables_dir), f"{root}/campaign_daily")
    builders = {
        "weekly_funnel": reports.weekly_funnel,
        "day_of_month_funnel": reports.day_of_month_funnel,
        "unit_economics": reports.unit_economics,
    }
    written = {
        name: storage.save_table(spark, build(daily), name, f"{root}/{name}") for name, build in builders.items()
    }
    return maintenance.rows_written(spark, written)


def nightly_campaign_refresh(spark: SparkSession, tables_dir: str, output_base: str | None = None) -> DataFrame:
    """Loads visits, leads with their changes and spend, and publishes the unit economics built on them."""
    store = StateStore(spark, storage.job_root(spark, "nightly_campaign_refresh", output_base, tables_dir))
    return nightly.refresh(store, load_tables(spark, tables_dir), read_lead_updates(spark, tables_dir))


# --- campaigns and leads day by day ------------------------------------------------


def _lead_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of every lead, from the export and the change feed."""
    return maintenance.lead_history(maintenance.lead_versions(read_leads(spark, tables_dir)), read_lead_updates(spark, tables_dir))


def lead_pipeline_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leads in each CRM status at the end of every day, their value, and how many came and went."""
    return lead_days.lead_pipeline_by_day(_lead_versions(spark, tables_dir))


def visitor_acquisition_cost(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the ad clicks of each visitor cost and what the visitor then bought."""
    t = load_tables(spark, tables_dir)
    return campaign_watch.visitor_acquisition_cost(t.sessions, t.leads, t.feeds())


def campaign_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days on which a campaign's clicks or spend break with the four weeks before."""
    t = load_tables(spark, tables_dir)
    return campaign_watch.campaign_alerts(t.sessions, t.feeds())


def time_to_lead_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each source's visitors that become leads within how many days of their first paid click."""
    return campaign_watch.time_to_lead_curve(first_paid_click_attribution(spark, tables_dir), read_sessions(spark, tables_dir))


# --- forecasts, flags and models ---------------------------------------------------


def spend_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily spend per running campaign for the next two weeks from a linear trend."""
    return modeling.spend_forecast(load_tables(spark, tables_dir).feeds())


def bot_visitor_detection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visit-pattern features per visitor with an automated-traffic flag."""
    return modeling.bot_visitor_detection(read_sessions(spark, tables_dir))


def purchase_propensity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchase probability of every open lead, with the model's held-out AUC."""
    t = load_tables(spark, tables_dir)
    scores, auc = modeling.purchase_propensity(t.sessions, t.leads, read_lead_forms(spark, tables_dir))
    return scores.withColumn("model_auc", F.lit(float(auc)))


def lead_amount_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted deal amount of every open lead, with held-out errors of the
    model and of the median baseline."""
    t = load_tables(spark, tables_dir)
    predicted, mae, baseline = modeling.lead_amount_regression(t.sessions, t.leads, read_lead_forms(spark, tables_dir))
    return predicted.withColumn("model_mae", F.lit(float(mae))).withColumn("baseline_mae", F.lit(float(baseline)))


def budget_reallocation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Proposed spend per campaign under the current total budget."""
    return modeling.budget_reallocation(campaign_funnel(spark, tables_dir), combined_spend(spark, tables_dir))
