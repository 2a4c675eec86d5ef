"""Runnable jobs: one function per query, each taking (spark, data_dir).

``data_dir`` is a folder holding the feeds as ``<feed>.parquet``. Each job
builds its plan from the typed feeds and returns the result DataFrame
without collecting it. Jobs that write keep their outputs under the shared
work folder (``spark.checkpoint.dir``), in a folder named for the job and
the input folder, so a rerun over the same input adds a new version beside
the previous one.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import logging
import secrets

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from hsaflow.functions import dates
from hsaflow.functions.dates import age_at
from hsaflow.functions.parsing import parse_timestamp
from hsaflow.operators import accounts, aggregates, approx, cadence, dedup, deidentify, episodes, joins, late_claims, ranking
from hsaflow.plans import deliveries, expenses, keyed, lines_load, reports, runs, segments
from hsaflow.session import job_dir
from hsaflow.sinks.snapshots import current_version
from hsaflow.sources import lines as raw_lines
from hsaflow.sources.feeds import TYPERS, Feeds
from hsaflow.sources.ledger import State, open_state
from hsaflow.sources.quality import feed_quality_summary as quality_summary

LOG = logging.getLogger("hsaflow")

AS_OF = dt.datetime(2015, 1, 1)
CADENCE_YEAR = 2013
INCREMENTAL_CUTOFF = dt.datetime(2014, 1, 1)


# Version of the stored layout of job outputs (keyed tables, change logs,
# streaming checkpoints). Raised whenever a stored format changes, so a job
# never resumes or merges into state written in an older layout.
OUTPUT_LAYOUT = 6


def output_dir(spark: SparkSession, job: str, data_dir: str) -> str:
    """Output folder of ``job`` for one input folder and one output layout."""
    return f"{job_dir(spark, job)}/{hashlib.sha1(data_dir.encode()).hexdigest()[:12]}-layout{OUTPUT_LAYOUT}"


def kept_state(spark: SparkSession, job: str, data_dir: str, feeds: list[str]) -> State:
    """State that ``job`` keeps between runs over the named feeds of an input folder.

    New feed files continue it; a replaced or deleted file starts it afresh.
    """
    where = Feeds(spark, data_dir)
    return open_state(spark, output_dir(spark, job, data_dir), {feed: where.path(feed) for feed in feeds})


# Typed reads ------------------------------------------------------------------------------------

def read_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed members, header rows dropped; rows and header rows are counted and logged.

    The counts come from the id column alone (a one-column Parquet scan);
    the returned plan also carries them as an observation for its own action.
    """
    feeds = Feeds(spark, data_dir)
    counts = feeds.raw("members").agg(F.count(F.lit(1)).alias("rows"),
                                     F.count(F.when(F.col("member_id").isNull(), 1)).alias("header_rows")).first()
    LOG.info("members: %d rows, %d header rows dropped", counts["rows"], counts["header_rows"])
    return feeds.typed("members", observation=Observation("members_read"))


def read_dependents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed dependents with integer person ids."""
    return Feeds(spark, data_dir).dependents()


def read_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed claims: person ids, dates and amounts parsed leniently."""
    return Feeds(spark, data_dir).claims()


def read_claim_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed procedure lines with trimmed codes."""
    return Feeds(spark, data_dir).claim_details()


def read_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed movements, bad amounts and dates made null."""
    return Feeds(spark, data_dir).transactions()


def feed_quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed: rows, header rows, repeated rows, unparseable dates and amounts."""
    feeds = Feeds(spark, data_dir)
    return quality_summary({f: feeds.raw(f) for f in
                            ["members", "dependents", "claims", "claim_details", "transactions"]})


def normalize_dependent_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw person-id spelling in claims and dependents with its integer id."""
    feeds = Feeds(spark, data_dir)
    return dedup.normalize_dependent_id(feeds.raw("claims"), feeds.raw("dependents"))


# Raw loader lines -------------------------------------------------------------------------------

def drop_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw loader lines without header lines, whatever their case."""
    return raw_lines.drop_headers(Feeds(spark, data_dir).feed_lines())


def route_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw loader lines routed by field count into household, claim and movement records."""
    return raw_lines.route_records(Feeds(spark, data_dir).feed_lines())


def rejected_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loader lines that cannot be loaded, written beside the tables loaded from the others and returned as written."""
    load = output_dir(spark, "load_warehouse_from_lines", data_dir)
    return spark.read.parquet(lines_load.keep_rejected_lines(Feeds(spark, data_dir).feed_lines(), load))


# Column derivations -----------------------------------------------------------------------------

def month_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month of service ('yyyy-MM') of each claim row, beside the raw text."""
    raw = Feeds(spark, data_dir).raw("claims").where(F.col("claim_id").isNotNull())
    return raw.select("claim_id", F.col("service_start").alias("raw"),
                      dates.month_key(parse_timestamp("service_start")).alias("month"))


def date_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Integer year, month and day of each movement's payment date, beside the raw text."""
    raw = Feeds(spark, data_dir).raw("transactions").where(F.col("member_id").isNotNull())
    ts = parse_timestamp("payment_date")
    return raw.select("member_id", F.col("payment_date").alias("raw"), F.year(ts).alias("year"),
                      F.month(ts).alias("month"), F.dayofmonth(ts).alias("day"))


def ages(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Age at 2015-01-01 of every covered person and every member holder (person id null)."""
    feeds = Feeds(spark, data_dir)
    persons = feeds.dependents().select("member_id", "dependent_id", "birth_year").distinct()
    holders = (feeds.members().select("member_id", F.lit(None).cast("int").alias("dependent_id"), "birth_year")
               .distinct())
    return (persons.unionByName(holders).distinct()
            .select("member_id", "dependent_id", "birth_year", age_at("birth_year", as_of).alias("age")))


def tenure_months(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Whole months each account has been open at 2015-01-01."""
    members = Feeds(spark, data_dir).members().select("member_id", "effective_date").distinct()
    return members.select("member_id", "effective_date",
                          dates.tenure_months("effective_date", as_of).alias("tenure_months"))


def year_third(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each movement labelled with its four-month third of the year."""
    tx = Feeds(spark, data_dir).transactions()
    return tx.select("member_id", "amount", "category", "payment_date", dates.year_third("payment_date").alias("third"))


def claim_processing_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days from service end to receipt and from receipt to processing, per claim row."""
    return aggregates.claim_processing_days(Feeds(spark, data_dir).claims())


# Joins ------------------------------------------------------------------------------------------

def households(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every member row paired with each of its covered persons."""
    feeds = Feeds(spark, data_dir)
    return joins.households(feeds.members(), feeds.dependents())


def claim_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claims repeated once per procedure line; claims without lines vanish."""
    feeds = Feeds(spark, data_dir)
    return joins.claim_lines(feeds.claims(), feeds.claim_details())


def patient_claims(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Claims joined to the treated person, with relationship and patient age."""
    feeds = Feeds(spark, data_dir)
    return joins.patient_claims(feeds.claims(), feeds.members(), feeds.dependents(), as_of)


def member_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movements of members known to the members feed, each movement once."""
    feeds = Feeds(spark, data_dir)
    return joins.member_transactions(feeds.transactions(), feeds.members())


def orphan_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claims whose treated person cannot be resolved, with the reason."""
    feeds = Feeds(spark, data_dir)
    return joins.orphan_claims(feeds.claims(), feeds.members(), feeds.dependents())


def members_without_dependents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members with no dependents rows, and whether they ever contributed."""
    feeds = Feeds(spark, data_dir)
    return joins.members_without_dependents(feeds.members(), feeds.dependents(), feeds.transactions())


# Versions and copies ----------------------------------------------------------------------------

def latest_claim_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest processed version of every claim and its number of distinct versions."""
    return dedup.latest_claim_versions(Feeds(spark, data_dir).claims())


def distinct_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per distinct movement with its earliest arrival and its number of copies."""
    return dedup.distinct_transactions(Feeds(spark, data_dir).transactions())


def member_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each member's movements numbered in time order, with the member's first payment date."""
    return ranking.member_timeline(Feeds(spark, data_dir).transactions())


# File-path reports ------------------------------------------------------------------------------

def monthly_member_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits per person and month, written as header-less text and returned as written."""
    report = aggregates.monthly_member_visits(Feeds(spark, data_dir).claims())
    return runs.write_report_csv(report, f"{output_dir(spark, 'monthly_member_visits', data_dir)}/report")


def monthly_net_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net signed flow and number of movements per member and month."""
    return aggregates.monthly_net_flow(Feeds(spark, data_dir).transactions())


def monthly_patient_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patient share of claims and number of claims per household and month of service."""
    return aggregates.monthly_patient_spend(Feeds(spark, data_dir).claims())


def monthly_visits_by_age(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Procedure lines of matched claims per patient age and month, from the feeds."""
    feeds = Feeds(spark, data_dir)
    return aggregates.monthly_visits_by_age(feeds.claims(), feeds.claim_details(), feeds.members(),
                                            feeds.dependents(), as_of)


def monthly_balance_vs_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly net account flow beside patient spend in the same month, from the feeds."""
    feeds = Feeds(spark, data_dir)
    return aggregates.monthly_balance_vs_spend(feeds.transactions(), feeds.claims())


def member_monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits, net flow and spend per member and month, months present on either side."""
    feeds = Feeds(spark, data_dir)
    return aggregates.member_monthly_summary(feeds.claims(), feeds.transactions())


def count_age_procedure(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Claim lines matched to the treated person, counted per patient age and procedure code."""
    feeds = Feeds(spark, data_dir)
    return aggregates.count_age_procedure(feeds.claims(), feeds.claim_details(), feeds.members(),
                                          feeds.dependents(), as_of)


def yearly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net signed total per member and calendar year."""
    return aggregates.yearly_totals(Feeds(spark, data_dir).transactions())


def yearly_increase_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each member-year flagged T when its total rises over the previous recorded year."""
    return aggregates.yearly_increase_flag(aggregates.yearly_totals(Feeds(spark, data_dir).transactions()))


def contributions_in_year(spark: SparkSession, data_dir: str, year: int = CADENCE_YEAR) -> DataFrame:
    """Every 2013 employee or employer contribution (exact category match)."""
    return aggregates.contributions_in_year(Feeds(spark, data_dir).transactions(), year)


def contributions_by_year_third(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employee and employer contributions per member, year and four-month third."""
    return aggregates.contributions_by_year_third(Feeds(spark, data_dir).transactions())


def running_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-end balance per member: running sum of distinct movements up to each month."""
    return aggregates.running_balance(dedup.distinct_transactions(Feeds(spark, data_dir).transactions()))


def negative_balance_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members' months with a negative month-end balance, and the shortfall."""
    movements = dedup.distinct_transactions(Feeds(spark, data_dir).transactions())
    return aggregates.negative_balance_months(aggregates.running_balance(movements))


def claims_processed_within_30_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claim versions per type and month of receipt, and the share processed within 30 days."""
    return aggregates.processing_within(Feeds(spark, data_dir).claims(), 30)


def top_patient_spend_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten patients with the highest patient spend per year of service."""
    return reports.top_patient_spend_by_year(Feeds(spark, data_dir).claims())


def top_claim_types_by_age(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """The ten commonest claim types per patient age, each claim and person counted once."""
    feeds = Feeds(spark, data_dir)
    return reports.top_claim_types_by_age(feeds.claims(), feeds.members(), feeds.dependents(), as_of)


# Account follow-up and extracts -----------------------------------------------------------------

def contribution_limit_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly contributions per member against the limit for the year and coverage."""
    feeds = Feeds(spark, data_dir)
    return accounts.contribution_limit_check(dedup.distinct_transactions(feeds.transactions()), feeds.dependents(),
                                             spark.read.parquet(f"{data_dir}/contribution_limits.parquet"))


def uncovered_withdrawals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Withdrawals per member up to each year's end beyond the household's medical expenses so far."""
    feeds = Feeds(spark, data_dir)
    return accounts.uncovered_withdrawals(dedup.distinct_transactions(feeds.transactions()), dedup.latest_claim_versions(feeds.claims()))


def yearly_account_statement(spark: SparkSession, data_dir: str, last_year: int = 2014) -> DataFrame:
    """Opening balance, movements by kind, closing balance and medical expenses of every account and year."""
    feeds = Feeds(spark, data_dir)
    return accounts.yearly_account_statement(dedup.distinct_transactions(feeds.transactions()), dedup.latest_claim_versions(feeds.claims()), last_year)


def care_episodes(spark: SparkSession, data_dir: str, max_gap: int = 30) -> DataFrame:
    """Each person's claims joined into episodes of care, so that an illness with many claims counts once."""
    return episodes.care_episodes(Feeds(spark, data_dir).claims(), max_gap)


def report_corrections(spark: SparkSession, data_dir: str, last_published: dt.datetime = dt.datetime(2014, 7, 1), as_of: dt.datetime = AS_OF) -> DataFrame:
    """Rows of the monthly balance report that late or corrected records changed, written as text and returned as written."""
    feeds = Feeds(spark, data_dir)
    changed = aggregates.report_corrections(feeds.transactions(), feeds.claims(), last_published, as_of)
    return runs.write_report_csv(changed, f"{output_dir(spark, 'report_corrections', data_dir)}/report")


def saver_segments(spark: SparkSession, data_dir: str, year: int = CADENCE_YEAR, k: int = 5) -> DataFrame:
    """Members with 2013 deposits in five segments by how often, regularly and evenly they pay in."""
    return segments.saver_segments(Feeds(spark, data_dir).transactions(), year, k)


def next_year_expenses(spark: SparkSession, data_dir: str, year: int = CADENCE_YEAR) -> DataFrame:
    """Medical expenses of each household in 2014 beside those expected from what was known at the end of 2013."""
    feeds = Feeds(spark, data_dir)
    return expenses.next_year_expenses(feeds.claims(), feeds.members(), feeds.dependents(), year, output_dir(spark, f"next_year_expenses/{year}", data_dir))


def dormant_accounts(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Members, per state, without a movement in the twelve months before 2015-01-01."""
    feeds = Feeds(spark, data_dir)
    return accounts.dormant_accounts(feeds.transactions(), feeds.members(), as_of)


def late_claims_estimate(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Claims reported per service month by 2015-01-01 and the number expected once late ones arrive."""
    return late_claims.late_claims_estimate(Feeds(spark, data_dir).claims(), as_of)


def deidentified_claims(spark: SparkSession, data_dir: str, secret: bytes | None = None, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Claims without identifying facts; persons get pseudonyms made with ``secret``.

    Without a secret a new one is made up, so that the extract can't be linked to any other.
    """
    feeds = Feeds(spark, data_dir)
    return deidentify.deidentified_claims(dedup.latest_claim_versions(feeds.claims()), _member_table(feeds),
                                          secret or secrets.token_bytes(32), as_of)


# Keyed tables -----------------------------------------------------------------------------------

def _member_table(feeds: Feeds) -> DataFrame:
    return keyed.load_member_table(feeds.members(), feeds.dependents())


def _claims_table(feeds: Feeds) -> DataFrame:
    return keyed.load_claims_table(feeds.claims(), feeds.claim_details())


def _transactions_table(feeds: Feeds) -> DataFrame:
    return keyed.load_transactions_table(feeds.transactions())


def _loaded(spark: SparkSession, data_dir: str, job: str, table: str, load) -> DataFrame:
    """Write a keyed table and its rejects with ``load``, log its load summary, read the table back."""
    base = output_dir(spark, job, data_dir)
    summary = load(Feeds(spark, data_dir), base).first()
    LOG.info("%s table: %d rows read, %d rejected, %d written, %d collapsed", table, summary["rows_read"],
             summary["rows_rejected"], summary["rows_written"], summary["rows_collapsed"])
    return runs.read_keyed_table(spark, f"{base}/{table}", table)


def load_member_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The keyed member table, written with its row key and rejects, and read back."""
    return _loaded(spark, data_dir, "load_member_table", "member", runs.load_member)


def load_claims_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The keyed claims table, written with its row key and rejects, and read back."""
    return _loaded(spark, data_dir, "load_claims_table", "claims", runs.load_claims)


def load_transactions_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The keyed transactions table, written with its row key and rejects, and read back."""
    return _loaded(spark, data_dir, "load_transactions_table", "transactions", runs.load_transactions)


def scan_member_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored keyed member table read back, without its row key."""
    return _loaded(spark, data_dir, "scan_member_table", "member", runs.load_member)


def scan_claims_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored keyed claims table read back, without its row key."""
    return _loaded(spark, data_dir, "scan_claims_table", "claims", runs.load_claims)


def scan_transactions_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored keyed transactions table read back, without its row key."""
    table = _loaded(spark, data_dir, "scan_transactions_table", "transactions", runs.load_transactions)
    return table.select("member_id", "category", "payment_date", "amount")


def build_row_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct underscore-joined row keys of the three keyed tables, from the key text as it arrived."""
    feeds = Feeds(spark, data_dir)
    return keyed.build_row_keys(feeds.raw("members"), feeds.raw("dependents"), feeds.raw("claims"),
                                feeds.raw("transactions"))


def decode_row_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row keys split back into their named parts; malformed keys give null parts."""
    return keyed.decode_row_keys(build_row_keys(spark, data_dir))


def load_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the three keyed tables and their rejects from the feeds; one summary row per table."""
    return runs.load_warehouse(Feeds(spark, data_dir), output_dir(spark, "load_warehouse", data_dir))


def load_warehouse_from_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the keyed tables from the raw loader lines instead of the feed tables."""
    return lines_load.load_lines(spark, Feeds(spark, data_dir).feed_lines(),
                                 output_dir(spark, "load_warehouse_from_lines", data_dir))


def _received_before(cutoff: dt.datetime) -> F.Column:
    return F.col("received_at").isNull() | (F.col("received_at") < dates.ntz_literal(cutoff))


def _add_arrivals(spark: SparkSession, state: State, table: str, rows: DataFrame, load, cutoff: dt.datetime) -> DataFrame:
    """Add the rows of new feed files to the kept table: first those received before `cutoff`, then the later ones.

    Each step is a new version of the table, and repeating a step changes nothing.
    """
    base, early = f"{state.folder}/{table}", _received_before(cutoff)
    if any(state.new.values()):
        for batch in (rows.where(early), rows.where(~early)):
            if current_version(spark, base) is None or not batch.isEmpty():
                runs.incremental_load(spark, base, load(batch), table)
        state.finish()
    return runs.read_keyed_table(spark, base, table)


def incremental_load_transactions(spark: SparkSession, data_dir: str,
                                  cutoff: dt.datetime = INCREMENTAL_CUTOFF) -> DataFrame:
    """Movements received from 2014 on upserted into the keyed transactions table of earlier ones.

    The table is kept between runs; a later run adds only the feed files that have arrived since.
    """
    state = kept_state(spark, f"incremental_load_transactions/{cutoff:%Y%m%dT%H%M%S}", data_dir, ["transactions"])
    rows = TYPERS["transactions"](Feeds(spark, data_dir).raw("transactions", state.new["transactions"]))
    return _add_arrivals(spark, state, "transactions", rows, keyed.load_transactions_table, cutoff)


def incremental_load_claims(spark: SparkSession, data_dir: str, cutoff: dt.datetime = INCREMENTAL_CUTOFF) -> DataFrame:
    """Claims received from 2014 on upserted into the keyed claims table of earlier claims.

    The table is kept between runs; a later run adds the claims in new feed files, and those with lines in new ones.
    """
    state = kept_state(spark, f"incremental_load_claims/{cutoff:%Y%m%dT%H%M%S}", data_dir, ["claims", "claim_details"])
    feeds, new = Feeds(spark, data_dir), state.new
    claims, details = feeds.claims(), feeds.claim_details()
    if set(new["claims"]) | set(new["claim_details"]) != set(state.files):
        lines = TYPERS["claim_details"](feeds.raw("claim_details", new["claim_details"])).where(F.lit(bool(new["claim_details"])))
        arrived = TYPERS["claims"](feeds.raw("claims", new["claims"])).where(F.lit(bool(new["claims"])))
        claims = arrived.union(claims.join(lines.select("claim_id"), "claim_id", "left_semi").select(*arrived.columns))
    return _add_arrivals(spark, state, "claims", claims, lambda batch: keyed.load_claims_table(batch, details), cutoff)


def load_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The keyed claims and transactions tables brought up to date year of arrival by year; one row per table and year."""
    state = kept_state(spark, "load_deliveries", data_dir, ["claims", "claim_details", "transactions"])
    summary = deliveries.load_deliveries(Feeds(spark, data_dir), state.folder)
    state.finish()
    return summary


# Keyed-path reports -----------------------------------------------------------------------------

def monthly_member_visits_keyed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits per person and month from the keyed claims table."""
    return reports.monthly_member_visits_keyed(_claims_table(Feeds(spark, data_dir)))


def monthly_visits_by_age_keyed(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Keyed claims matched to a covered person, per patient age and month."""
    feeds = Feeds(spark, data_dir)
    return reports.monthly_visits_by_age_keyed(_claims_table(feeds), _member_table(feeds), as_of)


def monthly_balance_vs_spend_keyed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly net flow of known members beside their patient spend, from the keyed tables."""
    feeds = Feeds(spark, data_dir)
    return reports.monthly_balance_vs_spend_keyed(_transactions_table(feeds), _claims_table(feeds),
                                                  _member_table(feeds))


def top_procedures_by_age(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """The ten commonest procedure codes per patient age, from the keyed tables."""
    feeds = Feeds(spark, data_dir)
    return reports.top_procedures_by_age(_claims_table(feeds), _member_table(feeds), as_of)


def yearly_contribution_report(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Yearly totals with the rise flag, age and state per member, sorted by member and year."""
    feeds = Feeds(spark, data_dir)
    return reports.yearly_contribution_report(_transactions_table(feeds), _member_table(feeds), as_of)


# Report runs and text output --------------------------------------------------------------------

def write_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly member visits written as text, replacing earlier output, and read back."""
    report = aggregates.monthly_member_visits(Feeds(spark, data_dir).claims())
    return runs.write_report_csv(report, f"{output_dir(spark, 'write_csv', data_dir)}/monthly_member_visits")


def file_report_run(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """The three file-path reports written as text folders; one row count per report."""
    return runs.file_report_run(Feeds(spark, data_dir), output_dir(spark, "file_report_run", data_dir), as_of)


def keyed_report_run(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Load the keyed tables, then compute and write the five keyed-path reports."""
    base = output_dir(spark, "keyed_report_run", data_dir)
    runs.load_warehouse(Feeds(spark, data_dir), f"{base}/tables")
    return runs.keyed_report_run(spark, f"{base}/tables", f"{base}/reports", as_of)


# Deposit cadence --------------------------------------------------------------------------------

def deposit_gaps(spark: SparkSession, data_dir: str, year: int = CADENCE_YEAR) -> DataFrame:
    """Days since the member's previous deposit, for every 2013 contribution in order."""
    return cadence.deposit_gaps(Feeds(spark, data_dir).transactions(), year)


def mean_gap(spark: SparkSession, data_dir: str, year: int = CADENCE_YEAR) -> DataFrame:
    """Per member, the number of 2013 deposits, the sum of their gaps and the integer mean gap."""
    return cadence.mean_gap(Feeds(spark, data_dir).transactions(), year)


def gap_std_dev(spark: SparkSession, data_dir: str, year: int = CADENCE_YEAR) -> DataFrame:
    """Per member, the integer mean of 2013 deposit gaps and their spread around it."""
    return cadence.gap_std_dev(Feeds(spark, data_dir).transactions(), year)


def deposit_flag(spark: SparkSession, data_dir: str, year: int = CADENCE_YEAR) -> DataFrame:
    """Each 2013 deposit labelled Y when its gap is within the member's gap deviation."""
    return cadence.deposit_flag(Feeds(spark, data_dir).transactions(), year)


def deposit_history_pages(spark: SparkSession, data_dir: str, year: int = CADENCE_YEAR) -> DataFrame:
    """Each member's 2013 deposits nested in ordered pages of at most 1,000."""
    return cadence.deposit_history_pages(Feeds(spark, data_dir).transactions(), year)


def dependent_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dependents per member: dependents rows minus one for the holder."""
    return cadence.dependent_count(Feeds(spark, data_dir).dependents())


def member_profile(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Age, gender, state, tenure and number of dependents per distinct members row."""
    feeds = Feeds(spark, data_dir)
    return cadence.member_profile(feeds.members(), feeds.dependents(), as_of)


def _features(feeds: Feeds, year: int | None, as_of: dt.datetime = AS_OF) -> DataFrame:
    return cadence.cadence_features(feeds.transactions(), feeds.members(), feeds.dependents(), year, as_of)


def deposit_cadence_features(spark: SparkSession, data_dir: str,
                             year: int = CADENCE_YEAR, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Cadence features of the year, also written as one text folder per member."""
    feeds = Feeds(spark, data_dir)
    base = f"{output_dir(spark, 'deposit_cadence_features', data_dir)}/by_member"
    runs.write_features_by_member(_features(feeds, year, as_of), base)
    return runs.read_csv_folders(spark, base, runs.FEATURE_SCHEMA)


def deposit_cadence_all_years(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Cadence feature rows for every year, each year computed on its own deposits."""
    return _features(Feeds(spark, data_dir), None, as_of)


def write_features_by_member(spark: SparkSession, data_dir: str,
                             year: int = CADENCE_YEAR, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Cadence features written as one text folder per member; rows per member."""
    features = _features(Feeds(spark, data_dir), year, as_of)
    return runs.write_features_by_member(features, f"{output_dir(spark, 'write_features_by_member', data_dir)}/by_member")


def write_features_by_bucket(spark: SparkSession, data_dir: str,
                             year: int = CADENCE_YEAR, as_of: dt.datetime = AS_OF, buckets: int = 64) -> DataFrame:
    """Cadence features written into stable hash buckets of members; rows per bucket."""
    features = _features(Feeds(spark, data_dir), year, as_of)
    return runs.write_features_by_bucket(features, f"{output_dir(spark, 'write_features_by_bucket', data_dir)}/by_bucket", buckets)


# Approximate reports ----------------------------------------------------------------------------

def approx_patients_per_procedure(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Estimated distinct patients per patient age and procedure code (HyperLogLog++)."""
    feeds = Feeds(spark, data_dir)
    return approx.patients_per_procedure(feeds.claims(), feeds.claim_details(), feeds.members(),
                                         feeds.dependents(), as_of)


def approx_active_members_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct members with a claim or a movement in each month (HyperLogLog++)."""
    feeds = Feeds(spark, data_dir)
    return approx.active_members_per_month(feeds.claims(), feeds.transactions())


def approx_spend_quantiles_by_age(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Approximate median and 90th percentile of per-claim patient spend per patient age."""
    feeds = Feeds(spark, data_dir)
    return approx.spend_quantiles_by_age(feeds.claims(), feeds.members(), feeds.dependents(), as_of)
