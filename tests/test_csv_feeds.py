"""Header-less comma-separated feeds read with a fixed schema equal the Parquet feeds once typed."""

from __future__ import annotations

from collections import Counter

from hsaflow.sources.feeds import FEED_COLUMNS, TYPERS, load_csv


def test_movement_file(spark, tmp_path):
    # Made-up movement lines: a header in the middle, a short line, an extra field and bad values.
    text = "\n".join([
        "8101,-17.450,DistNormal,2013-04-02 00:00:00.000",
        "NewMemberID,Amount,Category,PaymentAvailableDate",
        "9,abc,ContEmployee,2013-01-01 00:00:00.000",
        "10,12.5,contemployee",
        "11, 40.000,ContEmployer,2013-02-30,EXTRA",
        "",
    ])
    (tmp_path / "tx.csv").write_text(text + "\n")
    raw = load_csv(spark, str(tmp_path / "tx.csv"), "transactions")
    got = sorted(tuple(r) for r in TYPERS["transactions"](raw).select("member_id", "amount", "category",
                                                                       "payment_date").collect())
    from decimal import Decimal
    import datetime as dt
    assert got == [(9, None, "ContEmployee", dt.datetime(2013, 1, 1)),
                   (10, Decimal("12.500"), "contemployee", None),
                   (11, Decimal("40.000"), "ContEmployer", None),
                   (8101, Decimal("-17.450"), "DistNormal", dt.datetime(2013, 4, 2))]


def test_claims_feed_round_trip(spark, small_dir, tmp_path):
    raw = spark.read.parquet(f"{small_dir}/claims.parquet").select(*FEED_COLUMNS["claims"])
    text_cols = [f.name for f in raw.schema.fields if f.dataType.simpleString() == "string"]
    clean = raw.where("NOT (" + " OR ".join(f"coalesce({c}, '') LIKE '%,%'" for c in text_cols) + ")")
    clean.drop("received_at").write.option("header", "false").csv(str(tmp_path / "claims"))
    back = load_csv(spark, str(tmp_path / "claims"), "claims")
    typed_csv = TYPERS["claims"](back).drop("received_at")
    typed_parquet = TYPERS["claims"](clean).drop("received_at")
    assert Counter(tuple(r) for r in typed_csv.collect()) == Counter(tuple(r) for r in typed_parquet.collect())


def test_feeds_from_text_folders(spark, small_dir, tmp_path):
    from hsaflow.operators import aggregates
    from hsaflow.sources.feeds import Feeds
    parquet = Feeds(spark, small_dir)
    for feed in ["claims", "claim_details"]:
        raw = parquet.raw(feed).drop("received_at") if feed == "claims" else parquet.raw(feed)
        text = [f.name for f in raw.schema.fields if f.dataType.simpleString() == "string"]
        clean = raw.where("NOT (" + " OR ".join(f"coalesce({c}, '') LIKE '%,%'" for c in text) + ")")
        clean.write.option("header", "false").csv(str(tmp_path / feed))
    text_feeds = Feeds(spark, str(tmp_path), fmt="csv")
    got = aggregates.count_age_procedure(text_feeds.claims(), text_feeds.claim_details(), parquet.members(),
                                         parquet.dependents())
    assert got.count() > 0
    assert Counter(tuple(r) for r in aggregates.monthly_member_visits(text_feeds.claims()).collect()) == Counter(
        tuple(r) for r in aggregates.monthly_member_visits(parquet.claims()).collect())
