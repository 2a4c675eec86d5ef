"""Sources: the account feeds, raw loader lines and their validation."""

from hsaflow.sources.feeds import (FEED_COLUMNS, FEED_ID, Feeds, load_csv, load_raw, type_claim_details,
                                   type_claims, type_dependents, type_members, type_transactions)
from hsaflow.sources.quality import feed_quality, feed_quality_summary

__all__ = [
    "FEED_COLUMNS", "FEED_ID", "Feeds", "feed_quality", "feed_quality_summary",
    "load_csv", "load_raw",
    "type_claim_details", "type_claims", "type_dependents", "type_members", "type_transactions",
]
