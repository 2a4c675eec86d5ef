"""De-identified claims: coarse facts per claim, and a keyed one-way pseudonym for the person treated.

The pseudonym is an HMAC of the person's ids. The secret travels only inside the serialised function that computes it, never as
a literal, so it shows in no query plan, log or output.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import hmac

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hsaflow.functions.dates import age_at

# Ages above this are given as one group.
OLDEST = 89


def person_keys(persons: DataFrame, secret: bytes) -> DataFrame:
    """Adds ``person_key``: text that is equal for equal (member_id, dependent_id), and can't be made without the secret."""
    @F.pandas_udf("string")
    def keyed(ids: pd.Series) -> pd.Series:
        return ids.map(lambda text: hmac.new(secret, text.encode(), hashlib.sha256).hexdigest())
    return persons.withColumn("person_key", keyed(F.concat_ws("/", "member_id", "dependent_id")))


def deidentified_claims(claims: DataFrame, members: DataFrame, secret: bytes, as_of: dt.datetime) -> DataFrame:
    """One row per claim of a known person, without ids, ZIP codes or dates finer than a year.

    ``claims`` are the latest claim versions and ``members`` is the keyed member table, with one row per person.
    """
    age = age_at("dependent_birth_year", as_of)
    persons = person_keys(members.select("member_id", "dependent_id", F.when(age > OLDEST, OLDEST + 1).otherwise(age).cast("int").alias("age"),
                                         F.col("dependent_gender").alias("gender"), "state"), secret)
    return claims.join(persons, ["member_id", "dependent_id"]).select(
        "person_key", F.year("service_start").alias("service_year"), "age", "gender", "state", "claim_type", "repriced_amount", "patient_amount")
