"""PII handling: pseudonyms, stripping host PII, the release policy and its audit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staylens.functions.privacy import pseudonym


def host_pseudonyms(host: DataFrame, salt: str) -> DataFrame:
    """One (host_id, host_key) row per host row; host_key is the salted pseudonym."""
    return host.select("host_id", pseudonym("host_id", salt).alias("host_key"))


def strip_host_pii(df: DataFrame, salt: str) -> DataFrame:
    """Drop ``host_name`` and replace ``host_id`` by its pseudonym ``host_key``.

    Absent columns are skipped, so the operator can run on any export.
    """
    out = df
    if "host_name" in out.columns:
        out = out.drop("host_name")
    if "host_id" in out.columns:
        out = out.withColumn("host_key", pseudonym("host_id", salt)).drop("host_id")
    return out


# The warehouse PII policy: every sensitive source column, what kind of PII it
# is, and what the feature job does with it (entity_key: kept as the row key;
# join_only: used to join, never released; exclude: never read into outputs).
PII_POLICY = [
    ("listing", "listing_id", "internal identifier", "entity_key", "row key of the dataset; carries no personal data"),
    ("listing", "host_id", "indirect identifier", "join_only", "joins listings to hosts; dropped after the join"),
    ("host", "host_id", "indirect identifier", "join_only", "joins hosts to listings; dropped after the join"),
    ("host", "host_pseudo_id", "pseudonymous identifier", "exclude", "a stable digest that still singles out a host"),
    ("listing", "license", "sensitive free text", "exclude", "registration text can name the owner or address"),
    ("listing", "bathrooms_text", "raw free text", "exclude", "replaced by the parsed bathrooms number"),
    ("listing", "neighbourhood_id", "surrogate key", "exclude", "replaced by the neighbourhood name"),
    ("review", "review_id", "indirect identifier", "exclude", "links a row to one reviewer's review"),
    ("review", "reviewer_id", "direct identifier", "exclude", "identifies a reviewer"),
    ("review", "reviewer_pseudo_id", "pseudonymous identifier", "exclude", "a stable digest that still singles out a reviewer"),
]

PII_AUDIT_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("pii_type", T.StringType()),
        T.StructField("decision", T.StringType()),
        T.StructField("reason", T.StringType()),
        T.StructField("in_dataset", T.BooleanType()),
    ]
)


def pii_audit(spark: SparkSession, dataset_columns: list[str]) -> DataFrame:
    """The policy as an audit table, marking which columns reach the dataset."""
    present = set(dataset_columns)
    rows = [(t, c, kind, decision, reason, c in present) for t, c, kind, decision, reason in PII_POLICY]
    return spark.createDataFrame(rows, PII_AUDIT_SCHEMA)


def released_columns(table: str, columns: list[str]) -> list[str]:
    """Columns of ``table`` the policy lets out: all but join-only and excluded ones."""
    withheld = {c for t, c, _, decision, _ in PII_POLICY if t == table and decision in ("join_only", "exclude")}
    return [c for c in columns if c not in withheld]


def apply_pii_policy(listing: DataFrame) -> DataFrame:
    """Listing rows with only the released columns; the price as a double."""
    keep = released_columns("listing", listing.columns)
    out = listing.select(*keep)
    if "listing_price" in keep:
        out = out.withColumn("listing_price", F.col("listing_price").cast("double"))
    return out


# Equivalent SQL (DuckDB dialect) with the test salt 'pepper-01'.
HOST_PSEUDONYMS_SQL = """
SELECT host_id, sha256('pepper-01_' || CAST(host_id AS VARCHAR)) AS host_key FROM host
"""

LISTING_PII_STRIP_SQL = """
SELECT listing_id, neighbourhood, price, minimum_nights, availability_365, number_of_reviews,
       sha256('pepper-01_' || CAST(host_id AS VARCHAR)) AS host_key
FROM raw_listings
"""

PII_POLICY_PROJECTION_SQL = """
SELECT listing_id, room_type, property_type, accommodates, bedrooms, beds,
       CAST(listing_price AS DOUBLE) AS listing_price, minimum_nights, maximum_nights, instant_bookable
FROM listing
"""
