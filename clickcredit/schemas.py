"""Declared column types of the input tables.

Every field is nullable: the exports deliver nulls in places a clean model
would forbid, and the jobs decide what a null means rather than the reader.
Timestamps carry no time zone (``TIMESTAMP_NTZ``), as the tracker and the CRM
record wall-clock times.
"""

from pyspark.sql import types as T

SESSIONS = T.StructType(
    [
        T.StructField("visitor_id", T.StringType()),
        T.StructField("visit_date", T.TimestampNTZType()),
        T.StructField("landing_page", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("medium", T.StringType()),
        T.StructField("campaign", T.StringType()),
        T.StructField("content", T.StringType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]
)

LEADS = T.StructType(
    [
        T.StructField("visitor_id", T.StringType()),
        T.StructField("lead_id", T.StringType()),
        T.StructField("created_at", T.TimestampNTZType()),
        T.StructField("amount", T.LongType()),
        T.StructField("closing_reason", T.StringType()),
        T.StructField("status_id", T.LongType()),
        T.StructField("updated_at", T.TimestampNTZType()),
    ]
)

LEAD_UPDATES = T.StructType(
    [
        T.StructField("lead_id", T.StringType()),
        T.StructField("updated_at", T.TimestampNTZType()),
        T.StructField("change", T.StringType()),
        T.StructField("visitor_id", T.StringType()),
        T.StructField("created_at", T.TimestampNTZType()),
        T.StructField("amount", T.LongType()),
        T.StructField("closing_reason", T.StringType()),
        T.StructField("status_id", T.LongType()),
    ]
)

LEAD_FORMS = T.StructType(
    [
        T.StructField("lead_id", T.StringType()),
        T.StructField("form", T.StringType()),
        T.StructField("course", T.StringType()),
        T.StructField("price", T.LongType()),
        T.StructField("payment_plan", T.StringType()),
    ]
)

AD_FEED = T.StructType(
    [
        T.StructField("ad_id", T.LongType()),
        T.StructField("campaign_date", T.TimestampNTZType()),
        T.StructField("utm_source", T.StringType()),
        T.StructField("utm_medium", T.StringType()),
        T.StructField("utm_campaign", T.StringType()),
        T.StructField("utm_content", T.StringType()),
        T.StructField("daily_spent", T.LongType()),
    ]
)

# Names of the two advertising spend exports, which share AD_FEED.
AD_FEEDS = ("ya_ads", "vk_ads")

# Columns of a paid click and of an attributed click-lead row.
CLICK_COLUMNS = ["visitor_id", "visit_date", "utm_source", "utm_medium", "utm_campaign"]
LEAD_COLUMNS = ["lead_id", "created_at", "amount", "closing_reason", "status_id"]
ATTRIBUTED_COLUMNS = CLICK_COLUMNS + LEAD_COLUMNS

# The campaign-day key shared by the funnel and the spend tables.
CAMPAIGN_TAGS = ["utm_source", "utm_medium", "utm_campaign"]

# Column order of the campaign-day report.
CAMPAIGN_DAILY_COLUMNS = [
    "visit_date",
    "visitors_count",
    "utm_source",
    "utm_medium",
    "utm_campaign",
    "total_cost",
    "leads_count",
    "purchases_count",
    "revenue",
]

# Declared schema of the attributed-leads report.
ATTRIBUTED_REPORT = T.StructType(
    [
        T.StructField("visitor_id", T.StringType()),
        T.StructField("visit_date", T.TimestampNTZType()),
        T.StructField("utm_source", T.StringType()),
        T.StructField("utm_medium", T.StringType()),
        T.StructField("utm_campaign", T.StringType()),
        T.StructField("lead_id", T.StringType()),
        T.StructField("created_at", T.TimestampNTZType()),
        T.StructField("amount", T.LongType()),
        T.StructField("closing_reason", T.StringType()),
        T.StructField("status_id", T.LongType()),
    ]
)
