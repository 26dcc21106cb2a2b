"""Column names, layouts and constants of the session exports."""

from __future__ import annotations

from pyspark.sql.types import (
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

# Cell values the exports use to mean "unknown"; whole-cell, case-sensitive.
NULL_SENTINELS = (
    "not available in demo dataset",
    "(not set)",
    "(not provided)",
)

# The nested records held as JSON text, in the order they are flattened.
JSON_COLUMNS = ("device", "geoNetwork", "totals", "trafficSource")

# Top-level payload that is carried in the exports but never parsed.
UNPARSED_COLUMNS = ("hits",)

VISITOR_ID = "fullVisitorId"
SESSION_ORDER = ("visitStartTime", "fullVisitorId", "visitId")

# Declared schema of a raw export: identifiers stay text, JSON stays text.
RAW_SCHEMA = StructType(
    [
        StructField("fullVisitorId", StringType()),
        StructField("channelGrouping", StringType()),
        StructField("date", IntegerType()),
        StructField("socialEngagementType", StringType()),
        StructField("visitId", LongType()),
        StructField("visitNumber", LongType()),
        StructField("visitStartTime", LongType()),
        StructField("device", StringType()),
        StructField("geoNetwork", StringType()),
        StructField("totals", StringType()),
        StructField("trafficSource", StringType()),
        StructField("hits", StringType()),
        StructField("customDimensions", StringType()),
    ]
)

# The older scoring layout: a session id, no hits, no custom dimensions.
RAW_SCHEMA_OLD_LAYOUT = StructType(
    [
        StructField("fullVisitorId", StringType()),
        StructField("channelGrouping", StringType()),
        StructField("date", IntegerType()),
        StructField("sessionId", StringType()),
        StructField("socialEngagementType", StringType()),
        StructField("visitId", LongType()),
        StructField("visitNumber", LongType()),
        StructField("visitStartTime", LongType()),
        StructField("device", StringType()),
        StructField("geoNetwork", StringType()),
        StructField("totals", StringType()),
        StructField("trafficSource", StringType()),
    ]
)

# Documented keys of each JSON record, in the column order of the flattened
# table. Keys typed "boolean" hold JSON true/false; all others are text.
# A nested record is a tuple (name, its keys).
DOCUMENTED_KEYS = {
    "device": (
        "browser", "browserVersion", "browserSize", "operatingSystemVersion",
        "mobileDeviceBranding", "mobileDeviceModel", "mobileInputSelector",
        "mobileDeviceInfo", "mobileDeviceMarketingName", "flashVersion",
        "language", "screenColors", "screenResolution", "operatingSystem",
        "isMobile", "deviceCategory",
    ),
    "geoNetwork": (
        "continent", "subContinent", "country", "region", "metro", "city",
        "cityId", "networkDomain", "latitude", "longitude", "networkLocation",
    ),
    "totals": (
        "visits", "hits", "pageviews", "bounces", "timeOnSite", "newVisits",
        "sessionQualityDim", "transactions", "transactionRevenue",
        "totalTransactionRevenue",
    ),
    "trafficSource": (
        "campaign", "source", "medium", "keyword", "referralPath", "adContent",
        "isTrueDirect", "campaignCode",
        ("adwordsClickInfo", (
            "criteriaParameters", "page", "slot", "gclId", "adNetworkType",
            "isVideoAd",
        )),
    ),
}

BOOLEAN_KEYS = frozenset({"isMobile", "isTrueDirect", "isVideoAd"})

# Null fills after sentinel removal, as text (they precede the casts).
COUNTER_FILLS = {
    "totals_timeOnSite": "0",
    "totals_transactions": "0",
    "totals_bounces": "0",
    "totals_newVisits": "0",
    "totals_pageviews": "0",
    "totals_hits": "0",
    "totals_transactionRevenue": "0",
}
# The video-ad flag only ever holds false when present, the direct flag only
# true, so a missing one means the other value.
FLAG_FILLS = {
    "trafficSource_adwordsClickInfo_isVideoAd": True,
    "trafficSource_isTrueDirect": False,
}

# Numeric types of the session counters after filling.
COUNTER_TYPES = {
    "totals_hits": "bigint",
    "totals_pageviews": "bigint",
    "totals_bounces": "bigint",
    "totals_newVisits": "bigint",
    "totals_transactions": "bigint",
    "totals_timeOnSite": "double",
    "totals_transactionRevenue": "double",
}

# Columns no later step uses.
UNUSED_COLUMNS = ("hits", "trafficSource_campaignCode")

REVENUE = "totals_transactionRevenue"
HITS = "totals_hits"
PAGEVIEWS = "totals_pageviews"

# Columns that are never model features (identifiers, raw time, target and
# unused text).
NON_FEATURE_COLUMNS = (
    "visitNumber", "date", "fullVisitorId", "sessionId", "visitId",
    "visitStartTime", "totals_transactionRevenue",
    "trafficSource_referralPath", "trafficSource_campaignCode",
)

GEO_COLUMNS = (
    "geoNetwork_city", "geoNetwork_continent", "geoNetwork_country",
    "geoNetwork_metro", "geoNetwork_region", "geoNetwork_subContinent",
)


def flattened_layout(parent: str, keys=None) -> list[tuple[str, tuple[str, ...], bool]]:
    """(column name, JSON path, is boolean) for every leaf of a record."""
    keys = DOCUMENTED_KEYS[parent] if keys is None else keys
    out = []
    for key in keys:
        if isinstance(key, tuple):
            child, child_keys = key
            for leaf in child_keys:
                out.append((f"{parent}_{child}_{leaf}", (child, leaf), leaf in BOOLEAN_KEYS))
        else:
            out.append((f"{parent}_{key}", (key,), key in BOOLEAN_KEYS))
    return out
