"""Table schemas of the harvest, the account tables and the published database tables.

Every table is flat. The first column of each account table is its key. Counts are
``bigint`` in Spark; the database stores them as 32-bit ``INT``, which the constraint
check (``operators.checks``) verifies before any load.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# The fourteen tweet columns of the published tweet table, in the published order.
TWEET_CORE_COLUMNS = [
    "conversation_id_str",
    "created_at",
    "favorite_count",
    "full_text",
    "id_str",
    "lang",
    "quote_count",
    "reply_count",
    "retweet_count",
    "tweet_url",
    "user_id_str",
    "username",
    "IN_REPLY_TO_SCREEN_NAME_1",
    "LOCATION_1",
]

# The staging tweet table carries one more column that the database does not keep.
TWEET_COLUMNS = TWEET_CORE_COLUMNS + ["image_url"]

COUNT_COLUMNS = ["favorite_count", "quote_count", "reply_count", "retweet_count"]
ID_COLUMNS = ["conversation_id_str", "id_str", "user_id_str"]

# Identifier columns that the protection job replaces with tokens.
SENSITIVE_COLUMNS = ["conversation_id_str", "id_str", "user_id_str"]

_TWEET_TYPES = {
    "created_at": TimestampNTZType(),
    "favorite_count": LongType(),
    "quote_count": LongType(),
    "reply_count": LongType(),
    "retweet_count": LongType(),
}

TWEETS = StructType(
    [StructField(c, _TWEET_TYPES.get(c, StringType()), True) for c in TWEET_COLUMNS]
)

USER_ACTIVITY = StructType(
    [
        StructField("username", StringType(), True),
        StructField("tweet_count", LongType(), True),
        StructField("retweet_count", LongType(), True),
        StructField("reply_count", LongType(), True),
        StructField("engagement", LongType(), True),
        StructField("engagement_rate", DoubleType(), True),
    ]
)

POTENTIAL_BUZZERS = StructType(
    USER_ACTIVITY.fields
    + [
        StructField("retweet_engagement", DoubleType(), True),
        StructField("reply_engagement", DoubleType(), True),
    ]
)

BUZZERS_USER_ACTIVITY = StructType(
    [
        StructField("username", StringType(), True),
        StructField("tweet_count_buzzers", LongType(), True),
        StructField("retweet_count_buzzers", LongType(), True),
        StructField("reply_count_buzzers", LongType(), True),
        StructField("engagement_buzzers", LongType(), True),
        StructField("engagement_rate_buzzers", DoubleType(), True),
        StructField("retweet_engagement", DoubleType(), True),
        StructField("reply_engagement", DoubleType(), True),
        StructField("tweet_count_user_activity", LongType(), True),
        StructField("retweet_count", LongType(), True),
        StructField("reply_count", LongType(), True),
        StructField("engagement_user_activity", LongType(), True),
        StructField("engagement_rate_user_activity", DoubleType(), True),
    ]
)

ENCRYPTED_DATA = StructType([f for f in TWEETS.fields if f.name in TWEET_CORE_COLUMNS])

# Published table name -> (schema, key column).
PUBLISHED_TABLES = {
    "user_activity": (USER_ACTIVITY, "username"),
    "potential_buzzers": (POTENTIAL_BUZZERS, "username"),
    "buzzers_user_activity": (BUZZERS_USER_ACTIVITY, "username"),
    "encrypted_data": (ENCRYPTED_DATA, "conversation_id_str"),
}

# Columns of the 32-bit INT type in the published tables.
INT32_MIN = -2147483648
INT32_MAX = 2147483647


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Pick the schema's columns by name, in schema order, cast to the schema's types.

    Extra columns are dropped; a missing column raises Spark's unresolved-column error.
    Names are resolved case-insensitively, as Spark does by default.
    """
    return df.select(*[_cast(F.col(f.name), f.dataType).alias(f.name) for f in schema.fields])


def _cast(c: Column, dtype) -> Column:
    return c.cast(dtype)
