"""Fixed schemas of the raw event tables.

Readers always pass these schemas, so nothing is inferred and a table whose
columns drift fails loudly instead of changing types downstream.
"""

from pyspark.sql.types import (
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


BEHAVIOR = _schema(
    ("user_id", LongType()),
    ("item_id", LongType()),
    ("category_id", IntegerType()),
    ("behavior", StringType()),
    ("epoch_s", LongType()),
    ("seq", LongType()),
)

WEBLOG_LINES = _schema(("seq", LongType()), ("line", StringType()))

AD_CLICKS = _schema(
    ("user_id", LongType()),
    ("ad_id", LongType()),
    ("province", StringType()),
    ("city", StringType()),
    ("epoch_s", LongType()),
    ("seq", LongType()),
)

MARKETING = _schema(
    ("user_id", LongType()),
    ("behavior", StringType()),
    ("channel", StringType()),
    ("epoch_ms", LongType()),
    ("seq", LongType()),
)

LOGINS = _schema(
    ("user_id", LongType()),
    ("ip", StringType()),
    ("login_state", StringType()),
    ("epoch_s", LongType()),
    ("seq", LongType()),
)

ORDERS = _schema(
    ("order_id", LongType()),
    ("event_type", StringType()),
    ("tx_id", StringType()),
    ("epoch_s", LongType()),
    ("seq", LongType()),
)

RECEIPTS = _schema(
    ("tx_id", StringType()),
    ("pay_channel", StringType()),
    ("epoch_s", LongType()),
    ("seq", LongType()),
)

FEED_RECORDS = _schema(
    ("topic", StringType()),
    ("partition_no", IntegerType()),
    ("msg_offset", LongType()),
    ("broker_ts", TimestampType()),
    ("payload", StringType()),
)

# The fields of one behaviour event as written in a CSV line, in line order.
BEHAVIOR_CSV = _schema(
    ("user_id", LongType()),
    ("item_id", LongType()),
    ("category_id", IntegerType()),
    ("behavior", StringType()),
    ("epoch_s", LongType()),
)

TABLES = {
    "behavior_log": BEHAVIOR,
    "weblog_lines": WEBLOG_LINES,
    "ad_click_log": AD_CLICKS,
    "app_marketing": MARKETING,
    "login_log": LOGINS,
    "order_log": ORDERS,
    "receipt_log": RECEIPTS,
    "feed_records": FEED_RECORDS,
}
