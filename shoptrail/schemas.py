"""Schema definitions for the input tables, the wire format and the output tables."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

BIGINT = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
STRING = StringType()
TIMESTAMP = TimestampType()

VIEW = "view_item"
CART = "add_to_cart"
PURCHASE = "purchase"

FEATURES = ("tax", "shipping", "value")


def record(*base_schemas: StructType, **fields: DataType) -> StructType:
    """Build a StructType from the fields of `base_schemas`, followed by nullable `fields`."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in fields.items()]
    )


# Event payload sent by the shop's tracking tag. Producers depend on these field names and types.
LISTED_ITEM = record(
    index=BIGINT,
    item_id=BIGINT,
    item_name=STRING,
    item_list_name=STRING,
    item_list_id=STRING,
    price=DOUBLE,
    item_variant=STRING,
    quantity=BIGINT,
    item_brand=STRING,
    item_category=STRING,
    item_category_2=STRING,
    item_category_3=STRING,
    item_category_4=STRING,
)
ORDER_LINE = record(
    item_coupon=STRING,
    quantity=BIGINT,
    item_variant=STRING,
    item_category=STRING,
    item_name=STRING,
    item_id=BIGINT,
    item_brand=STRING,
    item_price=DOUBLE,
)
ORDER = record(
    items=ArrayType(ORDER_LINE),
    coupon=STRING,
    tax=DOUBLE,
    shipping=DOUBLE,
    value=DOUBLE,
    affiliation=STRING,
    currency=STRING,
    transaction_id=STRING,
)
ECOMMERCE = record(items=ArrayType(LISTED_ITEM), purchase=ORDER)
EVENT_HEADER = record(
    event_datetime=TIMESTAMP,
    event=STRING,
    user_id=STRING,
    client_id=STRING,
    page=STRING,
    page_previous=STRING,
)
WIRE_EVENT = record(EVENT_HEADER, ecommerce=ECOMMERCE)

_MESSAGE_KEY = record(message_id=BIGINT)
_DELIVERY_KEY = record(delivery_id=BIGINT)
FEATURE_VALUES = record(tax=DOUBLE, shipping=DOUBLE, value=DOUBLE)

MESSAGE = record(_MESSAGE_KEY, publish_time=TIMESTAMP, data=STRING)
DELIVERY = record(_DELIVERY_KEY, _MESSAGE_KEY, received_at=TIMESTAMP, envelope=STRING)
REQUEST = record(request_id=BIGINT, received_at=TIMESTAMP, body=STRING)
CLICK_EVENT = record(_MESSAGE_KEY, WIRE_EVENT)
LABELED_PURCHASE = record(_MESSAGE_KEY, record(anomaly=BOOLEAN), FEATURE_VALUES)
CENTROID = record(record(centroid_no=INT), FEATURE_VALUES)
DEPLOYED_CENTROID = record(record(deployed_at=TIMESTAMP), CENTROID)

INPUTS = {
    "click_events": CLICK_EVENT,
    "topic_messages": MESSAGE,
    "push_envelopes": DELIVERY,
    "tag_posts": REQUEST,
    "labeled_purchases": LABELED_PURCHASE,
    "prediction_requests": REQUEST,
    "deployed_centroids": DEPLOYED_CENTROID,
}

STORED_EVENT = record(
    _MESSAGE_KEY, EVENT_HEADER, weekday=STRING, ecommerce=ECOMMERCE, event_date=DATE
)
PUSHED_EVENT = record(_DELIVERY_KEY, STORED_EVENT)
REJECTED_MESSAGE = record(MESSAGE, reject_reason=STRING)
REJECTED_DELIVERY = record(DELIVERY, reject_reason=STRING)

# Item columns of the flattened item view table, all stored as strings.
VIEWED_ITEM_FIELDS = (
    "item_name",
    "item_id",
    "price",
    "item_brand",
    "item_category",
    "item_category_2",
    "item_category_3",
    "item_category_4",
    "item_variant",
    "item_list_name",
    "item_list_id",
    "quantity",
)
ITEM_VIEW = record(
    _MESSAGE_KEY,
    record(event_datetime=TimestampNTZType()),
    EVENT_HEADER[1:],
    **dict.fromkeys(VIEWED_ITEM_FIELDS, STRING),
)

USER_PURCHASE = record(_MESSAGE_KEY, user_id=STRING, value=DOUBLE)
USER_SPEND = record(user_id=STRING, purchase_count=BIGINT, summed_value=DOUBLE)
SPEND_MILESTONE = record(
    user_id=STRING, purchase_count=BIGINT, message_id=BIGINT, summed_value=DOUBLE
)
CURRENT_SPEND = record(USER_SPEND, last_purchase_at=TIMESTAMP, streamed_count=BIGINT)

MINUTE_REVENUE = record(minute_start=TIMESTAMP, purchases=BIGINT, revenue=DOUBLE)
HOUR_REVENUE = record(hour_start=TIMESTAMP, purchases=BIGINT, revenue=DOUBLE)
REVENUE_CORRECTION = record(
    _MESSAGE_KEY, publish_time=TIMESTAMP, hour_start=TIMESTAMP, value=DOUBLE
)
MINUTE_TRAFFIC = record(
    minute_start=TIMESTAMP,
    deliveries=BIGINT,
    payload_bytes=BIGINT,
    largest_bytes=BIGINT,
    per_second=DOUBLE,
)
TRENDING_ITEM = record(window_start=TIMESTAMP, place=INT, item_id=BIGINT, views=BIGINT)
HOUR_ANOMALIES = record(
    hour_start=TIMESTAMP,
    purchases=BIGINT,
    anomalies=BIGINT,
    anomaly_rate=DOUBLE,
    normal_revenue=DOUBLE,
    anomaly_revenue=DOUBLE,
)

SESSION = record(
    user_id=STRING,
    client_id=STRING,
    started_at=TIMESTAMP,
    ended_at=TIMESTAMP,
    events=BIGINT,
    views=BIGINT,
    carts=BIGINT,
    purchases=BIGINT,
    revenue=DOUBLE,
    filed_under=DATE,
)
CART_ADDITION = record(
    _MESSAGE_KEY,
    item_id=BIGINT,
    user_id=STRING,
    added_at=TIMESTAMP,
    quantity=BIGINT,
    added_on=DATE,
)
BOUGHT_ITEM = record(
    user_id=STRING, item_id=BIGINT, bought_at=TIMESTAMP, bought_on=DATE
)
DAILY_USERS = record(event_date=DATE, row_count=BIGINT, users=BinaryType())

PURCHASE_FEATURES = record(_MESSAGE_KEY, FEATURE_VALUES)
SCORE = record(PURCHASE_FEATURES, anomaly=BOOLEAN)
DELIVERY_SCORE = record(_DELIVERY_KEY, SCORE, model_version=INT)
SERVED_SCORE = record(
    PURCHASE_FEATURES,
    training_rows=BIGINT,
    accuracy=DOUBLE,
    served_by=STRING,
    anomaly=BOOLEAN,
    model_version=INT,
)
VERSIONED_SCORE = record(
    _MESSAGE_KEY,
    FEATURE_VALUES,
    deployed_at=TIMESTAMP,
    centroid_no=INT,
    anomaly=BOOLEAN,
)
CURRENT_SCORE = record(SCORE, previous_anomaly=BOOLEAN, rescored_for=TIMESTAMP)
PUBLISHED_PURCHASE = record(FEATURE_VALUES, publish_date=DATE)
DAILY_CENTROID = record(
    record(publish_date=DATE, centroid_no=INT, purchases=BIGINT, weight=DOUBLE),
    FEATURE_VALUES,
)
PREDICTION_RESPONSE = record(request_id=BIGINT, status=STRING, body=STRING)
TRAINING_RUN = record(
    purchases=BIGINT,
    anomalies=BIGINT,
    anomaly_mean=DOUBLE,
    normal_mean=DOUBLE,
    train_rows=BIGINT,
    test_rows=BIGINT,
    accuracy=DOUBLE,
    published=BOOLEAN,
)
PROMOTION_DECISION = record(
    train_rows=BIGINT,
    test_rows=BIGINT,
    current_accuracy=DOUBLE,
    candidate_accuracy=DOUBLE,
    promoted=BOOLEAN,
)
