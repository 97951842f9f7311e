"""Builders for synthetic test input rows and tables."""

import base64
import json
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shoptrail.schemas import INPUTS

START = datetime(2024, 3, 9, 22, tzinfo=timezone.utc)


def at(**elapsed: float) -> datetime:
    """Return a timestamp relative to `START`, a Saturday evening shortly before US DST begins."""
    return START + timedelta(**elapsed)


def clock(**elapsed: float) -> datetime:
    """Return the same timestamp as `at`, but timezone-naive to match `to_records` output."""
    return at(**elapsed).replace(tzinfo=None)


def event(
    name: str = "page_view", user: str = "ann", time: datetime | None = START, **more
) -> dict:
    return {"event_datetime": time, "event": name, "user_id": user, **more}


def item_event(name: str, *item_ids: int, **more) -> dict:
    """Build a view or cart event for the given products."""
    items = [{"item_id": item_id, "quantity": 1} for item_id in item_ids]
    return event(name, ecommerce={"items": items}, **more)


def purchase(
    value: float | None = 10.0, *item_ids: int, tax=1.0, shipping=2.0, **more
) -> dict:
    items = [
        {"item_id": item_id, "item_price": 5.0, "quantity": 1} for item_id in item_ids
    ]
    order = {"tax": tax, "shipping": shipping, "value": value, "items": items}
    return event("purchase", ecommerce={"purchase": order}, **more)


def serialize_event(payload: dict | str | None) -> str | None:
    """Serialize an event to JSON. Strings and None are returned unchanged."""
    if not isinstance(payload, dict):
        return payload
    return json.dumps(
        payload, default=lambda time: time.replace(tzinfo=None).isoformat(" ")
    )


def stored(events, first_id: int = 1) -> list[dict]:
    return [
        {"message_id": message_id, **row}
        for message_id, row in enumerate(events, first_id)
    ]


def messages(payloads, first_id: int = 1, publish_time: datetime = START) -> list[dict]:
    return [
        {
            "message_id": message_id,
            "publish_time": publish_time,
            "data": serialize_event(payload),
        }
        for message_id, payload in enumerate(payloads, first_id)
    ]


def envelope(payload: dict | str | bytes) -> str:
    content = (
        payload if isinstance(payload, bytes) else serialize_event(payload).encode()
    )
    return json.dumps({"message": {"data": base64.b64encode(content).decode()}})


def deliveries(
    envelopes, first_id: int = 1, received_at: datetime = START
) -> list[dict]:
    return [
        {
            "delivery_id": delivery_id,
            "message_id": delivery_id,
            "received_at": received_at,
            "envelope": text,
        }
        for delivery_id, text in enumerate(envelopes, first_id)
    ]


def requests(bodies, first_id: int = 1) -> list[dict]:
    return [
        {"request_id": request_id, "received_at": START, "body": serialize_event(body)}
        for request_id, body in enumerate(bodies, first_id)
    ]


def model(deployed_at: datetime, *values: float) -> list[dict]:
    """Build centroid rows, numbered from 1, that differ only in the `value` feature."""
    return [
        {
            "deployed_at": deployed_at,
            "centroid_no": centroid_no,
            "tax": 1.0,
            "shipping": 2.0,
            "value": value,
        }
        for centroid_no, value in enumerate(values, 1)
    ]


def make_df(spark: SparkSession, rows: list[dict], schema: StructType) -> DataFrame:
    """Create a DataFrame that is evaluated in tasks, as the optimizer would fold a local relation."""
    table = pa.Table.from_pylist(rows, to_arrow_schema(schema))
    return spark.createDataFrame(table, schema).repartition(2)


class DataFolder:
    """A directory of initially empty input tables. Each append writes a new Parquet file."""

    def __init__(self, root: Path):
        self._root = root
        self.path = str(root)
        self.add(**dict.fromkeys(INPUTS, []))

    def add(self, **tables: list[dict]) -> "DataFolder":
        for name, rows in tables.items():
            table_dir = self._root / f"{name}.parquet"
            table_dir.mkdir(parents=True, exist_ok=True)
            file_path = table_dir / f"{len(list(table_dir.iterdir())):04d}.parquet"
            temp_path = file_path.with_name(f"_{file_path.name}")
            pq.write_table(
                pa.Table.from_pylist(rows, to_arrow_schema(INPUTS[name])), temp_path
            )
            temp_path.rename(file_path)
        return self
