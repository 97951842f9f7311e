"""Check column expressions against Python's decimal and datetime modules."""

import random
from datetime import datetime, timedelta, timezone
from decimal import Decimal

from pyspark.sql.functions import col

from shoptrail.functions import times
from shoptrail.functions.numbers import format_plain_decimal
from shoptrail.schemas import DOUBLE, TIMESTAMP, record
from tests.builders import at, make_df
from tests.support import to_records


def test_format_plain_decimal_returns_shortest_round_trip_string(spark):
    rng = random.Random(3)
    numbers = [12.0, 4.5, 100.0, 1e7, 12345678.9, 1e-4, -2.5e-7]
    numbers += [2e23, 1e23, 0.1 + 0.2, 5e-324, 1e308]
    numbers += [
        rng.randrange(-(10**9), 10**9) / 10 ** rng.randrange(15) for _ in range(500)
    ]
    numbers += [
        float(f"{rng.randrange(10**6)}e{rng.randrange(30)}") for _ in range(500)
    ]
    df = make_df(
        spark, [{"n": number} for number in [*numbers, -0.0, None]], record(n=DOUBLE)
    )
    expected = {
        number: format(Decimal(repr(number)).normalize(), "f") for number in numbers
    }
    actual = dict(df.select("n", format_plain_decimal(col("n"))).collect())
    assert actual == expected | {0.0: "0", None: None}


def test_datetime_functions_use_utc_regardless_of_session_time_zone(spark):
    edge_cases = [
        (1, 1, 8),
        (1582, 10, 10, 12),
        (1969, 12, 31, 23, 59, 59, 1),
        (2024, 11, 3, 4),
    ]
    timestamps = [datetime(*parts, tzinfo=timezone.utc) for parts in edge_cases]
    timestamps += [at(minutes=45 * step) for step in range(60)]
    date_col = times.utc_date("t")
    result_df = make_df(
        spark, [{"t": ts} for ts in timestamps], record(t=TIMESTAMP)
    ).select(
        "t",
        date_col.alias("day"),
        times.utc_hour("t").alias("hour"),
        times.weekday_name(date_col).alias("weekday"),
        times.week_start(date_col).alias("monday"),
        times.period_start("t", times.HOUR).alias("hour_start"),
        times.to_utc_timestamp_ntz("t").alias("clock"),
        times.add_elapsed_time("t", times.DAY).alias("next_day"),
    )
    for row in to_records(result_df):
        timestamp = row["t"]
        assert row == {
            "t": timestamp,
            "day": timestamp.date(),
            "hour": timestamp.hour,
            "weekday": f"{timestamp:%A}",
            "monday": timestamp.date() - timedelta(days=timestamp.weekday()),
            "hour_start": timestamp.replace(minute=0, second=0, microsecond=0),
            "clock": timestamp,
            "next_day": timestamp + timedelta(days=1),
        }
