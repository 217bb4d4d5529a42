from datetime import UTC, date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql.functions import lit, struct, transform

from orderlake.functions import times, values
from orderlake.functions.times import DayRange


def make_literal(value):
    if isinstance(value, datetime):
        return lit(value.isoformat()).cast("timestamp_ntz")
    return lit(value).cast("string") if value is None else lit(value)


def evaluate(spark, column):
    return (
        spark.range(1, numPartitions=1)
        .select(column.alias("result"))
        .toArrow()["result"][0]
        .as_py()
    )


@pytest.mark.parametrize(
    ("read", "text", "expected"),
    [
        (values.read_money, "12.5", Decimal("12.50")),
        (values.read_money, "-0.05", Decimal("-0.05")),
        (values.read_money, "1.23456789E7", None),
        *(
            (values.read_money, text, None)
            for text in ("", "R$ 12,50", "1.234", " 1", "1\n", "1e3", "9" * 17, None)
        ),
        (values.read_whole, "007", 7),
        *(
            (values.read_whole, text, None)
            for text in ("n/d", "2.0", "+2", "٣", "9" * 20)
        ),
        (
            values.read_time,
            "2024-01-10T02:59:59.5",
            datetime(2024, 1, 10, 2, 59, 59, 500000),
        ),
        *(
            (values.read_time, text, None)
            for text in ("pendente", "2024", "2024-02-30T00:00:00")
        ),
        (values.read_first_discount, "[a#12.50#x, b#3#y]", Decimal("12.50")),
        (values.read_first_discount, "[]", 0),
        (values.read_first_discount, None, 0),
        (values.read_first_discount, "[abc]", None),
        (values.read_flag, None, False),
    ],
)
def test_value_parsers(spark, read, text, expected):
    assert evaluate(spark, read(make_literal(text))) == expected


@pytest.mark.parametrize(
    "catalog", ["it's", "back\\slash\\n", "${spark.app.name}", '100%_\n\t"é🙂']
)
def test_product_key_preserves_special_characters_in_catalog_name(spark, catalog):
    assert (
        evaluate(spark, values.online_product_key(make_literal("A"), catalog))
        == f"Online|{catalog}|A"
    )


@pytest.mark.parametrize(
    ("shop", "key"),
    [(None, "042|null"), ("None", "042|null"), ("", "042|"), ("s", "042|s")],
)
def test_order_key(spark, shop, key):
    assert (
        evaluate(spark, values.order_key(make_literal("042"), make_literal(shop)))
        == key
    )


def test_segment_distinguishes_empty_from_missing(spark):
    assert [
        evaluate(spark, values.segment(make_literal("a|"), index)) for index in range(3)
    ] == ["a", "", None]


@pytest.mark.parametrize(
    ("ranks", "kept"), [([2, None, 1, 2], [0, 3]), ([None, None], [0, 1])]
)
def test_filter_by_max_keeps_ties(spark, ranks, kept):
    rank_array = lit(ranks).cast("array<int>")
    records = transform(
        rank_array, lambda rank, pos: struct(rank.alias("rank"), pos.alias("pos"))
    )
    assert evaluate(spark, values.filter_by_max(records, "rank")["pos"]) == kept


def test_business_day_rolls_over_at_local_midnight(spark):
    def get_business_day(timestamp, zone=times.SHOP_TIMEZONE):
        return evaluate(spark, times.business_day(make_literal(timestamp), zone))

    assert get_business_day(datetime(2024, 1, 10, 2, 59, 59, 500000)) == date(
        2024, 1, 9
    )
    assert get_business_day(datetime(2024, 1, 10, 3)) == date(2024, 1, 10)
    assert get_business_day(datetime(2024, 7, 1, 22, 30), "Europe/Berlin") == date(
        2024, 7, 2
    )


@pytest.mark.parametrize(("zone", "hours"), [("-03:00", -3), ("Asia/Tokyo", 9)])
def test_local_now(zone, hours):
    expected = datetime.now(UTC).replace(tzinfo=None) + timedelta(hours=hours)
    assert abs(times.local_now(zone) - expected) < timedelta(minutes=1)


def test_last_batch_is_clamped_to_range_end(spark):
    week = DayRange.lookback(date(2024, 1, 8), 7)
    bounds = [
        tuple(
            evaluate(spark, bound).day
            for bound in week.batch_bounds(3, make_literal(day))
        )
        for day in week.days()
    ]
    assert bounds == [(1, 3)] * 3 + [(4, 6)] * 3 + [(7, 7)]


def test_ranges_and_batches_cannot_be_empty():
    with pytest.raises(ValueError):
        DayRange.lookback(date(2024, 1, 8), 0)
    with pytest.raises(ValueError):
        DayRange.single(date(2024, 1, 8)).batch_bounds(0)
