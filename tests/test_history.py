"""Check the update log reports against hand-computed results for short histories."""

from datetime import date

from kitstock.jobs import history
from tests import worked_example
from tests.support import assert_rows_equal, at, write_source


def make_update_log(*updates):
    """Build log rows from ``(name, location, quantity, day)`` tuples, with IDs from 1 and no logging delay."""
    return [
        (i, *state, 1, at(days=day), at(days=day))
        for i, (*state, day) in enumerate(updates, start=1)
    ]


def test_stockout_starts_only_when_all_locations_are_out_of_stock(spark, tmp_path):
    updates = make_update_log(
        ("A", "L1", 0, 1),
        ("a", "L2", -1, 2),
        ("A", "L3", 4, 3),
        ("A", "L3", 0, 4),
        ("B", "L1", 0, 1),
    )
    source = write_source(
        tmp_path,
        inventory=[("A", "L1", 5, 1), ("A", "L2", 1, 1)],
        stock_updates=updates,
    )
    expected = [
        (2, "a", at(days=2), at(days=3), 86400),
        (4, "A", at(days=4), None, None),
    ]
    assert_rows_equal(history.stockout_episodes(spark, source), expected)


def test_extreme_outlier_does_not_affect_later_daily_totals(spark, tmp_path):
    updates = make_update_log(("A", "L1", 1e18, 0), ("A", "L1", 2, 1))
    source = write_source(
        tmp_path, inventory=[("B", "L1", 0.25, 1)], stock_updates=updates
    )
    expected = [
        ("L1", date(2025, 3, 3), 1e18, 2, 0),
        ("L1", date(2025, 3, 4), 2.25, 2, 0),
    ]
    assert_rows_equal(history.daily_location_stock(spark, source), expected)


def test_audit_distinguishes_entry_error_from_large_delivery(spark, tmp_path):
    levels = {"A": [6, 500, 4], "B": [6, 500, 480]}
    updates = [
        (name, "L1", level, day)
        for name in levels
        for day, level in enumerate(levels[name])
    ]
    source = write_source(tmp_path, stock_updates=make_update_log(*updates))
    assert_rows_equal(
        history.quantity_slip_audit(spark, source),
        [(2, "A", "L1", 6, 500, 4, at(days=1), at(days=2))],
    )


def test_point_in_time_feed_ignores_later_updates(spark, tmp_path):
    updates = make_update_log(("MNT-A", "L1", 2, 1), ("MNT-A", "L1", 90, 2))
    source = write_source(tmp_path, **worked_example.TABLES, stock_updates=updates)
    feed_df = history.channel_feed_as_of(spark, source, moment=at(days=1))
    assert_rows_equal(
        feed_df.filter("sku in ('K1', 'P6')").select("sku", "quantity"),
        [("K1", 3), ("P6", 2)],
    )


def test_kit_daily_availability(spark, tmp_path):
    updates = make_update_log(("MNT-B", "L1", 0, 1), ("MNT-B", "L1", 9, 2))
    source = write_source(tmp_path, **worked_example.TABLES, stock_updates=updates)
    kits_df = history.kit_daily_availability(spark, source).filter(
        "part rlike '10000[134]_cc1'"
    )
    expected = [
        ("100001", 2, 3, 6, 4.5),
        ("100003", 0, -1, -1, -1),
        ("100004", 1, 0, 4, 2),
    ]
    assert_rows_equal(
        kits_df, [(f"BIL47-{number}_cc1", *metrics) for number, *metrics in expected]
    )


def test_days_of_cover_and_idle_stock_use_four_week_lookback(spark, tmp_path):
    early_updates = [
        ("A", "L1", 20, 0),
        ("A", "L1", 15, 2),
        ("C", "L1", 9, 0),
        ("C", "L1", 4, 2),
    ]
    updates = make_update_log(
        *early_updates, ("a", "L1", 8, 3), ("B", "L1", 1, 29), ("B", "L1", -2, 30)
    )
    inventory = [("A", "L1", 99, 1), ("A", "L2", 6, 1), ("D", "L1", 1, 1)]
    source = write_source(
        tmp_path, inventory=inventory, stock_updates=updates, products=[("c", "2.5")]
    )
    assert_rows_equal(
        history.days_of_cover(spark, source), [("a", 7, 14, 56), ("B", 3, -2, 0)]
    )
    assert_rows_equal(history.idle_stock(spark, source), [("C", 4, 10), ("D", 1, None)])


def test_stock_aging_consumes_lots_in_fifo_order(spark, tmp_path):
    updates = make_update_log(
        ("a", "L", 9, 1),
        ("a", "L", 6, 2),
        ("a", "L", 8, 3),
        ("B", "L", -4, 4),
        ("B", "L", 1, 5),
    )
    inventory = [
        ("A", "L", 2, 1),
        ("A", "L", 2, 1),
        ("B", "L", 7, 1),
        (None, None, 3, 1),
    ]
    lots = [
        ("A", "L", None, 0, 1),
        ("A", "L", 1, 1, 5),
        ("A", "L", 3, 3, 2),
        ("B", "L", 5, 5, 1),
        ("", "", None, 0, 3),
    ]
    aging_df = history.stock_aging(
        spark, write_source(tmp_path, inventory=inventory, stock_updates=updates * 2)
    )
    assert_rows_equal(
        aging_df, [(*lot, at(days=day), units, 5 - day) for *lot, day, units in lots]
    )


def test_phantom_stock_ends_when_stockout_is_logged_or_item_is_restocked(
    spark, tmp_path
):
    # (stock level, hour changed, hour logged). The last two updates arrive out of order.
    levels = [
        (0, 1, 3),
        (4, 5, 5),
        (0, 6, 20),
        (0, 7, 21),
        (2, 8, 8),
        (0, 31, 31),
        (0, 30, 40),
    ]
    updates = [
        (i, "a", "L", level, 1, at(hours=changed), at(hours=logged))
        for i, (level, changed, logged) in enumerate(levels, start=1)
    ]
    source = write_source(
        tmp_path, inventory=[("A", "L", 1, 1)], stock_updates=updates * 2
    )
    periods = [(1, 1, 3), (3, 6, 8), (7, 30, 31)]
    expected = [
        (update_id, "a", "L", at(hours=start), at(hours=end), 3600 * (end - start))
        for update_id, start, end in periods
    ]
    assert_rows_equal(history.phantom_stock_periods(spark, source), expected)
