"""Check the kit and mount reports against hand-computed results for the synthetic shop dataset."""

from kitstock.jobs import kits
from tests.support import assert_rows_equal


def test_kit_bottlenecks_reports_each_constraint_type(spark, shop):
    expected = [
        ("BIL47-100001_cc1", 5, "slot_1", 3),
        ("BIL47-100001_cc2", 5, "slot_1", 3),
        ("BIL46-206084_cc1", 6, "slot_1", 6),
        ("BIL47-100002_cc1", 999, "slot_1", 999),
        ("BIL47-100003_cc1", -1, "slot_3", -1),
        ("BIL47-100004_cc1", 2, "slot_2", 0),
        ("BIL47-999999999_cc1", 0, "hold", 0),
        ("BIL47-100002", 0, "base", 0),
    ]
    assert_rows_equal(kits.kit_bottlenecks(spark, shop), expected)


def test_kits_without_recipe(spark, shop):
    expected = [
        ("BIL47-100002_cc1", "BIL47-100002", 999, 1),
        ("BIL47-999999999_cc1", "BIL47-999999999", 0, 1),
        ("BIL47-100002", "", 0, 1),
    ]
    assert_rows_equal(kits.kits_without_recipe(spark, shop), expected)


def test_mount_purchase_needs(spark, shop):
    expected = [
        ("MNT-A", 1, 20, 7, 13),
        ("MNT-C", 2, 19, 6, 13),
        ("MNT-N", 1, 10, -1, 11),
    ]
    assert_rows_equal(kits.mount_purchase_needs(spark, shop), expected)


def test_base_is_not_overcommitted_when_demand_equals_stock(spark, shop):
    assert_rows_equal(
        kits.shared_stock_overcommitment(spark, shop),
        [("MNT-A", 2, 20, 7, 13), ("MNT-C", 3, 16, 6, 10)],
    )
