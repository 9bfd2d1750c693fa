"""Tests for cost and stock valuation jobs, using small synthetic tables and hand-calculated results."""

from kitstock.jobs import valuation
from tests import worked_example
from tests.support import assert_rows_equal, write_source


def test_kit_cost_rollup_compares_assembled_and_component_costs(spark, tmp_path):
    recipes = [
        ("gen-2", 146, "MNT-A", 2, "MNT-B", 2, "MNT-C", 0, "MNT-N", 1),
        ("NOPE", 5, "MNT-C", 1, None, 1),
    ]
    source = write_source(tmp_path, products=worked_example.PRODUCTS, recipes=recipes)
    assert_rows_equal(
        valuation.kit_cost_rollup(spark, source),
        [("gen-2", 146, 0, 73, 2), ("NOPE", 5, 3, None, None)],
    )


def test_stock_valuation_rolls_up_by_location_territory_and_total(spark, tmp_path):
    source = write_source(
        tmp_path,
        products=[("A", "2"), ("a", "3")],
        inventory=[
            ("A", "L1", 2, 1),
            ("a", "L2", 1, 1),
            ("B", "L2", 4, 1),
            ("B", "L3", 1, 1),
            ("A", "L3", -5, 1),
        ],
        stock_locations=[("L1", "", "north"), ("L2", "", "north")],
    )
    expected = [
        ("location", "north", "L1", 1, 2, 0, 6),
        ("location", "north", "L2", 2, 5, 4, 3),
        ("location", "unknown", "L3", 1, 1, 1, 0),
        ("territory", "north", None, 2, 7, 4, 9),
        ("territory", "unknown", None, 1, 1, 1, 0),
        ("total", None, None, 2, 8, 5, 9),
    ]
    assert_rows_equal(valuation.stock_valuation_rollup(spark, source), expected)


def test_abc_class_thresholds_are_inclusive_at_80_and_95_percent(spark, tmp_path):
    units_by_item = {"P": 25, "Q": 15, "R": 5, "S": 2.5, "T": 2.5, "EMPTY": 0}
    inventory = [
        (item, "L", quantity, 1)
        for item, quantity in [*units_by_item.items(), ("UNPRICED", 99)]
    ]
    source = write_source(
        tmp_path, products=[(item, "2") for item in units_by_item], inventory=inventory
    )
    expected = [
        ("P", 25, 50, 1, 0.5, "A"),
        ("Q", 15, 30, 2, 0.8, "A"),
        ("R", 5, 10, 3, 0.9, "B"),
        ("S", 2.5, 5, 4, 0.95, "B"),
        ("T", 2.5, 5, 5, 1, "C"),
    ]
    assert_rows_equal(valuation.stock_abc_classes(spark, source), expected)
