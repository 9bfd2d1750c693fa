"""Tests for the data quality checks, using small synthetic tables with manually listed violations."""

from kitstock.jobs import quality
from tests.support import assert_rows_equal, write_source


def test_input_validation_reports_violations_of_every_rule(spark, tmp_path):
    source = write_source(
        tmp_path,
        inventory=[(" ", "L", None, None), ("A\t", "L", -1, 1), ("A", "L", 0, 0)],
        products=[
            (None, "1"),
            (" " + "x" * 75, " 2.5 "),
            ("x" * 75, "$5"),
            ("A", None),
        ],
        listings=[("", "", None), ("s" * 61, "", " A.1"), *[("s" * 60, "", "A.1")] * 3],
    )
    rules_violated_once = {
        ("inventory", 3): [
            "missing_name",
            "padded_name",
            "null_quantity",
            "negative_quantity",
            "null_flag",
        ],
        ("products", 4): ["missing_name", "padded_name", "long_name"],
        ("listings", 5): ["missing_sku", "long_sku", "missing_code", "padded_code"],
    }
    expected = [
        (table, rule, 1, row_count)
        for (table, row_count), rules in rules_violated_once.items()
        for rule in rules
    ]
    assert_rows_equal(
        quality.input_validation(spark, source),
        [*expected, ("products", "bad_cost", 2, 4)],
    )


def test_recipe_validation_reports_every_issue_type(spark, tmp_path):
    recipes = [("B", 1, "M", 1, "X", 0, "", 2, "m", 1), ("b", 1), (None, 1)]
    expected = [
        ("B", "base_part", "repeated_base"),
        ("b", "base_part", "repeated_base"),
        (None, "base_part", "missing_base"),
        ("B", "mount_2", "unknown_part"),
        ("B", "mount_2", "part_without_need"),
        ("B", "mount_3", "need_without_part"),
        ("B", "backup_1", "backup_is_mount"),
    ]
    source = write_source(tmp_path, products=[("B",), ("M",)], recipes=recipes)
    assert_rows_equal(quality.recipe_validation(spark, source), expected)


def test_reports_malformed_codes_and_slot_mismatches(spark, tmp_path):
    listings = [
        ("ok", "", "A.2  é.1 a.1", "E", "a"),
        ("zero", "", "A.0", "A"),
        ("null", ""),
    ]
    source = write_source(
        tmp_path, listings=[*listings, *[("off", "", "A.1 B.1 C.1", "A", "D")] * 2]
    )
    expected = [
        ("zero", "A.0", "malformed_code", None, None),
        ("null", None, "malformed_code", None, None),
    ]
    expected += [("off", "A.1 B.1 C.1", "mismatch", 2, 1)] * 2
    assert_rows_equal(quality.listing_slot_mismatches(spark, source), expected)


def test_reports_spelling_variants_and_key_collisions(spark, tmp_path):
    products = list(zip(["É-1", "e-1", "e 1", "B-1", "B-1"]))
    source = write_source(
        tmp_path, products=products, inventory=[("E-1", "L", 1, 0), ("E-1", "L", 1, 1)]
    )
    assert_rows_equal(
        quality.name_spelling_groups(spark, source),
        [("E-1", ["E-1", "e-1", "É-1"], 2, 2)],
    )
    assert_rows_equal(
        quality.common_part_collisions(spark, source),
        [("e1", 2, ["e 1", "e-1", "É-1"])],
    )


def test_counts_part_usage_in_listings_and_recipes(spark, tmp_path):
    listings = [("S", "", "", "M", "m"), ("s", "", "", "M"), (None, "", "", "M")]
    recipes = [
        ("B", 1, "m", 1, "", 0, "", 0, "X", 0),
        ("C", 1, "X", 1),
        ("c", 1, "X", 1),
    ]
    source = write_source(tmp_path, listings=listings, recipes=recipes)
    assert_rows_equal(
        quality.part_where_used(spark, source), [("M", 4, 1, 1, 0), ("X", 0, 0, 1, 1)]
    )


def test_reports_orphan_stock_in_worked_example(spark, shop):
    expected = [
        ("BIL47-100001_CC9", "legacy_part", 1, 50),
        ("ORPHAN", "no_product", 1, 11),
        ("", "no_product", 1, 2),
    ]
    assert_rows_equal(quality.orphan_stock(spark, shop), expected)


def test_reconciliation_reports_every_mismatch_status(spark, tmp_path):
    inventory = [
        ("A", "L1", 2, 1),
        ("a", "L1", 3, 1),
        ("B", "L1", 0, 1),
        ("C", "L1", 4, 1),
    ]
    lines = [
        ("f", line_number, text)
        for line_number, text in enumerate(
            ["Item", "A,L1,,,5", "c,L1,,,3", "A,l1,,,1"], start=1
        )
    ]
    source = write_source(tmp_path, inventory=inventory, stock_export_lines=lines)
    expected = [
        ("B", "L1", 0, None, "live_only"),
        ("C", "L1", 4, 3, "differs"),
        ("A", "l1", None, 1, "export_only"),
    ]
    assert_rows_equal(quality.stock_export_reconciliation(spark, source), expected)
