"""Tests for the offer reports, with hand-computed expected results for the example shop."""

from kitstock.jobs import channel, feed, offers
from tests import worked_example
from tests.support import assert_rows_equal, write_source


def write_example_source(folder, **extra_rows):
    tables = {
        name: [*worked_example.TABLES.get(name, []), *rows]
        for name, rows in extra_rows.items()
    }
    return write_source(folder, **worked_example.TABLES | tables)


def test_sku_conflict_audit_reports_conflicting_candidates(spark, tmp_path):
    source = write_example_source(tmp_path, listings=[("p6", "Parts", "NOPE.1")])
    assert_rows_equal(
        offers.sku_conflict_audit(spark, source),
        [("P2", 1, 0, 1500), ("P3", 1, 3, 4), ("P6", 2, 0, 7)],
    )


def test_rule_impact_reports_capped_held_and_withheld_offers(spark, shop):
    expected = [
        ("K3", "BIL46-206084_cc1", 4, 6),
        ("K6", "BIL47-999999999_cc1", 0, 8),
        ("P1", "BIL46-206084", 0, 9),
    ]
    assert_rows_equal(offers.rule_impact(spark, shop), expected)


def test_reports_every_zero_offer_reason(spark, tmp_path):
    source = write_example_source(
        tmp_path, products=[("IDLE",)], listings=[("P7", "Parts", "idle.1")]
    )
    reasons = {
        "K5": "kit_short",
        "K6": "kit_held",
        "K8": "legacy_part",
        "P1": "withheld",
        "P4": "sold_out",
        "P5": "unknown_part",
        "P7": "no_active_stock",
    }
    assert_rows_equal(
        offers.zero_offer_reasons(spark, source).select("sku", "reason"),
        list(reasons.items()),
    )


def test_reports_stock_without_single_unit_listing(spark, tmp_path):
    source = write_example_source(
        tmp_path, listings=[("B2", "Parts", "MNT-B.2", "mnt-b")]
    )
    units_by_base = {"100001": 10, "100003": 5, "100004": 20, "999999999": 8}
    expected = [
        (f"BIL47-{number}", units, False) for number, units in units_by_base.items()
    ]
    assert_rows_equal(
        offers.unlisted_stock(spark, source),
        [*expected, ("MNT-B", 5, True), ("MNT-C", 6, False)],
    )


def test_suggests_matches_for_mistyped_codes(spark, tmp_path):
    source = write_example_source(
        tmp_path, listings=[("T1", "Parts", "gen2.1"), ("T2", "Parts", "MNT-Z.1")]
    )
    expected = [
        ("gen2.1", "GEN-2", 0, 1),
        ("MNT-Z.1", "MNT-A", 1, 4),
        ("BIL47-100001_cc9.1", "BIL47-100001_cc1", 1, 2),
    ]
    assert_rows_equal(offers.unmatched_listing_suggestions(spark, source), expected)


def test_computes_bundle_and_multipack_availability(spark, tmp_path):
    listings = [
        ("B2", "", "MNT-C.2 mnt-c.2"),
        ("B3", "", "MNT-C.1 NOPE.1"),
        ("B4", "", "MNT-N.3"),
        ("B5", "", "A B"),
    ]
    bundles_df = offers.bundle_availability(
        spark, write_example_source(tmp_path, listings=listings)
    ).drop("listing_code")
    expected = [
        ("B1", 2, 0, 3),
        ("B2", 1, 0, 1),
        ("B3", 2, 1, 0),
        ("B4", 1, 0, -1),
        ("X1", 1, 0, 3),
        ("X2", 1, 0, 0),
    ]
    assert_rows_equal(bundles_df, expected)


def test_aggregates_feed_by_product_line(spark, shop):
    expected = [
        ("6112 Assembled", 6, 4, 1, 0, 1010, 4 / 6),
        ("ASSEM 6112", 1, 1, 0, 0, 5, 1),
        ("5100 Assembled", 1, 0, 0, 1, 0, 0),
        ("Parts", 5, 3, 0, 1, 1511, 0.6),
        (None, 1, 0, 0, 0, 0, 0),
    ]
    assert_rows_equal(offers.product_line_availability(spark, shop), expected)


def test_feed_delta_reports_new_changed_and_removed_offers(spark, tmp_path):
    published = [
        ("K1", 4),
        ("K2", None),
        ("k3", 4),
        *[(sku, units) for sku, _, units, _ in worked_example.EXPECTED_FEED[3:]],
    ]
    expected = [
        ("K1", "changed", 4, 5),
        ("K2", "changed", None, 5),
        ("K3", "new", None, 4),
        ("k3", "gone", 4, None),
    ]
    assert_rows_equal(
        channel.feed_delta(
            spark, write_example_source(tmp_path, channel_offers=published)
        ),
        expected,
    )


def test_escrow_stock_is_reported_but_excluded_from_offers_and_kits(spark, tmp_path):
    locations = [("L1", "", "", "store"), ("L2", "", "", "escrow")]
    source = write_example_source(
        tmp_path,
        stock_locations=locations,
        inventory=[("MNT-A", "L2", 50, 1), ("mnt-a", "L2", -5, 1)],
    )
    changed = {"P3": ("P3", "GEN-2", 3, 4), "P6": ("P6", "MNT-A", 7, 45)}
    assert_rows_equal(
        feed.channel_feed_with_escrow(spark, source),
        [changed.get(row[0], row) for row in worked_example.EXPECTED_FEED],
    )
