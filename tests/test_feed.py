"""Check the feed against hand-computed results and properties that must hold for any input."""

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kitstock import Rules
from kitstock.jobs import feed, offers, stages, stock_lists
from kitstock.plans.availability import Availability
from kitstock.plans.stages import build_with_dependencies
from kitstock.schemas import TABLES
from kitstock.sources.inputs import Inputs, MissingInput
from kitstock.sources.store import Store
from tests import worked_example
from tests.odd_tables import generate_edge_case_tables
from tests.support import assert_rows_equal, make_dataframe, collect_rows

given_any_seed = given(seed=st.integers(min_value=2, max_value=10**6))
few_examples = settings(max_examples=2, deadline=None, derandomize=True, database=None)


def make_source(spark, **tables):
    return {
        name: make_dataframe(spark, tables.get(name, []), TABLES[name])
        for name in worked_example.TABLES
    }


def build_feed(spark, rules=Rules(), **tables):
    return Availability.of(Inputs(spark, make_source(spark, **tables)), rules).feed


def get_offer_quantities(spark, rules=Rules(), **tables):
    return {
        sku and sku.upper(): quantity
        for sku, _, quantity, _ in collect_rows(build_feed(spark, rules, **tables))
    }


def test_buildable_kits_match_worked_example(spark, shop):
    kits_df = stages.kit_buildable(spark, shop).select(
        "part", "assembled_cost", "buildable"
    )
    assert_rows_equal(kits_df, worked_example.EXPECTED_BUILDABLE)


def test_cost_audit_reports_blank_and_unparseable_costs_but_not_nulls(spark, shop):
    zero_cost_kits = [
        (part,) for part, cost, _ in worked_example.EXPECTED_BUILDABLE if cost == 0
    ]
    assert_rows_equal(
        stock_lists.audit_missing_cost(spark, shop).select("name"),
        [("MNT-C",), ("MNT-N",), *zero_cost_kits],
    )


def test_publishing_is_idempotent(spark, shop, tmp_path):
    for _ in range(2):
        assert_rows_equal(
            feed.channel_feed(spark, shop, str(tmp_path)), worked_example.EXPECTED_FEED
        )
    store = Store(spark, str(tmp_path))
    assert store.folder.names() == ["channel_feed", "sku_inventory"]
    assert_rows_equal(store.read("channel_feed"), worked_example.EXPECTED_FEED)
    assert store.read("sku_inventory").count() == len(worked_example.EXPECTED_FEED)


def test_missing_required_column_fails_before_writing(spark, tmp_path):
    source = make_source(spark, **worked_example.TABLES)
    source["recipes"] = source["recipes"].drop("mount_2_need")
    with pytest.raises(MissingInput, match="recipes.*mount_2_need"):
        feed.channel_feed(spark, source, str(tmp_path))
    assert not list(tmp_path.iterdir())


def test_descriptive_columns_are_optional_and_types_are_cast(spark):
    inputs = Inputs(
        spark, {"products": make_dataframe(spark, [("A", 5)], "NAME string, cost int")}
    )
    assert_rows_equal(inputs["products"], [("A", "5", None, None, None)])
    with pytest.raises(MissingInput, match="inventory"):
        inputs["inventory"]


def test_rule_values_are_configurable(spark):
    rules = Rules(
        hold_tokens=["47-100004"],
        variant_cap=1,
        unused_slot_capacity=50,
        withheld_tokens=[],
    )
    quantities = get_offer_quantities(spark, rules, **worked_example.TABLES)
    assert [quantities[sku] for sku in ("K3", "K4", "K6", "K7", "P1")] == [
        1,
        50,
        8,
        0,
        9,
    ]


def test_base_with_leading_space_is_not_withheld(spark):
    name = " BIL46-206084"
    tables = {
        "products": [(name,)],
        "inventory": [(name, "L1", 9, 1)],
        "listings": [("S", "", "BIL46-206084.1")],
    }
    assert_rows_equal(build_feed(spark, **tables), [("S", "BIL46-206084", 9, 0)])


def test_declared_widths_reduce_precision_and_truncate_names(spark):
    long_name = "N" * 80
    tables = {
        "products": [("BIG",), (long_name,), ("X46-1",), ("M",)],
        "inventory": [
            ("BIG", "L", 16777217, 1),
            (long_name, "L", 3, 1),
            ("X46-1", "L", 50, 1),
            ("M", "L", 1, 1),
        ],
        "recipes": [("X46-1", 1, "M", 0.1)],
        "listings": [
            ("A", "", "BIG.1"),
            ("B", "", f"{long_name}.1"),
            ("C", "assem 6112", "X46-1_a.1", "X46-1_a"),
        ],
    }
    assert get_offer_quantities(spark, **tables) == {"A": 16777217, "B": 3, "C": 10}
    assert get_offer_quantities(spark, Rules(declared_widths=True), **tables) == {
        "A": 16777216,
        "B": 0,
        "C": 9,
    }


def test_declared_widths_truncate_each_unicode_form_independently(spark):
    max_length_name = "\u00c9" + "N" * 74
    overlong_name = "E\u0301" + "N" * 74
    listings = [
        ("WHOLE", "", f"{max_length_name}.1"),
        ("CUT", "", f"{max_length_name[:-1]}.1"),
    ]
    tables = {
        "products": [(max_length_name,), (overlong_name,)],
        "inventory": [(max_length_name, "L", 3, 1)],
        "listings": listings,
    }
    assert get_offer_quantities(spark, Rules(declared_widths=True), **tables) == {
        "WHOLE": 3,
        "CUT": 3,
    }


def test_exact_collation_broadens_all_key_matching(spark):
    decomposed = "\u1112\u1161\u11ab"
    tables = {
        "products": [("Straße",), ("Œ46-1",), ("Mæ",), ("한",), ("A-1",)],
        "inventory": [
            ("STRASSE", "L", 3, 1),
            ("OE46-1", "L", 50, 1),
            ("MAE", "L", 8, 1),
            (decomposed, "L", 2, 1),
        ],
        # The backup collates equal to the primary mount, so it adds no stock.
        "recipes": [("oe46-1", 1, "ｍａｅ", 2, "", 0, "", 0, "MÆ", 2)],
        "listings": [
            *[
                ("ß", "", "strasse.1"),
                ("SS", "", "other.1"),
                ("H", "", "한.1"),
                ("H ", "", "A1.1"),
            ],
            ("K", "assem 6112", "oe46-1_a.1", "œ46-1_a", "OE46-1_A"),
        ],
    }
    expected = [("ß", "Straße", 3), ("H", "한", 2), ("H ", "", 0), ("K", "OE46-1_A", 4)]
    feed_df = feed.channel_feed_exact_collation(spark, make_source(spark, **tables))
    assert_rows_equal(feed_df.drop("escrow_quantity"), expected)
    assert set(get_offer_quantities(spark, **tables).values()) == {0}


def test_exact_collation_matches_default_feed_when_collations_agree(
    spark, shop, odd_source
):
    assert_rows_equal(
        feed.channel_feed_exact_collation(spark, odd_source),
        feed.channel_feed(spark, odd_source),
    )
    for job in (offers.rule_impact, stages.stock_levels):
        with pytest.raises(ValueError, match="exact_collation"):
            job(spark, shop, rules=Rules(exact_collation=True))


def test_fixed_output_paths_contain_only_latest_completed_run(
    spark, shop, odd_source, tmp_path
):
    feed.feed_publish(spark, odd_source, str(tmp_path))
    unrelated_file = tmp_path / "channel_feed" / "_somebodys_notes"
    unrelated_file.write_text("not the job's")
    feed.publish_feed(spark, shop, str(tmp_path))
    assert sorted(path.name for path in tmp_path.iterdir()) == [
        "channel_feed",
        "sku_inventory",
    ]
    assert unrelated_file.exists()
    assert_rows_equal(
        pq.read_table(tmp_path / "channel_feed"), worked_example.EXPECTED_FEED
    )
    skus = pq.read_table(
        tmp_path / "sku_inventory", columns=["sku", "name", "quantity"]
    )
    assert_rows_equal(skus, [row[:3] for row in worked_example.EXPECTED_FEED])


@pytest.mark.parametrize(
    "rules",
    [Rules(), Rules(sum_locations=True, declared_widths=True)],
    ids=["plain", "changed"],
)
def test_preaggregated_feed_matches_ten_stage_pipeline(spark, odd_source, rules):
    inputs = Inputs(spark, odd_source)
    assert_rows_equal(
        Availability.of(inputs, rules).feed,
        build_with_dependencies("channel_feed", inputs, rules),
    )


@few_examples
@given_any_seed
def test_feed_is_invariant_to_duplicates_and_row_order(spark, seed):
    tables = generate_edge_case_tables(seed)
    with_duplicates = {name: rows[::-1] + rows[::3] for name, rows in tables.items()}
    assert_rows_equal(build_feed(spark, **with_duplicates), build_feed(spark, **tables))


@few_examples
@given_any_seed
def test_increasing_stock_never_decreases_offer_quantity(spark, seed):
    tables = generate_edge_case_tables(seed)
    restocked = [
        (*key, (units or 0) + i % 4, flag)
        for i, (*key, units, flag) in enumerate(tables["inventory"])
    ]
    before = get_offer_quantities(spark, **tables)
    after = get_offer_quantities(spark, **{**tables, "inventory": restocked})
    assert before.keys() == after.keys()
    assert all(after[sku] >= before[sku] for sku in before)
