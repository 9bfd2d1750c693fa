from collections import Counter

from kitstock import DEFAULT_RULES, Rules
from kitstock.jobs import stages, stock_lists
from kitstock.plans.stock_lists import find_part, rank_by_name, filter_by_part_tokens
from kitstock.sources.store import Store
from tests import worked_example
from tests.support import (
    assert_rows_equal,
    get_data_folder,
    get_executed_plan,
    make_dataframe,
    collect_rows,
    run_sql,
    scratch_tables,
)

SORTED_NAMES = [
    "a",
    "a\t",
    "a ",
    "a_",
    "a-",
    "a,",
    "a.",
    'a"',
    "a/",
    "a10",
    "a9",
    "aÉ",
    "az",
    "a前",
    "B",
]


def test_rank_by_name_uses_collation_order_and_ties_equal_names(spark):
    names_df = make_dataframe(
        spark, list(zip(["Á", "a", *reversed(SORTED_NAMES)])), "name string"
    )
    ranked = [tuple(row) for row in rank_by_name(names_df).collect()]
    assert sorted(ranked[:3]) == [(1, "a"), (1, "a"), (1, "Á")]
    assert ranked[3:] == list(enumerate(SORTED_NAMES[1:], start=4))


def test_filter_by_part_tokens_returns_rows_in_collation_order(spark):
    names_df = make_dataframe(spark, list(zip(reversed(SORTED_NAMES))), "name string")
    assert [
        row.name for row in filter_by_part_tokens(names_df, ["A", "9"]).collect()
    ] == SORTED_NAMES[:-1]


def test_rank_by_name_preserves_duplicates_across_chunks(spark, monkeypatch):
    monkeypatch.setattr("kitstock.plans.stock_lists.COPIES_PER_PIECE", 3)
    names_df = make_dataframe(spark, list(zip("b" * 7 + "a" * 6)), "name string")
    assert [tuple(row) for row in rank_by_name(names_df).collect()] == [
        (1, "a")
    ] * 6 + [(7, "b")] * 7


def test_audit_part_lookup_materializes_only_relevant_rows(spark):
    with scratch_tables() as scratch_sizes:
        match_count = stock_lists.audit_part_lookup(
            spark, get_data_folder("sf0.1")
        ).count()
    assert 0 < sum(scratch_sizes) < 5 * match_count


def test_audit_part_lookup_matches_filtered_inventory_with_declared_widths(
    spark, odd_source
):
    rules = Rules(declared_widths=True)
    tokens = ["46-", "MNT"]
    inventory_df = stages.sellable_inventory(spark, odd_source, rules)
    assert_rows_equal(
        stock_lists.audit_part_lookup(spark, odd_source, rules, tokens),
        filter_by_part_tokens(inventory_df, tokens),
    )


def test_find_part_uses_predicate_pushdown(spark, shop, tmp_path):
    stock_lists.keyed_table_write(spark, shop, str(tmp_path))
    matches_df = find_part(
        Store(spark, str(tmp_path)).read("sellable_inventory"), "gén 2", DEFAULT_RULES
    )
    assert_rows_equal(matches_df, [("GEN-2", 3, 8, "GEN2"), ("GEN-2", 4, 8, "GEN2")])
    assert "EqualTo(lookup_key,gen2)" in get_executed_plan(matches_df)


def test_preview_returns_up_to_1000_complete_listings(spark, shop):
    source = get_data_folder("sf0.01")
    preview = Counter(collect_rows(stock_lists.limit_preview(spark, source)))
    assert preview.total() == 1000
    assert preview <= Counter(collect_rows(run_sql(source, "SELECT * FROM listings")))
    assert stock_lists.limit_preview(spark, shop).count() == len(
        worked_example.LISTINGS
    )
