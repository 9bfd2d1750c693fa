"""Reports and lookups over sellable stock: sorted by name, or filtered by part number or data quality issue."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kitstock.functions.numbers import null_to_zero
from kitstock.functions.parts import common_part
from kitstock.functions.text import ColumnOrName, collated, fold, contains_any
from kitstock.operators.joins import distinct_keys, semi_join, lookup
from kitstock.operators.lineage import materialize
from kitstock.operators.ordered import OrderedGroups
from kitstock.plans import stages
from kitstock.rules import Rules
from kitstock.sources.inputs import Inputs

# Maximum number of duplicates represented by a single row during a sort.
COPIES_PER_PIECE = 4096


def rank_by_name(sellable: DataFrame) -> DataFrame:
    """Sort rows by name using Unicode collation and add ``name_rank``. Equal names share a rank.

    Kit rows are heavily duplicated, so the distinct rows are ranked and sorted before duplicates are restored.
    """
    row_counts = materialize(_count_duplicates(sellable)).withColumn(
        "sort_name", collated("name")
    )
    ranked = (
        OrderedGroups.of(row_counts, [], ["sort_name"])
        .with_rank("name_rank", weight="copies")
        .rows
    )
    chunks = _split_duplicate_counts(ranked.drop("sort_name"))
    return _explode_duplicates(chunks.orderBy("name_rank", "piece")).select(
        "name_rank", *sellable.columns
    )


def build_sellable_for_parts(
    inputs: Inputs, rules: Rules, tokens: Sequence[str]
) -> DataFrame:
    """Build a superset of the sellable stock whose name contains a token, using only the required input rows."""
    variants = stages.build_with_dependencies("kit_variants", inputs, rules)
    kits = materialize(variants.filter(contains_any(fold("part"), tokens)))
    recipes = semi_join(
        inputs["recipes"], distinct_keys(kits, fold("base_part")), fold("base_part")
    )
    parts = kits.select("base_part").unionByName(recipes, allowMissingColumns=True)
    part_keys = distinct_keys(
        parts, *stages.role_keys(fold("base_part")).values()
    ).withColumn("is_needed", F.lit(True))

    catalog = stages.apply_legacy_types(
        inputs["products"].selectExpr("name", "struct(name, cost) as row"),
        "stock_levels",
        rules,
    )
    matched = lookup(catalog, part_keys, fold("name")).filter(
        F.col("is_needed") | contains_any(fold("name"), tokens)
    )
    products = materialize(matched.select("row.*"))
    active_stock = stages.build_with_dependencies("active_inventory", inputs, rules)
    stock = semi_join(active_stock, distinct_keys(products, fold("name")), fold("item"))
    overrides = {
        "kit_variants": kits,
        "recipes": recipes,
        "products": products,
        "active_inventory": stock,
    }
    return stages.build_with_dependencies(
        "sellable_inventory", inputs, rules, **overrides
    )


def filter_by_part_tokens(sellable: DataFrame, tokens: Sequence[str]) -> DataFrame:
    """Return rows whose name contains any of the tokens, sorted by name using Unicode collation."""
    chunks = _split_duplicate_counts(
        _count_duplicates(sellable.filter(contains_any(fold("name"), tokens)))
    )
    return _explode_duplicates(chunks.orderBy(collated("name"), "piece"))


def filter_below_cost(sellable: DataFrame, threshold: float) -> DataFrame:
    """Return rows costing less than ``threshold``. Blank and unparseable costs were read as 0; nulls are excluded."""
    return sellable.filter(F.col("cost") < threshold)


def cluster_by_part(sellable: DataFrame) -> DataFrame:
    """Add ``lookup_key`` and range-partition by it, so that each output file covers one key range.

    Lookups can then skip data using Parquet statistics. Unlike hash bucketing, a range boundary can fall
    within a key, so a heavily skewed part is spread across several files.
    """
    chunks = _split_duplicate_counts(_count_duplicates(sellable)).withColumn(
        "lookup_key", fold("common_part")
    )
    return _explode_duplicates(
        chunks.repartitionByRange("lookup_key", "piece").sortWithinPartitions(
            "lookup_key"
        )
    )


def find_part(clustered: DataFrame, part: str, rules: Rules) -> DataFrame:
    """Return the stored rows for one part, ignoring hyphens, spaces, case and accents."""
    return clustered.filter(
        F.col("lookup_key") == _lookup_key(F.lit(part), rules)
    ).drop("lookup_key")


def find_parts(clustered: DataFrame, parts: DataFrame, rules: Rules) -> DataFrame:
    """Return each distinct ``part`` with its number of matching stored names and their maximum quantity.

    Files outside the requested key range are skipped, and only rows with a requested key are aggregated.
    """
    requested = (
        parts.select("part")
        .filter("part != ''")
        .withColumn("key", _lookup_key("part", rules))
    )
    min_key, max_key = requested.agg(F.min("key"), F.max("key")).first()
    in_range = clustered.filter(
        F.col("lookup_key").between(F.lit(min_key), F.lit(max_key))
    )
    matched = semi_join(in_range, distinct_keys(requested, "key"), "lookup_key")
    match_stats = matched.groupBy(F.col("lookup_key").alias("key")).agg(
        F.count_distinct(fold("name")).alias("names_found"),
        F.max("quantity").alias("quantity"),
    )
    return (
        lookup(requested.distinct(), match_stats)
        .drop("key")
        .withColumn("names_found", null_to_zero("names_found"))
    )


def _lookup_key(part: ColumnOrName, rules: Rules) -> Column:
    return fold(common_part(part, rules))


def _count_duplicates(df: DataFrame) -> DataFrame:
    return df.groupBy(*df.columns).agg(F.count("*").alias("copies"))


def _split_duplicate_counts(row_counts: DataFrame) -> DataFrame:
    """Split ``copies`` into bounded chunks. ``piece`` is a salt that lets a sort spread one key across partitions."""
    offset = F.expr(f"explode(sequence(0, copies - 1, {COPIES_PER_PIECE}))")
    chunk_columns = {
        "copies": F.expr(f"least(copies - piece, {COPIES_PER_PIECE})"),
        "piece": F.xxhash64("*"),
    }
    return row_counts.withColumn("piece", offset).withColumns(chunk_columns)


def _explode_duplicates(chunks: DataFrame) -> DataFrame:
    return chunks.withColumn("piece", F.expr("explode(sequence(1, copies))")).drop(
        "piece", "copies"
    )
