"""Incrementally maintain a stored feed by recomputing only the SKUs affected by stock updates."""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from kitstock.folders import scratch_scope
from kitstock.functions.numbers import null_to_zero
from kitstock.functions.quantities import apply_hold
from kitstock.functions.text import ColumnOrName, fold, null_to_empty
from kitstock.operators.grouping import distinct_spellings, first_per_key
from kitstock.operators.joins import join_on
from kitstock.operators.key_filter import KeyFilter, bucket_of
from kitstock.operators.lineage import materialize
from kitstock.plans import shelves, stages
from kitstock.plans.availability import Availability
from kitstock.plans.shelves import SHELF, STATE_COLUMNS
from kitstock.rules import Rules
from kitstock.schemas import RECIPE_PARTS, ROLES
from kitstock.session import shuffle_partitions
from kitstock.sources.inputs import Inputs
from kitstock.sources.store import MAX_MERGES, FileFormat, Store

FEED_TABLE = "current_feed"
STOCK_TABLE = "feed_stock"
INDEX_TABLE = "feed_index"

_BUCKETS_MARKER = "_FEED_BUCKETS"
_BUCKETED_FORMAT = FileFormat(
    write_options={"partitionBy": "bucket", "compression": "zstd"}
)

# Layer number for rows that have not been written yet; it sorts after all stored layers.
_NEW_LAYER = MAX_MERGES + 1


class IncrementalFeed:
    """Maintain the stock state and feed in one store. Changes other than stock require :meth:`recompute`.

    Matching listings to products and kits does not depend on stock, so these *offers* are computed once and
    indexed. Each update is traced downstream to the SKUs it can affect: through the recipes that use the item,
    to the offers of the item and of those kits. The upstream dependencies of these SKUs are then resolved, and
    the feed is computed over only that subset, so the stored feed always equals a full rebuild.

    The stock, feed and index tables are bucketed by a hash of their trimmed lookup key. The bucket count is the
    session's number of shuffle partitions when the feed was first opened. Each lookup reads only the buckets of
    its keys and filters during the scan, so a batch shuffles only the affected rows rather than whole tables.
    The few false positives from a key filter are processed like any other row and come out unchanged.
    """

    def __init__(self, inputs: Inputs, store: Store, rules: Rules) -> None:
        if rules.declared_widths:
            raise ValueError(
                "Updates cannot be traced through cut names; rebuild the feed instead"
            )
        rules.require_folded_keys()
        self._products = inputs["products"]
        self._listings = inputs["listings"]
        self._recipes = inputs["recipes"]
        self._store = store
        self._rules = rules

    def open(self, get_initial_state: Callable[[], DataFrame]) -> None:
        """If no feed is stored, write the initial state (as returned by ``shelves.stock_state``) and its feed."""
        if not self._store.exists(INDEX_TABLE):
            self._store.replace(
                STOCK_TABLE,
                self._stock_in_buckets(get_initial_state()),
                _BUCKETED_FORMAT,
            )
            self.recompute()
        elif "has_rivals" not in self._store.read(INDEX_TABLE).columns:
            # The index was written by an older version that did not store offers.
            self.recompute()

    def recompute(self) -> None:
        """Rebuild the full feed from the stored stock. Call after products, listings, recipes or rules change."""
        active_stock = stages.active_inventory(self._store.read(STOCK_TABLE))
        availability = Availability(
            active_stock, self._products, self._listings, self._recipes, self._rules
        )
        change_defaults = {"old_quantity": F.col("quantity"), "changed_from": F.lit("")}
        with scratch_scope():
            offers = self._offers(availability.variants)
            feed = self._feed_of(
                offers, active_stock, self._products, self._recipes
            ).drop("has_rivals")
            self._store.replace(
                FEED_TABLE,
                self._feed_in_buckets(feed).withColumns(change_defaults),
                _BUCKETED_FORMAT,
            )
            self._store.replace(INDEX_TABLE, self._index(offers), _BUCKETED_FORMAT)

    def apply(self, updates: DataFrame) -> DataFrame:
        """Apply a batch of updates and return the SKUs whose quantity changed, with old and new quantities.

        The stock table is written last, so if the job fails earlier, retrying the batch finds the same changes.
        Each feed row records the prior stock version in ``changed_from``, so that the retry reports them all.
        """
        feed = self._store.layers(FEED_TABLE)
        stock = self._store.layers(STOCK_TABLE)
        stock_version = self._store.paths(STOCK_TABLE)[-1].rpartition("/")[2]
        with scratch_scope():
            existing_stock = _filter_by_keys(
                stock, "item_key", self._keys(shelves.with_shelf(updates), "item_key")
            )
            changes = materialize(shelves.latest_new_updates(updates, existing_stock))
            changed_items = self._keys(changes, "item_key")
            if not changed_items.buckets:
                return _quantity_changes(feed.limit(0))
            index = self._store.read(INDEX_TABLE)
            skus, offers = self._offers_reached(changed_items, index)
            parts, products, recipes = self._needs_of(offers, index)
            new_stock = changes.withColumn("layer", F.lit(_NEW_LAYER))
            active_stock = self._active(
                _filter_by_keys(stock, "item_key", parts)
                .drop("bucket")
                .unionByName(new_stock)
            )
            refreshed = self._feed_of(offers, active_stock, products, recipes)

            upserts = self._feed_in_buckets(
                _select_rows_to_rewrite(
                    refreshed, _filter_by_keys(feed, "sku_key", skus), stock_version
                )
            )
            versioned_upserts = upserts.withColumn("changed_from", F.lit(stock_version))
            self._store.merge(
                FEED_TABLE, versioned_upserts, ["sku_key", "bucket"], _BUCKETED_FORMAT
            )
            self._store.merge(
                STOCK_TABLE,
                self._stock_in_buckets(changes),
                [*SHELF, "bucket"],
                _BUCKETED_FORMAT,
            )
        return _quantity_changes(
            self._store.last_written(FEED_TABLE).filter(
                F.col("changed_from") == stock_version
            )
        )

    def feed(self) -> DataFrame:
        layers = self._store.layers(FEED_TABLE).withColumn(
            "next_layer", F.lead("layer").over(_sku_layer_window())
        )
        return layers.filter("next_layer is null").select(
            "sku", "part_number", "quantity", "escrow_quantity"
        )

    def _offers(self, kits: DataFrame) -> DataFrame:
        """Left join single-unit listings to the ``name`` of each matching product or kit.

        Kit offers have a ``base_key``. ``has_rivals`` is false only if the offer is the only one for its SKU.
        The names matching a listing differ only in leading and trailing spaces, so the join fan-out is small.
        """
        products = distinct_spellings(
            stages.current_products(self._products, self._rules), "name"
        ).select("name")
        names = products.unionByName(
            kits.selectExpr("part as name", "base_key"), allowMissingColumns=True
        )
        listings = stages.single_unit_listings(self._listings, self._rules)
        matched = join_on(
            listings, names.withColumn("key", fold(F.trim("name"))), "key", how="left"
        )
        offers = materialize(matched.select("sku", "listing_code", "name", "base_key"))
        sku_hash = F.xxhash64(fold("sku"))
        duplicate_hashes = (
            offers.groupBy(sku_hash.alias("sku_hash")).count().filter("count > 1")
        )
        flagged = KeyFilter.of(duplicate_hashes, F.col("sku_hash")).flag(
            offers, sku_hash, "has_rivals"
        )
        # The listing code is only needed as a tiebreaker between offers for the same SKU.
        return flagged.withColumn(
            "listing_code", F.when(F.col("has_rivals"), F.col("listing_code"))
        )

    def _index(self, offers: DataFrame) -> DataFrame:
        """Build the index of non-stock inputs, bucketing each ``kind`` of row by its lookup key."""
        mounts = self._recipes.select(
            fold("base_part").alias("base_key"),
            F.explode(F.array(*ROLES)).alias("name"),
        )
        part_usages = mounts.dropna()
        kit_parts = self._keys(
            offers.select("base_key").dropna().union(part_usages.select(fold("name"))),
            "base_key",
        )
        dfs_by_kind = {
            "use": part_usages,
            "offer": offers.filter("name is not null"),
            "rival": offers.filter("has_rivals"),
            "recipe": self._recipes.select("base_part", *RECIPE_PARTS),
            "kit_part": kit_parts.keep(
                self._products.select("name"), F.trim(fold("name"))
            ),
        }
        bucketed_dfs = [
            df.withColumns(
                {"kind": F.lit(kind), "bucket": self._bucket(_index_key(kind))}
            )
            for kind, df in dfs_by_kind.items()
        ]
        index = reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True), bucketed_dfs
        )
        return index.hint("rebalance", "bucket")

    def _offers_reached(
        self, items: KeyFilter, index: DataFrame
    ) -> tuple[KeyFilter, DataFrame]:
        """Return the SKUs that the items' stock can affect, and all offers for those SKUs."""
        base_keys = self._keys(_lookup_index(index, "use", items), "base_key")
        affected_offers = _lookup_index(index, "offer", items.union(base_keys))
        skus = self._keys(affected_offers, fold("sku"))
        offers = affected_offers.filter("not has_rivals").unionByName(
            _lookup_index(index, "rival", skus)
        )
        return skus, offers.select(
            "sku", "listing_code", "name", "base_key", "has_rivals"
        )

    def _needs_of(
        self, offers: DataFrame, index: DataFrame
    ) -> tuple[KeyFilter, DataFrame, DataFrame]:
        """Return the stock item keys, products and recipes that the offers depend on."""
        recipes = _lookup_index(
            index,
            "recipe",
            self._keys(offers.filter("base_key is not null"), "base_key"),
        )
        mounts = recipes.select(F.explode(F.array(*ROLES)).alias("mount")).select(
            fold("mount")
        )
        parts = self._keys(
            offers.select(_index_key("offer").alias("key")).union(mounts), "key"
        )
        products = (
            offers.filter("base_key is null")
            .select("name")
            .union(_lookup_index(index, "kit_part", parts).select("name"))
        )
        return parts, products, recipes

    def _active(self, stock: DataFrame) -> DataFrame:
        """Resolve each shelf's active ``quantity`` across stock layers. Only the first layer has duplicate shelves."""
        quantity = shelves.active_quantity()
        agg_func = F.sum if self._rules.sum_locations else F.max
        current_quantity = F.when(
            F.max("layer") > 0, F.max_by(quantity, "layer")
        ).otherwise(agg_func(quantity))
        by_shelf = stock.groupBy(*SHELF).agg(current_quantity.alias("quantity"))
        return by_shelf.filter("quantity is not null").selectExpr(
            "item_key as item", "quantity"
        )

    def _feed_of(
        self,
        offers: DataFrame,
        active_stock: DataFrame,
        products: DataFrame,
        recipes: DataFrame,
    ) -> DataFrame:
        """Compute the feed rows, including ``has_rivals``, for the SKUs of the given offers."""
        rules = self._rules
        is_kit = F.isnotnull("base_key")
        kits = offers.filter(is_kit).selectExpr("name as part", "base_key")
        availability = Availability(
            active_stock, products, self._listings, recipes, rules, kits
        )
        part_stock = availability.part_stock.selectExpr(
            "key", "false as is_kit", "quantity"
        )
        supply = part_stock.union(
            availability.base_capacity.selectExpr("base_key", "true", "capacity")
        )
        offer_supply = join_on(
            offers, supply, [_index_key("offer"), is_kit], ["key", "is_kit"], how="left"
        )
        after_hold = F.when(
            is_kit, apply_hold(fold("name"), F.col("quantity"), rules)
        ).otherwise(F.col("quantity"))
        sellable = stages.sellable_inventory(
            offer_supply.withColumn("quantity", after_hold), rules
        ).withColumns(
            {
                "name": null_to_empty("name"),
                "quantity": null_to_zero("quantity"),
                "sku_key": fold("sku"),
            }
        )
        single_offer_feed = stages.channel_feed(
            sellable.filter("not has_rivals"), rules
        )
        best_offers = first_per_key(
            sellable.filter("has_rivals"), ["sku_key"], stages.offer_order()
        )
        return single_offer_feed.withColumn("has_rivals", F.lit(False)).union(
            stages.channel_feed(best_offers, rules).withColumn(
                "has_rivals", F.lit(True)
            )
        )

    def _stock_in_buckets(self, state: DataFrame) -> DataFrame:
        return shelves.with_shelf(self._in_buckets(state, "item_key")).select(
            *STATE_COLUMNS, "bucket"
        )

    def _feed_in_buckets(self, feed: DataFrame) -> DataFrame:
        return self._in_buckets(feed, fold("sku")).withColumn("sku_key", fold("sku"))

    def _in_buckets(self, df: DataFrame, key: ColumnOrName) -> DataFrame:
        """Assign buckets and rebalance by bucket for writing. Columns derived afterwards are not shuffled."""
        return df.withColumn("bucket", self._bucket(key)).hint("rebalance", "bucket")

    def _keys(self, df: DataFrame, key: ColumnOrName) -> KeyFilter:
        return KeyFilter.of(df, F.trim(key), self._buckets)

    def _bucket(self, key: ColumnOrName) -> Column:
        return bucket_of(F.trim(key), self._buckets)

    @cached_property
    def _buckets(self) -> int:
        folder = self._store.folder
        if not folder.read_note(_BUCKETS_MARKER):
            folder.write_note(
                _BUCKETS_MARKER, str(shuffle_partitions(self._store.spark))
            )
        return int(folder.read_note(_BUCKETS_MARKER))


def _index_key(kind: str) -> Column:
    """Return the lookup key for a kind of index row. Offers use the base key for kits and the name otherwise."""
    if kind == "offer":
        return F.coalesce("base_key", fold("name"))
    return fold(
        {"use": "name", "rival": "sku", "recipe": "base_part", "kit_part": "name"}[kind]
    )


def _lookup_index(index: DataFrame, kind: str, keys: KeyFilter) -> DataFrame:
    return _filter_by_keys(index.filter(F.col("kind") == kind), _index_key(kind), keys)


def _filter_by_keys(table: DataFrame, key: ColumnOrName, keys: KeyFilter) -> DataFrame:
    """Apply a key filter to a stored table, pruning partitions that cannot contain its keys."""
    return keys.keep(
        table.filter(f"bucket in ({', '.join(map(str, [-1, *keys.buckets]))})"),
        F.trim(key),
    )


def _sku_layer_window() -> WindowSpec:
    """Return a per-SKU window ordered by layer. Partitions are small, as a SKU has at most one row per layer."""
    return Window.partitionBy("sku_key").orderBy("layer")


def _select_rows_to_rewrite(
    refreshed: DataFrame, stored: DataFrame, stock_version: str
) -> DataFrame:
    """Return the refreshed feed rows that may differ from the stored rows, with their ``old_quantity``."""
    old_quantity = F.when(
        F.col("changed_from") == stock_version, F.col("old_quantity")
    ).otherwise(F.col("quantity"))
    existing = stored.select("sku_key", "layer", "quantity", old_quantity.alias("was"))
    incoming = refreshed.withColumns(
        {"sku_key": fold("sku"), "layer": F.lit(_NEW_LAYER)}
    )
    lag_columns = {"old_quantity": "was", "stored_quantity": "quantity"}
    compared = incoming.unionByName(existing, allowMissingColumns=True).withColumns(
        {
            name: F.lag(column).over(_sku_layer_window())
            for name, column in lag_columns.items()
        }
    )
    # If a SKU has multiple offers, a different one may now rank first even though the quantity is unchanged.
    to_rewrite = compared.filter(
        "has_rivals or quantity != old_quantity or quantity != stored_quantity"
    )
    return to_rewrite.filter(F.col("layer") == _NEW_LAYER).select(
        *refreshed.drop("has_rivals").columns, "old_quantity"
    )


def _quantity_changes(feed: DataFrame) -> DataFrame:
    changed = feed.filter("old_quantity != quantity")
    return changed.selectExpr(
        "sku", "part_number", "old_quantity", "quantity as new_quantity"
    )
