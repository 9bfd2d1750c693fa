"""Column expressions for kit assembly capacity and sellable quantity under the selling rules.

The capacity expressions expect a recipe row joined with its stock: ``base_quantity``, plus the name, ``_need``
and ``_stock`` columns for each of ``mount_1`` to ``mount_3``, ``backup_1`` and ``backup_2``.

All are monotonically non-decreasing in stock, so plans can pre-aggregate each part to its maximum (or
minimum) stock before joining, instead of evaluating every combination of stock rows.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from kitstock.functions.numbers import round_down
from kitstock.functions.parts import is_branded, is_variant
from kitstock.functions.text import collated, fold, contains_any
from kitstock.rules import Rules
from kitstock.schemas import BACKUP_BY_MOUNT, MOUNTS


def part_capacity(role: str, default: float) -> Column:
    """Return how many whole kits a role's stock supports, or ``default`` if its required quantity is not positive."""
    required_quantity = F.col(f"{role}_need")
    return F.when(
        required_quantity > 0,
        round_down(F.try_divide(f"{role}_stock", required_quantity)),
    ).otherwise(default)


def slot_capacity(mount: str, rules: Rules, backups: bool = True) -> Column:
    """Return the combined kit capacity of a mount and its backup.

    A single kit never mixes the two, so each is rounded down separately. A backup that is the same part as
    the mount adds no capacity.
    """
    capacity = part_capacity(mount, rules.unused_slot_capacity)
    backup = BACKUP_BY_MOUNT.get(mount)
    if not (backups and backup):
        return capacity
    key_fn = collated if rules.exact_collation else fold
    return capacity + F.when(key_fn(backup) == key_fn(mount), 0.0).otherwise(
        part_capacity(backup, 0.0)
    )


def kit_capacity(rules: Rules, backups: bool = True) -> Column:
    """Return the minimum capacity across the base and the three slots. Oversold stock stays negative."""
    return F.least(
        "base_quantity", *[slot_capacity(mount, rules, backups) for mount in MOUNTS]
    )


def is_on_hold(key: Column, rules: Rules) -> Column:
    return contains_any(key, rules.hold_tokens)


def apply_hold(key: Column, quantity: Column, rules: Rules) -> Column:
    """Set the quantity to 0 for kits that are on hold."""
    return F.when(is_on_hold(key, rules), 0.0).otherwise(quantity)


def apply_withholding(key: Column, quantity: Column, rules: Rules) -> Column:
    """Set the quantity to 0 for bases that are only sold assembled."""
    is_withheld = (
        is_branded(key, rules)
        & ~is_variant(key, rules)
        & contains_any(key, rules.withheld_tokens)
    )
    return F.when(is_withheld, 0.0).otherwise(quantity)


def apply_cap(key: Column, quantity: Column, rules: Rules) -> Column:
    """Limit the quantity to ``rules.variant_cap`` for assembled variants of capped parts."""
    variants = [
        token + rules.variant_separator + rules.variant_marker
        for token in rules.capped_tokens
    ]
    return F.when(
        contains_any(key, variants), F.least(quantity, F.lit(rules.variant_cap))
    ).otherwise(quantity)


def sellable_quantity(key: Column, quantity: Column, rules: Rules) -> Column:
    """Return a part's sellable quantity, given its normalized, untrimmed name."""
    return apply_withholding(key, apply_cap(key, quantity, rules), rules)
