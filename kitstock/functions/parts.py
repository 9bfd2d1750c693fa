"""Column expressions for parsing and classifying part names and listing codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from kitstock.functions.text import (
    ColumnOrName,
    as_column,
    fold,
    fold_literal,
    contains_all,
    contains_any,
)
from kitstock.rules import Rules

# One space-delimited term of a listing code: a part, a dot, and a count from 1 to 999,999,999.
_TERM_PATTERN = r"(?<![^ ])[^ ]+\.(?=0*[1-9])[0-9]{1,9}(?![^ ])"
_PART_AND_COUNT_PATTERN = r"(?<![^ ])([^ ]*)\.([0-9]{1,9})(?![^ ])"


def common_part(name: ColumnOrName, rules: Rules) -> Column:
    """Normalize a part name by removing hyphens and spaces, which vary by supplier. Case is preserved."""
    return F.translate(name, rules.ignored_characters, "")


def base_part(kit: ColumnOrName, rules: Rules) -> Column:
    """Return the text before the first separator, or ``''`` if the kit name has none."""
    return F.left(kit, F.instr(kit, rules.variant_separator) - 1)


def is_branded(key: Column, rules: Rules) -> Column:
    return key.startswith(fold_literal(rules.brand_prefix))


def is_variant(key: Column, rules: Rules) -> Column:
    return key.contains(fold_literal(rules.variant_marker))


def is_legacy(key: Column, rules: Rules) -> Column:
    """Return whether a normalized product name identifies a legacy kit, which was stocked pre-assembled."""
    return is_branded(key, rules) & is_variant(key, rules)


def is_kit(key: Column, rules: Rules) -> Column:
    """Return whether a normalized slot value belongs to an assemble-to-order family."""
    return contains_any(key, rules.family_tokens)


def is_assembled_line(product_line: ColumnOrName, rules: Rules) -> Column:
    return contains_all(fold(product_line), rules.line_keywords)


def is_single_unit(code: ColumnOrName, rules: Rules) -> Column:
    """Return whether a listing code represents one unit of one part, rather than a multi-pack or bundle."""
    code = as_column(code)
    return code.endswith(rules.unit_suffix) & ~code.contains(" ")


def extract_listed_part(code: ColumnOrName, rules: Rules) -> Column:
    """Extract the part name from a single-unit listing code."""
    return F.left(code, F.length(code) - len(rules.unit_suffix))


def is_well_formed(code: ColumnOrName) -> Column:
    """Return whether a listing code consists solely of one or more ``<part>.<count>`` terms. Never null."""
    has_only_terms = F.trim(F.regexp_replace(code, _TERM_PATTERN, "")) == ""
    return F.coalesce((F.trim(code) != "") & has_only_terms, F.lit(False))


def term_keys(code: ColumnOrName) -> Column:
    """Extract the normalized part names from a well-formed code, in order."""
    return F.regexp_extract_all(fold(code), F.lit(_PART_AND_COUNT_PATTERN), 1)


def term_counts(code: ColumnOrName) -> Column:
    """Extract the counts from a well-formed code, in order."""
    return F.regexp_extract_all(code, F.lit(_PART_AND_COUNT_PATTERN), 2).cast(
        "array<bigint>"
    )
