"""Inventory availability on Spark: how many units of each listing a seller can offer."""

from kitstock.rules import DEFAULT_RULES, STRICT_RULES, Rules

__all__ = ["DEFAULT_RULES", "STRICT_RULES", "Rules"]
