"""Immutable configuration for the business rules that determine what is offered for sale."""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass, fields

# Part numbers whose base is sold only assembled and in limited quantities.
RESTRICTED_PARTS = ("46-206084", "46-241627", "47-255074", "47-234413", "47-253179")

# Part numbers of the kit families that the strict rules put on hold.
STRICT_HOLD_PARTS = ("47-244641", "47-251922", "47-273702")


@dataclass(frozen=True)
class Rules:
    """Feed settings. Tokens are matched as literal substrings, ignoring case and accents.

    Attributes:
        brand_prefix: Line code that prefixes the names subject to the legacy and withhold rules.
        variant_marker: Substring that marks the assembled variant of a part.
        variant_separator: Separator in kit names, which have the form ``<base><separator><suffix>``.
        ignored_characters: Characters removed from a name to form its common part number.
        line_keywords: A product line is sold assembled if it contains all of these.
        family_tokens: A listing slot references a kit if it contains any of these.
        unused_slot_capacity: Kit capacity of a recipe slot that requires no mount.
        hold_tokens: Kits whose name contains any of these are not built. The default is a placeholder.
        withheld_tokens: Branded bases whose name contains any of these are not sold separately.
        capped_tokens: The assembled variants of these parts are capped at ``variant_cap``.
        variant_cap: Maximum quantity offered for a capped variant.
        unit_suffix: Listing code suffix that identifies a single unit.
        escrow_quantity: The feed's escrow quantity when it is not computed from escrow sites.
        sum_locations: Sum an item's stock across rows instead of taking the maximum.
        declared_widths: Cast every stage to the legacy database's narrower column types.
        exact_collation: Match names and SKUs using full Unicode collation, as the legacy database did. Supported
            only by jobs that compute the entire feed at once.
    """

    brand_prefix: str = "BIL"
    variant_marker: str = "cc"
    variant_separator: str = "_"
    ignored_characters: str = "- "
    line_keywords: tuple[str, ...] = ("assem", "6112")
    family_tokens: tuple[str, ...] = ("46-", "47-")
    unused_slot_capacity: float = 999.0
    hold_tokens: tuple[str, ...] = ("999999999",)
    withheld_tokens: tuple[str, ...] = RESTRICTED_PARTS
    capped_tokens: tuple[str, ...] = RESTRICTED_PARTS
    variant_cap: float = 4.0
    unit_suffix: str = ".1"
    escrow_quantity: float = 0.0
    sum_locations: bool = False
    declared_widths: bool = False
    exact_collation: bool = False

    def __post_init__(self) -> None:
        for field in fields(self):
            value = _validate_setting(
                field.name, getattr(self, field.name), type(field.default)
            )
            object.__setattr__(self, field.name, value)

    @classmethod
    def from_json(cls, text: str) -> Rules:
        """Parse rules from a JSON object of overrides to the defaults."""
        settings = json.loads(text)
        unknown = sorted(set(settings) - {field.name for field in fields(cls)})
        if unknown:
            raise ValueError(f"Unknown rule settings: {', '.join(unknown)}")
        return cls(**settings)

    def require_folded_keys(self) -> None:
        """Raise if ``exact_collation`` is enabled. Used by jobs that would apply it to only some of their joins."""
        if self.exact_collation:
            raise ValueError(
                "Only the jobs that work out the whole feed at once support exact_collation"
            )

    def to_json(self) -> str:
        return json.dumps(asdict(self), sort_keys=True)


def _validate_setting(name: str, value: object, expected_type: type) -> object:
    """Validate and coerce a setting. Reject empty tokens, which match every name and could zero the whole feed."""
    if expected_type is tuple:
        if isinstance(value, (list, tuple)) and all(
            isinstance(token, str) and token for token in value
        ):
            return tuple(value)
        raise ValueError(f"{name} must be a list of non-empty texts, not {value!r}")
    if expected_type is float and type(value) is int:
        return float(value)
    if not isinstance(value, expected_type) or value == "":
        raise ValueError(
            f"{name} must be a non-empty {expected_type.__name__}, not {value!r}"
        )
    return value


DEFAULT_RULES = Rules()

# Three kit families are on hold, and every base in a kit family is sold only assembled.
STRICT_RULES = Rules(
    hold_tokens=STRICT_HOLD_PARTS, withheld_tokens=DEFAULT_RULES.family_tokens
)
