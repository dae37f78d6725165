"""The business rules that every plan takes as an argument."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from pathlib import Path
from typing import NamedTuple


class ItemTypeRule(NamedTuple):
    """Assigns ``item_type`` to tickets whose ``column`` matches any of the LIKE ``patterns``."""

    name: str
    item_type: str
    column: str
    patterns: Sequence[str]


class ShippingProfile(NamedTuple):
    """Tax class, package weight and package dimensions for an item type."""

    tax_class: int
    weight: int
    width: int
    height: int
    depth: int


# Item types by POS product type (typ) and market group (of2). The first match wins.
ITEM_TYPE_RULES = (
    ItemTypeRule("sock_insole", "2", "typ", ("%SOCKS%", "%INSOL%")),
    ItemTypeRule("footwear", "1", "of2", ("FOOT",)),
    ItemTypeRule("bottoms", "5", "typ", ("BOTDEN%", "BOTND%")),
    ItemTypeRule("apparel", "3", "of2", ("APPAR",)),
    ItemTypeRule("pet", "4", "of2", ("PET",)),
)

# Shipping profiles by item type: shoes (1), socks and insoles (2), apparel (3), other goods (4), trousers (5).
SHIPPING_PROFILES = {
    "1": ShippingProfile(tax_class=1, weight=5, width=15, height=10, depth=5),
    "2": ShippingProfile(tax_class=1, weight=1, width=5, height=3, depth=1),
    "3": ShippingProfile(tax_class=1, weight=2, width=15, height=13, depth=3),
    "4": ShippingProfile(tax_class=0, weight=5, width=10, height=8, depth=6),
    "5": ShippingProfile(tax_class=1, weight=2, width=15, height=13, depth=3),
}

# Maps words in a product name to their search keywords.
KEYWORD_SYNONYMS = {"tshirt": "T-Shirt"}


@dataclass(frozen=True)
class Rules:
    """Business rules that a retailer can configure without modifying the plans.

    Attributes:
        store_id: The source store, whose tickets feed the storefront.
        active_status: The ``status_finish`` value that marks a style as active.
        upc_lookup_type: The ``sku_lookups.typ`` value that identifies a UPC or EAN.
        unsellable_seasons: Seasons that are not for sale online.
        excluded_department: The audit skips departments whose name contains this substring.
        barcode_length: The width of the barcode and UPC fields in an extracted staging file.
        item_type_rules: Ordered rules that assign an item type to each ticket.
        default_item_type: The fallback type for tickets that match no rule. Its shipping profile
            also applies to products of an unknown type.
        trouser_item_type: The item type whose options are labeled Waist and Length.
        shipping_profiles: The shipping profile for each known item type.
        keyword_synonyms: Case-insensitive mapping from product name words to replacement keywords.
    """

    store_id: int = 1
    active_status: str = "N"
    upc_lookup_type: int = 1
    unsellable_seasons: Sequence[str] = ("NSTOCK", "DISCO", "SO", "")
    excluded_department: str = "IMPULSE"
    barcode_length: int = 30
    item_type_rules: Sequence[ItemTypeRule] = ITEM_TYPE_RULES
    default_item_type: str = "4"
    trouser_item_type: str = "5"
    shipping_profiles: Mapping[str, ShippingProfile] = field(
        default_factory=SHIPPING_PROFILES.copy
    )
    keyword_synonyms: Mapping[str, str] = field(default_factory=KEYWORD_SYNONYMS.copy)

    def __post_init__(self) -> None:
        if self.default_item_type not in self.shipping_profiles:
            raise ValueError(
                f"the default item type {self.default_item_type!r} has no shipping profile"
            )

    @classmethod
    def from_file(cls, path: str | Path) -> Rules:
        """Load rules from a JSON file, using the defaults for any omitted fields."""
        overrides = json.loads(Path(path).read_text(encoding="utf-8-sig"))
        if "item_type_rules" in overrides:
            overrides["item_type_rules"] = [
                ItemTypeRule(**rule) for rule in overrides["item_type_rules"]
            ]
        if "shipping_profiles" in overrides:
            overrides["shipping_profiles"] = {
                item_type: ShippingProfile(**profile)
                for item_type, profile in overrides["shipping_profiles"].items()
            }
        return cls(**overrides)


DEFAULT_RULES = Rules()
