"""Business rules of the listing pipeline, gathered in one frozen object.

Every threshold, label and band edge that the cleaning, segmentation and
benchmarking jobs apply lives here, so a job can be rerun with other rules
by passing a modified copy (``dataclasses.replace(DEFAULT_RULES, ...)``).
The values are plain literals so Catalyst folds them into the generated code.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Rules:
    # Vehicle age is measured against the year the listings were crawled.
    reference_year: int = 2016

    # Inclusive ranges a clean listing must satisfy.
    price_range: tuple[int, int] = (100, 100000)
    year_range: tuple[int, int] = (1900, 2016)
    power_range: tuple[int, int] = (30, 700)

    # Raw label codes (matched in lower case after trimming) and their labels.
    gearbox_labels: tuple[tuple[str, str], ...] = (
        ("manuell", "Manual"),
        ("automatik", "Automatic"),
    )
    fuel_labels: tuple[tuple[str, str], ...] = (
        ("benzin", "Petrol"),
        ("diesel", "Diesel"),
        ("lpg", "LPG"),
        ("cng", "CNG"),
        ("hybrid", "Hybrid"),
        ("elektro", "Electric"),
        ("andere", "Other"),
    )
    damage_labels: tuple[tuple[str, str], ...] = (
        ("ja", "Damaged"),
        ("nein", "No Damage"),
    )
    unknown_label: str = "Unknown"

    # Mileage bands: (exclusive upper edge, label, sort key); the last band
    # also takes a missing mileage.
    mileage_bands: tuple[tuple[int, str, int], ...] = (
        (50000, "Under 50K", 1),
        (100000, "50K-100K", 2),
        (150000, "100K-150K", 3),
    )
    top_mileage_band: tuple[str, int] = ("150K+", 4)

    # Power bands: (exclusive upper edge in PS, label).
    power_bands: tuple[tuple[int, str], ...] = (
        (75, "Low Power"),
        (150, "Standard"),
        (250, "Performance"),
    )
    top_power_band: str = "High Performance"

    # Inventory speed: days below fast_days are fast, up to normal_max_days normal.
    fast_days: int = 7
    normal_max_days: int = 30
    # Inventory risk: listings older than slow_days and/or at high_mileage_km or more.
    slow_days: int = 30
    high_mileage_km: int = 150000

    # Underpriced flag: young enough, undamaged, below the mileage limit, under p25.
    flag_min_year: int = 2003
    flag_damage_status: str = "No Damage"
    flag_max_km_exclusive: int = 150000
    underpriced_label: str = "Underpriced Opportunity"
    normal_label: str = "Normal"

    # Peer group of the benchmark table.
    peer_keys: tuple[str, ...] = ("brand", "model", "registration_year")

    # Report sizes.
    top_k: int = 10
    min_model_listings: int = 100


DEFAULT_RULES = Rules()
