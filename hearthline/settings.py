"""Plant-specific configuration not covered by the specs, rules and materials in the input tables.

Settings apply to every query planned inside :func:`use_settings`, including in threads and micro-batches
started by a job. Sites with different settings are run separately.
"""

import json
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass, field


@dataclass(frozen=True)
class FreshnessCheck:
    """A check that ``table`` has a row within ``window_hours`` before each of the ``due_hours`` (local time)."""

    table: str
    window_hours: int
    due_hours: Sequence[int]


@dataclass(frozen=True)
class ProductionLayout:
    """Spec overrides for one production sheet: the date header row, the date columns and individual metric rows."""

    header_row: int | None = None
    first_col: int | None = None
    last_col: int | None = None
    metric_rows: Mapping[str, int] = field(default_factory=dict)


@dataclass(frozen=True)
class PlantSettings:
    """Settings shared by a group of sites.

    - ``zone``: the plants' time zone, as an offset such as ``+05:30`` or a name such as ``Europe/Berlin``;
    - ``hopper_columns``: tonnage column overrides by hopper code, where the default is ``<code>_mt``;
    - ``dust_furnace``: the number of the furnace whose samples are read from the shared dust sheets;
    - ``production_layouts``: production spec overrides, keyed by exact sheet name;
    - ``checks``: the freshness checks. Shutdowns are inferred from the ``charge_data`` check.
    """

    zone: str = "+05:30"
    hopper_columns: Mapping[str, str] = field(
        default_factory=lambda: {
            "pci_1": "pci_mt",
            "online": "coke_1_mt",
            "coke_online": "coke_1_mt",
        }
    )
    dust_furnace: int = 2
    production_layouts: Mapping[str, ProductionLayout] = field(default_factory=dict)
    checks: Sequence[FreshnessCheck] = (
        FreshnessCheck("charge_data", 1, range(24)),
        FreshnessCheck("hot_metal_slag_analysis", 4, (3, 7, 11, 15, 19, 23)),
        FreshnessCheck("fuel_chemistry", 8, (0, 8, 16)),
        FreshnessCheck("sinter_chemistry", 6, (0, 4, 8, 12, 16, 20)),
    )

    @classmethod
    def from_json(cls, text: str) -> "PlantSettings":
        """Parse settings from a JSON object with any subset of the fields; layouts and checks are nested objects."""
        config = json.loads(text)
        layouts = config.pop("production_layouts", {})
        if "checks" in config:
            config["checks"] = [FreshnessCheck(**check) for check in config["checks"]]
        return cls(
            production_layouts={
                name: ProductionLayout(**layouts[name]) for name in layouts
            },
            **config
        )


_current: ContextVar[PlantSettings] = ContextVar("plant_settings")


def plant_settings() -> PlantSettings:
    """Return the active settings."""
    return _current.get(PlantSettings())


@contextmanager
def use_settings(settings: PlantSettings | None) -> Iterator[None]:
    """Apply ``settings`` to jobs planned inside the block; ``None`` keeps the active settings."""
    token = _current.set(settings or plant_settings())
    try:
        yield
    finally:
        _current.reset(token)
