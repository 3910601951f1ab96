"""Star schema definitions and their JSON serialization.

A single definition drives loading, constraints, catalog comments and rollups.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from dataclasses import asdict, dataclass, field
from enum import Enum
from typing import Any, NamedTuple

from panelsmith.functions.rates import Percentage, PerHead, Rate

_RATE_KINDS = {rate_class.__name__: rate_class for rate_class in (PerHead, Percentage)}


class Additivity(Enum):
    """Which dimensions a measure can be summed across. The value is the aggregation to use over time."""

    ADDITIVE = "SUM"
    SEMI_ADDITIVE = "MAX"
    NON_ADDITIVE = "AVG"


@dataclass(frozen=True)
class Measure:
    """A fact column. Daily increments are additive, running totals semi-additive, and indices non-additive."""

    name: str
    additivity: Additivity = Additivity.ADDITIVE
    definition: str = ""
    unit: str = ""

    @property
    def rule(self) -> str:
        """The measure's aggregation rule, such as ``semi_additive [MAX]``."""
        return f"{self.additivity.name.lower()} [{self.additivity.value}]"


class GlossaryEntry(NamedTuple):
    """The definition and aggregation rule of a fact column."""

    column_name: str
    definition: str
    unit: str
    additivity: str
    aggregation: str


@dataclass(frozen=True)
class Dimension:
    """A dimension with a hierarchy of ``levels``, finest grain first, and ``attributes`` of the finest level.

    Attributes listed in ``units`` are parsed as numbers; the others keep their type.
    A dimension with an ``epoch`` is a date dimension, which also numbers its days from that date.
    """

    name: str
    surrogate_key: str
    levels: tuple[str, ...]
    attributes: tuple[str, ...] = ()
    epoch: dt.date | None = None
    units: Mapping[str, str] = field(default_factory=dict, hash=False)

    @property
    def natural_key(self) -> str:
        """The column that identifies a dimension member in the source data."""
        return self.levels[0]


@dataclass(frozen=True)
class Keys:
    """A table's ``primary`` key, its unique ``grain`` columns, and its ``foreign`` keys mapped to referenced tables."""

    primary: tuple[str, ...]
    grain: tuple[str, ...] = ()
    foreign: Mapping[str, str] = field(default_factory=dict)


@dataclass(frozen=True)
class Star:
    """A fact table with its dimensions, measures and derived rates."""

    fact: str
    surrogate_key: str
    dimensions: tuple[Dimension, ...]
    measures: tuple[Measure, ...]
    rates: tuple[Rate, ...] = ()

    @property
    def calendar(self) -> Dimension:
        """The date dimension of an entity-by-day star schema."""
        return next(dimension for dimension in self.dimensions if dimension.epoch)

    @property
    def entity(self) -> Dimension:
        """The entity (non-date) dimension of an entity-by-day star schema."""
        return next(dimension for dimension in self.dimensions if not dimension.epoch)

    @property
    def foreign_keys(self) -> tuple[str, ...]:
        """The fact table columns that reference dimensions."""
        return tuple(dimension.surrogate_key for dimension in self.dimensions)

    @property
    def populations(self) -> list[str]:
        """The entity attributes used as denominators of per-capita rates."""
        return sorted(
            {rate.population for rate in self.rates if isinstance(rate, PerHead)}
        )

    def measure_names(self, additivity: Additivity | None = None) -> list[str]:
        """Return the measure names, optionally filtered by ``additivity``."""
        return [
            measure.name
            for measure in self.measures
            if additivity in (None, measure.additivity)
        ]

    def keys(self) -> dict[str, Keys]:
        """Return the keys of every table, dimensions first."""
        dimension_keys = {
            dim.name: Keys((dim.surrogate_key,), (dim.natural_key,))
            for dim in self.dimensions
        }
        referenced_tables = {dim.surrogate_key: dim.name for dim in self.dimensions}
        return {
            **dimension_keys,
            self.fact: Keys(
                (self.surrogate_key,), self.foreign_keys, referenced_tables
            ),
        }

    def glossary(self) -> list[GlossaryEntry]:
        """Build a glossary of all measures and rates for report authors. Rates are always non-additive."""
        measures = [
            GlossaryEntry(
                measure.name,
                measure.definition,
                measure.unit,
                measure.additivity.name.lower(),
                measure.additivity.value,
            )
            for measure in self.measures
        ]
        non_additive = Additivity.NON_ADDITIVE.name.lower()
        rates = [
            GlossaryEntry(
                rate.name, rate.definition, rate.unit, non_additive, rate.aggregation
            )
            for rate in self.rates
        ]
        return measures + rates

    def describe(self) -> dict[str, Any]:
        """Serialize the star schema to a JSON-compatible dict."""
        tables: dict[str, dict[str, Any]] = {
            name: {
                "surrogate_key": keys.primary[0],
                "grain": list(keys.grain),
                "foreign_keys": list(keys.foreign),
            }
            for name, keys in self.keys().items()
        }
        for dim in self.dimensions:
            epoch = dim.epoch and dim.epoch.isoformat()
            tables[dim.name] |= {
                "levels": list(dim.levels),
                "attributes": list(dim.attributes),
                "epoch": epoch,
            }
            tables[dim.name]["units"] = dict(dim.units)
        measures = {
            measure.name: {
                "additivity": measure.additivity.name.lower(),
                "aggregation": measure.additivity.value,
                "definition": measure.definition,
                "unit": measure.unit,
            }
            for measure in self.measures
        }
        rates = [
            {
                "kind": type(rate).__name__,
                "terms": asdict(rate),
                "aggregation": rate.aggregation,
                "summable": False,
            }
            for rate in self.rates
        ]
        dimensions = [dim.name for dim in self.dimensions]
        return {
            "fact": self.fact,
            "dimensions": dimensions,
            "tables": tables,
            "measures": measures,
            "rates": rates,
        }

    @classmethod
    def from_description(cls, description: Mapping[str, Any]) -> Star:
        """Deserialize a star schema from the output of :meth:`describe`."""

        def parse_dimension(name: str) -> Dimension:
            table = description["tables"][name]
            epoch = table["epoch"] and dt.date.fromisoformat(table["epoch"])
            levels = tuple(table["levels"])
            attributes = tuple(table["attributes"])
            # If the "units" key is missing, treat all attributes as numeric.
            units = table.get("units", dict.fromkeys(attributes, ""))
            return Dimension(
                name, table["surrogate_key"], levels, attributes, epoch, units
            )

        return cls(
            description["fact"],
            description["tables"][description["fact"]]["surrogate_key"],
            tuple(map(parse_dimension, description["dimensions"])),
            tuple(
                Measure(
                    name,
                    Additivity[entry["additivity"].upper()],
                    entry["definition"],
                    entry.get("unit", ""),
                )
                for name, entry in description["measures"].items()
            ),
            tuple(
                _RATE_KINDS[rate["kind"]](**rate["terms"])
                for rate in description["rates"]
            ),
        )
