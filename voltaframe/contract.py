"""The field contract: name, type, bounds and gap-fill rule of each reading field.

A contract is loaded once (from Python or a YAML file) and drives the JSON schema
used at ingest, the range validation and the per-column gap fill.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

_TYPES = {"string": T.StringType(), "double": T.DoubleType()}
_FILLS = {"linear": "linear", "zoh": "hold", "hold": "hold"}


@dataclass(frozen=True)
class Field:
    """One reading field. ``fill`` is ``"linear"``, ``"hold"`` or ``None``."""

    name: str
    type: str
    nullable: bool = False
    required: bool = False
    min: float | None = None
    max: float | None = None
    fill: str | None = None

    def __post_init__(self):
        if self.type not in _TYPES:
            raise ValueError(f"field {self.name!r}: unsupported type {self.type!r}")
        if self.fill is not None and self.fill not in ("linear", "hold"):
            raise ValueError(f"field {self.name!r}: unknown fill rule {self.fill!r}")

    @property
    def bounded(self) -> bool:
        return self.min is not None or self.max is not None


@dataclass(frozen=True)
class Contract:
    """An ordered list of fields plus the series key and time column."""

    fields: tuple[Field, ...]
    key: str = "vehicle_id"
    time: str = "timestamp"
    extra: dict = field(default_factory=dict, compare=False, hash=False)

    def __post_init__(self):
        names = [f.name for f in self.fields]
        if len(set(names)) != len(names):
            raise ValueError("duplicate field names in contract")

    @property
    def names(self) -> list[str]:
        return [f.name for f in self.fields]

    @property
    def signals(self) -> list[Field]:
        """Numeric fields, in contract order."""
        return [f for f in self.fields if f.type == "double"]

    @property
    def bounded(self) -> list[Field]:
        return [f for f in self.fields if f.bounded]

    @property
    def required(self) -> list[Field]:
        return [f for f in self.fields if f.required]

    def filled(self, rule: str) -> list[str]:
        return [f.name for f in self.fields if f.fill == rule]

    def field(self, name: str) -> Field:
        for f in self.fields:
            if f.name == name:
                return f
        raise KeyError(name)

    def schema(self) -> T.StructType:
        """Spark schema of one reading, all fields nullable as JSON sources are."""
        return T.StructType([T.StructField(f.name, _TYPES[f.type], True) for f in self.fields])

    @classmethod
    def from_dict(cls, doc: dict) -> "Contract":
        """Build from the ``schema: fields: [...]`` YAML layout."""
        out = []
        for spec in doc["schema"]["fields"]:
            bounds = spec.get("constraints") or {}
            interp = spec.get("interpolation") or {}
            rule = None
            if interp.get("enabled"):
                kind = interp.get("type")
                if kind not in _FILLS:
                    raise ValueError(f"field {spec['name']!r}: unknown interpolation {kind!r}")
                rule = _FILLS[kind]
            out.append(
                Field(
                    name=spec["name"],
                    type=spec["type"],
                    nullable=bool(spec.get("nullable", False)),
                    required=bool(spec.get("required", False)),
                    min=None if bounds.get("min") is None else float(bounds["min"]),
                    max=None if bounds.get("max") is None else float(bounds["max"]),
                    fill=rule,
                )
            )
        return cls(tuple(out))

    @classmethod
    def from_yaml(cls, path: str) -> "Contract":
        import yaml

        with open(path, encoding="utf-8") as fh:
            return cls.from_dict(yaml.safe_load(fh))


# The electric-fleet reading contract. Bounds are inclusive and must match the
# fleet's declared sensor ranges: speed 0..170 km/h, pack voltage 0..400 V,
# pack current -40..40 A, state of charge 0..100 %, pack temperature -20..40 C,
# latitude -90..90, longitude -180..180. Speed is filled linearly, the four
# battery signals are held, position is never filled.
VEHICLE_CONTRACT = Contract(
    (
        Field("vehicle_id", "string", required=True),
        Field("timestamp", "string", required=True),
        Field("speed_kmh", "double", nullable=True, min=0, max=170, fill="linear"),
        Field("battery_voltage", "double", nullable=True, min=0, max=400, fill="hold"),
        Field("battery_current", "double", nullable=True, min=-40, max=40, fill="hold"),
        Field("battery_soc_percent", "double", nullable=True, min=0, max=100, fill="hold"),
        Field("battery_temp_celsius", "double", nullable=True, min=-20, max=40, fill="hold"),
        Field("latitude", "double", nullable=True, min=-90, max=90),
        Field("longitude", "double", nullable=True, min=-180, max=180),
    )
)

SIGNALS = [f.name for f in VEHICLE_CONTRACT.signals]
HOLD_SIGNALS = VEHICLE_CONTRACT.filled("hold")
RAW_COLUMNS = VEHICLE_CONTRACT.names + ["source_file", "record_index"]
REGISTRY_ATTRIBUTES = [
    "commercial_name",
    "battery_pack_configuration",
    "battery_type",
    "form_factor",
    "battery_capacity",
    "nominal_voltage",
    "number_of_cell",
]
REGISTRY_SCHEMA = T.StructType(
    [T.StructField("vehicle_id", T.StringType())]
    + [T.StructField(c, T.StringType()) for c in REGISTRY_ATTRIBUTES[:4]]
    + [
        T.StructField("battery_capacity", T.DoubleType()),
        T.StructField("nominal_voltage", T.DoubleType()),
        T.StructField("number_of_cell", T.IntegerType()),
    ]
)
