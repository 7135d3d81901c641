"""Loading a field contract and typing registry records."""

import pytest

from voltaframe.contract import VEHICLE_CONTRACT, Contract
from voltaframe.operators.registry import load_registry, registry_from_records

DOC = {
    "schema": {
        "fields": [
            {"name": "vehicle_id", "type": "string", "required": True, "interpolation": {"enabled": False}},
            {"name": "timestamp", "type": "string", "required": True, "interpolation": {"enabled": False}},
            {"name": "speed_kmh", "type": "double", "nullable": True,
             "interpolation": {"enabled": True, "type": "linear"}, "constraints": {"min": 0, "max": 170}},
            {"name": "battery_voltage", "type": "double", "nullable": True,
             "interpolation": {"enabled": True, "type": "zoh"}, "constraints": {"min": 0, "max": 400}},
            {"name": "latitude", "type": "double", "constraints": {"min": -90, "max": 90}},
        ]
    }
}


def test_contract_from_dict():
    c = Contract.from_dict(DOC)
    assert c.names == ["vehicle_id", "timestamp", "speed_kmh", "battery_voltage", "latitude"]
    assert c.filled("linear") == ["speed_kmh"] and c.filled("hold") == ["battery_voltage"]
    assert c.field("latitude").fill is None and c.field("latitude").min == -90.0
    assert [f.name for f in c.required] == ["vehicle_id", "timestamp"]
    assert c.schema().fieldNames() == c.names


def test_contract_from_yaml(tmp_path):
    import yaml

    path = tmp_path / "schema.yml"
    path.write_text(yaml.safe_dump(DOC))
    assert Contract.from_yaml(str(path)) == Contract.from_dict(DOC)


def test_unknown_fill_rule_is_an_error():
    bad = {"schema": {"fields": [{"name": "x", "type": "double", "interpolation": {"enabled": True, "type": "cubic"}}]}}
    with pytest.raises(ValueError):
        Contract.from_dict(bad)


def test_vehicle_contract_bounds():
    bounds = {f.name: (f.min, f.max) for f in VEHICLE_CONTRACT.bounded}
    assert bounds["battery_current"] == (-40, 40) and bounds["battery_temp_celsius"] == (-20, 40)


def test_registry_records_are_typed(spark):
    # Made-up registry entries; whole numbers written as integers in double columns.
    records = [
        {"vehicle_id": "V-1", "commercial_name": "Model A", "battery_pack_configuration": "96s3p",
         "battery_type": "lithium-ion", "form_factor": "pouch", "battery_capacity": 74, "nominal_voltage": 400,
         "number_of_cell": 288},
        {"vehicle_id": "V-1", "commercial_name": "Model A", "battery_pack_configuration": "96s3p",
         "battery_type": "lithium-ion", "form_factor": "pouch", "battery_capacity": 74, "nominal_voltage": 400,
         "number_of_cell": 288},
        {"vehicle_id": "V-2", "battery_capacity": 86.5},
        {"vehicle_id": None, "battery_capacity": 1},
    ]
    reg = registry_from_records(spark, records)
    assert reg.schema["battery_capacity"].dataType.typeName() == "double"
    rows = {r.vehicle_id: r for r in load_registry(reg).collect()}
    assert set(rows) == {"V-1", "V-2"} and rows["V-1"].battery_capacity == 74.0
    assert not rows["V-1"].key_conflict and rows["V-2"].commercial_name is None
