"""The report of fields that audit records carry."""

import json
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from lakeloader.operators.audit import RECORD_SCHEMA
from lakeloader.plans import audit_fields
from lakeloader.session import load_table

KINDS = {bool: "boolean", int: "number", float: "number", str: "string", list: "array", dict: "object"}
STRUCTS = ["userIdentity", "userIdentity.sessionContext", "userIdentity.sessionContext.attributes",
           "userIdentity.sessionContext.sessionIssuer", "userIdentity.webIdFederationData"]


def plain_report(bodies) -> dict:
    """The report made with plain Python."""
    seen = defaultdict(lambda: [0, set()])
    for name in audit_fields.declared_fields(RECORD_SCHEMA):
        seen[name]
    for body in bodies:
        try:
            records = json.loads(body)["Records"]
        except (ValueError, KeyError, TypeError):
            continue
        for record in records if isinstance(records, list) else []:
            own = defaultdict(set)

            def look(value, prefix):
                for key, inner in value.items() if isinstance(value, dict) else ():
                    own[prefix + key].update([] if inner is None else [KINDS[type(inner)]])
                    if prefix + key in STRUCTS:
                        look(inner, f"{prefix}{key}.")
                    if prefix + key == "resources" and isinstance(inner, list):
                        for x in inner:
                            look(x, "resources.")

            look(record, "")
            for name, kinds in own.items():
                seen[name][0] += bool(kinds)
                seen[name][1] |= kinds
    return {name: (n, sorted(kinds)) for name, (n, kinds) in seen.items()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_fields_match_plain_python(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    bodies = [r.body for r in load_table(spark, root, "audit_lines").select("body").collect()]
    found = audit_fields.schema_check(spark, root).collect()
    assert {r.field: (r.n, r.json_types) for r in found} == plain_report(bodies)
    assert {r.field for r in found if r.declared} == set(audit_fields.declared_fields(RECORD_SCHEMA))


def test_odd_records(spark):
    # Records made up for the test: other kinds than declared, new fields,
    # names that differ in case, and values inside maps and undeclared fields.
    records = [
        {"eventID": 1, "eventid": "x", "new": {"inner": 1}, "a.b": 1.5, "requestParameters": {"k": 1}},
        {"eventID": "y", "new": None, "gone": None, "userIdentity": "text", "resources": {"ARN": "not in a list"}},
        {"eventID": None, "userIdentity": {"arn": "z", "more": True, "sessionContext": {"attributes": {"extra": []}}},
         "resources": [{"ARN": "a"}, {"ARN": None, "size": 10**30}, {"ARN": 5}, None, 7]},
        None, 3, [], {}]
    rows = spark.createDataFrame([(json.dumps(r),) for r in records] + [(None,)], "text string")
    found = {r.field: (r.n, r.json_types) for r in audit_fields.field_report(
        rows.select(F.parse_json("text").alias("record")), RECORD_SCHEMA).collect()}
    assert found == plain_report([json.dumps({"Records": records})])
    assert found["resources.ARN"] == (1, ["number", "string"]) and found["gone"] == (0, []) and found["eventID"][0] == 2
    none = audit_fields.field_report(rows.select(F.parse_json("text").alias("record")).limit(0), RECORD_SCHEMA)
    assert {r.n for r in none.collect()} == {0}
