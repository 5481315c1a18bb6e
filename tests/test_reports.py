"""What jobs report beside their result."""

import json

import pytest

from bridgescope.functions.numeric import hex_to_integral, parse_integer_text
from bridgescope.plans import jobs


def _report(spark, job, folder, tmp_path):
    job(spark, folder, report_dir=str(tmp_path / "report"))
    return json.loads(spark.read.text(str(tmp_path / "report")).first()[0])


@pytest.mark.parametrize("job", [jobs.load_deposits, jobs.load_transactions])
def test_rejected_loads_name_their_violations(spark, sf_dir, tmp_path, job):
    found = _report(spark, job, sf_dir, tmp_path)
    assert found["status"] == "rejected" and found["violations"]
    assert all(count > 0 for _, _, count in found["violations"])


def test_validation_writes_its_verdict(spark, sf_dir, tmp_path):
    rows = jobs.validate_bridge_logs(spark, sf_dir)
    failed = rows.filter("severity = 'error' and violations <> 0").count() > 0
    assert _report(spark, jobs.validate_bridge_logs, sf_dir, tmp_path) == {"passed": not failed}


def test_long_hex_and_huge_exponents(spark):
    row = spark.createDataFrame([("0x" + "0" * (1 << 20) + "ff", "1e2147483647", "-0e99999999999")],
                                "a string, b string, c string")
    got = row.select(hex_to_integral("a"), parse_integer_text("b"), parse_integer_text("c")).first()
    assert tuple(got) == (255, None, "0")
