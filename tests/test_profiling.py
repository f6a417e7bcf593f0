"""Summary statistics and approximate quantiles against values computed from the parsed rows."""

import math
import os
from bisect import bisect_left, bisect_right
from collections import defaultdict

import numpy as np
import pytest

from conftest import data_root, duckdb_rows
from gale.plans import specs, telemetry, users


def _checked(rows, column, values):
    found = {r["summary"]: r[column] for r in rows}
    assert int(found["count"]) == len(values)
    expected = {"mean": np.mean(values), "stddev": np.std(values, ddof=1), "min": min(values), "max": max(values)}
    for name, value in expected.items():
        assert float(found[name]) == pytest.approx(value)


def test_telemetry_describe(spark):
    d = os.path.join(data_root(), "odd")
    rows = telemetry.telemetry_describe(spark, d).collect()
    columns, parsed = duckdb_rows(f"WITH {telemetry.PARSED_READINGS_SQL} SELECT wind_speed, power, rotor_speed FROM parsed", d)
    for i, column in enumerate(columns):
        _checked(rows, column, [r[i] for r in parsed if r[i] is not None])


def test_users_describe(spark):
    d = os.path.join(data_root(), "odd")
    rows = users.users_describe(spark, d).collect()
    columns, parsed = duckdb_rows(users.USER_LINES_PARSE_SQL, d)
    values = {c: [r[i] for r in parsed if r[i] is not None] for i, c in enumerate(columns)}
    for column in ("user_id", "age"):
        _checked(rows, column, values[column])
    found = {r["summary"]: r for r in rows}
    for column in ("gender", "occupation", "zip"):
        assert (found["min"][column], found["max"][column]) == (min(values[column]), max(values[column]))
    assert found["mean"]["gender"] is None and found["stddev"]["gender"] is None
    assert float(found["mean"]["zip"]) == pytest.approx(np.mean([float(z) for z in values["zip"] if z.isdigit()]))


def test_power_quantiles_are_close_in_rank(spark):
    d = os.path.join(data_root(), "odd")
    power = defaultdict(list)
    for turbine, value in duckdb_rows(f"WITH {telemetry.PARSED_READINGS_SQL} SELECT turbine_id, power FROM parsed "
                                      "WHERE power IS NOT NULL ORDER BY power", d)[1]:
        power[turbine].append(value)
    rows = {r["turbine_id"]: r for r in telemetry.power_quantiles_approx(spark, d).collect()}
    assert rows.keys() == power.keys()
    for turbine, values in power.items():
        assert rows[turbine]["n"] == len(values)
        for name, q in (("p05", 0.05), ("p50", 0.5), ("p95", 0.95)):
            first, last = bisect_left(values, rows[turbine][name]) + 1, bisect_right(values, rows[turbine][name])
            rank = math.ceil(q * len(values))
            assert first <= last and first - 0.01 * len(values) <= rank <= last + 0.01 * len(values)


def test_quarantined_specs_are_those_with_bad_bands(spark, scratch_dir):
    out = os.path.join(scratch_dir, "specs")
    checked = specs.turbine_spec_validation(spark, os.path.join(data_root(), "odd"), out_dir=out)
    bad = sorted(r["turbine_id"] for r in checked.where("not band_ok").collect())
    assert bad and sorted(r["turbine_id"] for r in spark.read.parquet(f"{out}/quarantine").collect()) == bad
