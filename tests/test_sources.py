"""Reading the raw CSV export and writing topic messages."""

import json
import os

import pytest
from pyspark.sql import functions as F

from millguard.functions.numeric import as_double, as_long
from millguard.sources.readings import read_export_csv

# A made-up export: header order differs from the table, an extra column, a
# malformed number, a fractional integer and a missing wear value.
CSV = """Product ID,UDI,Type,Air temperature [K],Process temperature [K],Rotational speed [rpm],Torque [Nm],Tool wear [min],Machine failure,TWF,HDF,PWF,OSF,RNF,Note
M14860,1,M,298.1,308.6,1551,42.8,0,0,0,0,0,0,0,first
L47181,2,L,298.2,308.7,1408,46.3,3,0,0,0,0,0,0,
L47182,3,L,oops,308.5,1498.7,49.4,,1,0,0,0,0,0,x
"""


def test_read_export_csv_binds_by_header(spark, scratch):
    path = os.path.join(scratch, "export.csv")
    with open(path, "w") as f:
        f.write(CSV)
    rows = {r["udi"]: r for r in read_export_csv(spark, path).collect()}
    assert rows[1]["product_id"] == "M14860" and rows[1]["air_temperature_k"] == 298.1
    assert rows[3]["air_temperature_k"] is None and rows[3]["rotational_speed_rpm"] == 1498
    assert rows[3]["tool_wear_min"] is None and rows[3]["machine_failure"] == 1
    assert read_export_csv(spark, path).columns[:3] == ["udi", "product_id", "type"]
    with pytest.raises(FileNotFoundError):
        read_export_csv(spark, os.path.join(scratch, "missing.csv"))


def test_casts_truncate_and_tolerate(spark):
    df = spark.createDataFrame([("2.7",), ("-2.7",), ("x",), (None,), ("NaN",), ("1e3",)], "s string")
    got = df.select(as_long(F.col("s")).alias("l"), as_double(F.col("s")).alias("d")).collect()
    assert [r["l"] for r in got] == [2, -2, None, None, None, 1000]
    assert got[4]["d"] is None and got[5]["d"] == 1000.0


def test_publish_folder_formats(spark, scratch):
    from millguard.sources.topic import publish, read_topic

    # Made-up messages for the test.
    msgs = spark.createDataFrame([("1", b'{"a": 1}'), ("2", b'{"a": null}')], "message_id string, value binary")
    publish(msgs, os.path.join(scratch, "topic-parquet"))
    publish(msgs, os.path.join(scratch, "topic-text"), fmt="text")
    for fmt in ("parquet", "text"):
        back = read_topic(spark, os.path.join(scratch, f"topic-{fmt}"), fmt)
        assert sorted(json.loads(bytes(r["value"])).get("a") is None for r in back.collect()) == [False, True]
    with pytest.raises(ValueError):
        publish(msgs, "x", fmt="pigeon")


def test_dashboard_tables_bundle(spark):
    from millguard.plans import model as model_jobs
    from millguard.sources.log import read_log
    from tests.conftest import data_root

    data_dir = os.path.join(data_root(), "sf0.01")
    tables = model_jobs.dashboard_tables(read_log(spark, data_dir), model_jobs.load_model(spark, data_dir))
    assert tables["recent"].count() == 100
    assert tables["snapshot"].first()["recent_count"] == 100
    assert tables["impacts"].count() == 8
    assert [r["position"] for r in tables["series"].orderBy("position").collect()] == list(range(1, 101))


def test_command_line_runs_a_job(spark, scratch, capsys):
    from millguard.__main__ import main, resolve
    from millguard.plans import dashboard
    from tests.conftest import data_root

    assert resolve("plans.dashboard:recent_count") is dashboard.recent_count
    with pytest.raises(SystemExit):
        resolve("plans.dashboard")
    out = os.path.join(scratch, "cli-count")
    main(["plans.dashboard:recent_count", os.path.join(data_root(), "sf0.01"), out])
    assert spark.read.parquet(out).first()["recent_count"] == 100
    assert "1 rows written" in capsys.readouterr().out
