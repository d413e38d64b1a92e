"""Jobs that start from raw CSV exports. All rows here are made up."""

import csv
import json
import os
import random

import pytest

from millguard.operators.trees import TreeEnsemble
from millguard.plans.export_run import run_export
from millguard.plans.model import load_model
from millguard.schemas import LOG_COLUMNS
from millguard.sources.log import read_log_folder
from millguard.sources.readings import CSV_HEADERS, read_export_csv
from millguard.streaming import exports
from millguard.streaming.runner import DRAIN, drain

TEXTS = ['L1', ' M2 "rev, B" ', "H3\nsecond line", 'ends with "', "back\\slash", "a\r\nb", "Ｌ９", "x" * 5000]


def write_csv(path, rows, columns=tuple(CSV_HEADERS)):
    """A headered CSV with an extra column and the others in the given order."""
    with open(path, "w", newline="") as f:
        out = csv.writer(f, lineterminator="\n")
        out.writerow([*(CSV_HEADERS[c] for c in columns), "Remark"])
        out.writerows([*("" if r.get(c) is None else r[c] for c in columns), "none"] for r in rows)


def made_up(n, seed=1):
    draw = random.Random(seed)
    rows = []
    for udi in range(n):
        wear = draw.randrange(250)
        rows.append({
            "udi": udi, "product_id": TEXTS[udi % len(TEXTS)], "type": "L", "air_temperature_k": round(draw.uniform(295, 304), 1),
            "process_temperature_k": round(draw.uniform(305, 313), 1), "rotational_speed_rpm": draw.randrange(1200, 2800),
            "torque_nm": round(draw.uniform(4, 75), 1), "tool_wear_min": wear, "machine_failure": int(wear > 215 and draw.random() < 0.9),
        })
    return rows


def test_text_survives_the_csv(spark, tmp_path):
    rows = made_up(20)
    write_csv(tmp_path / "a.csv", rows[:10])
    write_csv(tmp_path / "b.csv", rows[10:], tuple(reversed(CSV_HEADERS)))
    found = read_export_csv(spark, str(tmp_path / "a.csv"), str(tmp_path / "b.csv")).collect()
    assert {r.udi: (r.product_id, r.torque_nm, r.twf) for r in found} == {r["udi"]: (r["product_id"], r["torque_nm"], None) for r in rows}


def test_run_from_an_export(spark, tmp_path):
    rows = made_up(600)
    rows[5]["machine_failure"] = None
    rows[6]["torque_nm"] = None
    rows += [dict(rows[7]), {**rows[8], "tool_wear_min": 1 + rows[8]["tool_wear_min"]}]  # a repeat and a correction
    write_csv(tmp_path / "export.csv", rows)
    out = str(tmp_path / "out")
    first = {r.udi: r for r in run_export(spark, str(tmp_path / "export.csv"), out, trees=3, run_id="one").collect()}
    assert set(first) == set(range(600)) - {6, 8} and first[5].split is None
    sides = [r.split for r in first.values()]
    assert sides.count("test") == spark.read.parquet(f"{out}/evaluation").first().test_rows and sides.count("train") > 400
    ordered = [first[u] for u in sorted(first)]
    assert all((b.timestamp_utc - a.timestamp_utc).total_seconds() == 3 for a, b in zip(ordered, ordered[1:], strict=False))
    assert first[1].air_temperature_c == rows[1]["air_temperature_k"] - 273.15
    assert TreeEnsemble.from_table(spark.read.parquet(f"{out}/tree_nodes")).arrays()
    run_export(spark, str(tmp_path / "export.csv"), out, trees=1, run_id="one")  # the same run once more
    assert read_log_folder(spark, f"{out}/log").count() == 598
    run_export(spark, str(tmp_path / "export.csv"), out, trees=1)
    assert read_log_folder(spark, f"{out}/log").count() == 2 * 598
    with pytest.raises(FileNotFoundError):
        run_export(spark, str(tmp_path / "missing.csv"), out)


def test_stream_of_exports_survives_a_failure_and_a_restart(spark, tmp_path, sf0001, monkeypatch):
    folder, log, topic = tmp_path / "in", str(tmp_path / "log"), str(tmp_path / "topic")
    os.mkdir(folder)
    rows = made_up(40)
    rows[3]["tool_wear_min"] = None
    model = load_model(spark, sf0001)

    def run():
        files = exports.export_files(spark, str(folder), 1)
        drain(exports.start_export_scoring(files, model, log, topic, str(tmp_path / "checkpoint"), DRAIN))

    write_csv(folder / "a.csv", [*rows[:20], rows[0]])
    write_csv(folder / "b.csv", rows[20:30])
    publish = exports.publish
    monkeypatch.setattr(exports, "publish", lambda *a, **k: 1 / 0)  # logged, but not published
    with pytest.raises(Exception, match="division"):
        run()
    monkeypatch.setattr(exports, "publish", publish)
    run()
    write_csv(folder / "c.csv", rows[30:], tuple(reversed(CSV_HEADERS)))
    run()
    logged = read_log_folder(spark, log).select(*LOG_COLUMNS).collect()
    assert sorted(r.machine_id for r in logged) == sorted([0, *range(40)])
    one = next(r for r in logged if r.machine_id == 1)
    assert one.product_id == TEXTS[1] and one.air_temperature_c == round(rows[1]["air_temperature_k"] - 273.15, 2) and one.timestamp_utc
    assert [(r.ml_failure_probability, r.ml_prediction_lead) for r in logged if r.machine_id == 3] == [(None, None)]
    published = [json.loads(bytes(r.value)) for r in spark.read.parquet(topic).collect()]
    assert sorted((m["machine_id"], m["ml_failure_probability"]) for m in published if m["machine_id"] != 3) == sorted(
        (r.machine_id, r.ml_failure_probability) for r in logged if r.machine_id != 3
    )
