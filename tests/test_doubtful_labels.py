"""Labels that models trained without them contradict, on made-up rows and in even folds."""

from millguard.plans.doubtful_labels import dealt_in_folds, doubtful_labels
from millguard.schemas import READINGS
from millguard.sources.readings import read_readings


def test_folds_are_even_within_labels(spark, sf0001):
    readings = read_readings(spark, sf0001)
    dealt = dealt_in_folds(readings)
    sizes = {}
    for row in dealt.groupBy("machine_failure", "fold").count().collect():
        sizes.setdefault(row.machine_failure, []).append(row["count"])
    assert set(sizes) == {0, 1}
    assert all(len(s) == 5 and max(s) - min(s) <= 1 for s in sizes.values())
    again = dealt_in_folds(readings.repartition(7, "torque_nm"))
    assert again.select("udi", "fold").exceptAll(dealt.select("udi", "fold")).count() == 0


def test_a_wrong_label_is_doubted(spark):
    """Made-up readings fail exactly at high torque, but for one label that is turned round."""
    rows = [(k, "M1", "M", 300.0, 310.0, 1500, 20.0 + k % 50, 100, int(k % 50 >= 40), 0, 0, 0, 0, 0) for k in range(400)]
    rows[45] = (*rows[45][:8], 0, *rows[45][9:])
    rows.append((*rows[0][:8], 1, *rows[0][9:]))  # a second version of reading 0
    found = {r.udi: r for r in doubtful_labels(spark.createDataFrame(rows, READINGS), trees=5).collect()}
    assert set(found) == set(range(1, 400))
    assert max(found.values(), key=lambda r: r.label_doubt).udi == 45
    assert all(r.label_doubt == abs(r.machine_failure - r.failure_probability) for r in found.values())
    assert doubtful_labels(spark.createDataFrame([], READINGS)).count() == 0
