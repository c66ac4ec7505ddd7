"""Metrics, profiles, latest-per-key and vector building on small made-up tables,
checked against brute-force Python computations."""

from __future__ import annotations

import datetime
import random

from tablefit.operators import metrics, profile
from tablefit.operators.dedup import latest_per_key
from tablefit.operators.features import label_index_table
from tablefit.plans import libsvm as libsvm_plan
from tablefit.plans import sensors
from tablefit.plans import weather as weather_plan


def _scored(spark, pairs):
    return spark.createDataFrame([(float(a), float(b)) for a, b in pairs], "label double, prediction double")


def test_metrics_on_an_empty_holdout(spark):
    empty = _scored(spark, [])
    assert list(metrics.accuracy_error(empty).first()) == [None] * 4
    row = metrics.outcome_counts(empty).first()
    assert (row["total"], row["ratio_correct"], row["ratio_wrong"]) == (0, None, None)
    assert list(metrics.confusion_ratios(empty).first()) == [None] * 4
    assert [tuple(r) for r in metrics.split_counts(spark.createDataFrame([], "part string")).collect()] == [
        ("train", 0),
        ("holdout", 0),
    ]


def test_confusion_ratios_sum_to_one_and_swap(spark):
    rnd = random.Random(3)
    pairs = [(rnd.randint(0, 1), rnd.randint(0, 1)) for _ in range(200)]
    df = _scored(spark, pairs)
    pos = metrics.confusion_ratios(df, positive=1.0).first().asDict()
    neg = metrics.confusion_ratios(df, positive=0.0).first().asDict()
    assert abs(sum(pos.values()) - 1) < 1e-12
    assert (pos["tp"], pos["fp"], pos["tn"], pos["fn"]) == (neg["tn"], neg["fn"], neg["tp"], neg["fp"])
    assert pos["tp"] == sum(1 for a, b in pairs if a == b == 1) / len(pairs)


def test_outcome_filter_partitions_rows(spark):
    df = _scored(spark, [(0, 0), (0, 1), (1, 1), (1, 0), (1, 1)])
    right = metrics.outcome_filter(df, correct=True).count()
    wrong = metrics.outcome_filter(df, correct=False).count()
    assert (right, wrong) == (3, 2)
    assert metrics.outcome_filter(df, correct=False, predicted=1.0).count() == 1


def test_holdout_accuracy_majority_share(spark):
    df = spark.createDataFrame([(0.0, 0.0), (0.0, 1.0), (1.0, 1.0), (2.0, 0.0)], "label_index double, prediction double")
    row = metrics.holdout_accuracy(df, num_classes=3).first()
    assert (row["total"], row["correct"], row["accuracy"], row["majority_share"]) == (4, 2, 0.5, 0.5)


def test_label_index_ties_sort_as_text(spark):
    df = spark.createDataFrame([(10.0,), (2.0,), (2.0,), (10.0,), (3.0,), (None,)], "d double")
    got = sorted(tuple(r) for r in label_index_table(df, "d").collect())
    assert got == [("10.0", 2, 0.0), ("2.0", 2, 1.0), ("3.0", 1, 2.0)]


def test_latest_per_key_keeps_the_latest_delivery(spark):
    rows = [
        (1, "a", 10, 5, "old"),
        (1, "a", 12, 6, "new"),
        (1, "a", 12, 4, "tie-smaller-id"),
        (2, "b", 1, 9, "only"),
        (2, "b", 1, 9, "only"),
    ]
    df = spark.createDataFrame(rows, "station long, day string, loaded long, obs long, v string")
    out = latest_per_key(df, ["station", "day"], ["loaded", "obs"])
    got = sorted(tuple(r) for r in out.collect())
    assert got == [(1, "a", 12, 6, "new"), (2, "b", 1, 9, "only")]
    again = latest_per_key(out.unionByName(df), ["station", "day"], ["loaded", "obs"])
    assert sorted(tuple(r) for r in again.collect()) == got


def test_latest_per_key_does_not_depend_on_arrival(spark):
    rows = [(1, None, 9, "late id"), (1, 5, 2, "b"), (1, 5, 2, "a"), (1, 5, 2, None), (None, None, None, "x"), (None, None, None, None)]
    for arrival in (rows, rows[::-1]):
        df = spark.createDataFrame(arrival, "v_key int, loaded int, obs int, v string").coalesce(1)
        out = latest_per_key(df.select("v", "v_key", "obs", "loaded"), ["v_key"], ["loaded", "obs"])
        assert out.columns == ["v", "v_key", "obs", "loaded"]
        assert {tuple(r) for r in out.collect()} == {("b", 1, 2, 5), ("x", None, None, None)}


def test_leak_scan_matches_brute_force(spark):
    rnd = random.Random(7)
    rows = [(rnd.choice([0, 1]), float(rnd.randint(0, 12)), float(rnd.randint(0, 3))) for _ in range(150)]
    rows += [(1, 20.0 + i, 0.0) for i in range(5)]
    df = spark.createDataFrame(rows, "y int, a double, b double")
    got = {r["feature"]: r for r in profile.label_leak_scan(df, ["a", "b"], "y").collect()}
    for j, name in enumerate(["a", "b"]):
        values = sorted({r[1 + j] for r in rows})
        best, best_t = -1.0, None
        for rule in ("above", "below"):
            for t in values:
                if rule == "above":
                    acc = sum((r[1 + j] > t) == (r[0] == 1) for r in rows) / len(rows)
                else:
                    acc = sum((r[1 + j] <= t) == (r[0] == 1) for r in rows) / len(rows)
                if acc > best + 1e-15:
                    best, best_t = acc, t
        assert abs(got[name]["best_accuracy"] - best) < 1e-12
        assert got[name]["best_threshold"] == best_t


def test_quantiles_by_group_rank_error(spark):
    rnd = random.Random(11)
    rows = [("hot", rnd.random() * 100) for _ in range(3000)] + [("cold", float(i)) for i in range(11)]
    rows += [("hot", None), ("hot", float("nan"))]
    df = spark.createDataFrame(rows, "g string, v double")
    out = {r["g"]: r for r in profile.quantiles_by_group(df, "g", "v", [0.5, 0.9], ["p50", "p90"]).collect()}
    for g in ("hot", "cold"):
        vals = sorted(v for k, v in rows if k == g and v is not None and v == v)
        n = len(vals)
        assert out[g]["rows"] == n
        for p, name in ((0.5, "p50"), (0.9, "p90")):
            rank = vals.index(out[g][name])
            assert abs(rank - p * n) <= 0.01 * n + 1


def test_bin_edges_are_quantiles_even_of_few_values(spark):
    rnd = random.Random(5)
    rows = [(float(max(0, rnd.randint(-8, 8))), rnd.random()) for _ in range(500)]
    df = spark.createDataFrame(rows, "few double, many double")
    out = profile.bin_edges(df, ["few", "many"], bins=32).collect()
    for k, feature in enumerate(["few", "many"]):
        edges = [e for _, e in sorted((r["cut"], r["edge"]) for r in out if r["feature"] == feature)]
        assert len(edges) == 31 and edges == sorted(edges)
        values = [r[k] for r in rows]
        for cut, edge in enumerate(edges, 1):
            assert sum(v < edge for v in values) <= (cut / 32 + 0.01) * len(values)
            assert sum(v <= edge for v in values) >= (cut / 32 - 0.01) * len(values)


def test_copy_groups(spark):
    # Made-up documents: two exact copies, a case variant and a null text.
    df = spark.createDataFrame(
        [(1, "same text", 1.0), (2, "same text", 0.0), (3, "Same text", None), (2, "same text", 0.0), (4, None, 1.0)],
        "doc_id long, text string, label double",
    )
    got = [tuple(r) for r in profile.copy_groups(df, "doc_id", "text", "label").collect()]
    assert got == [(1, 2, 2, True)]


def test_missing_value_profile_counts_kinds(spark):
    df = spark.createDataFrame(
        [(1.0, " na", 3), (float("nan"), "x", None), (None, None, 1)], "d double, s string, i int"
    )
    got = {r["column"]: (r["nulls"], r["nans"], r["na_text"], r["rows"]) for r in profile.missing_value_profile(df).collect()}
    assert got == {"d": (1, 1, 0, 3), "s": (1, 0, 1, 3), "i": (1, 0, 0, 3)}


def test_missing_value_profile_counts_copies_once(spark):
    nan = float("nan")
    rows = [(1, nan, "NA"), (1, nan, "NA"), (2, 0.5, None), (None, None, "na "), (None, None, "na "), (3, 1.0, "")]
    df = spark.createDataFrame(rows, "id int, d double, s string").repartition(3)
    got = [tuple(r) for r in profile.missing_value_profile(df, key="id").collect()]
    assert got == [("id", 1, 0, 0, 4, 0.25), ("d", 1, 1, 0, 4, 0.5), ("s", 1, 0, 2, 4, 0.75)]
    none = [tuple(r) for r in profile.missing_value_profile(df.limit(0), key="id").collect()]
    assert none == [(c, 0, 0, 0, 0, None) for c in ("id", "d", "s")]


def test_missing_values_of_observations_move_no_measurements(spark, tables):
    plan = weather_plan.weather_missing_profile(spark, tables)._jdf.queryExecution().executedPlan().toString()
    assert "first(_kinds" in plan and "first(humidity_9am" not in plan


def test_make_vectors_dense_and_sparse_agree(spark):
    rows = [
        (1, 4, None, [1.0, 0.0, 0.0, 2.5]),
        (2, 4, [3, 0], [2.5, 1.0]),
        (3, 4, [0, 0], [1.0, 1.0]),
        (4, 4, [5], [1.0]),
        (5, 4, None, [1.0, 2.0]),
        (6, 4, [1], None),
        (7, 3, None, [float("nan"), 1.0, 0.0]),
        (8, 2, [0, 1], [1.0]),
    ]
    df = spark.createDataFrame(rows, "vec_id long, size int, indices array<int>, values array<double>")
    got = {r["vec_id"]: r["vector"] for r in sensors.make_vectors(df).collect()}
    assert set(got) == {1, 2, 7}
    assert got[1] == got[2] == [1.0, 0.0, 0.0, 2.5]


def test_libsvm_text_of_sensor_rows_reads_back(spark, scratch):
    rows = [
        (1, 2, None, [0.0, -1.25, 3.0]),
        (2, 1, [0, 2], [0.1, 1e-07]),
        (3, None, None, [1.0]),
        (4, 1, None, [float("nan")]),
        (5, 1, [0], [1.0, 2.0]),
    ]
    df = spark.createDataFrame(rows, "vec_id long, label int, indices array<int>, values array<double>")
    out = {r["vec_id"]: r for r in sensors.to_libsvm(df, f"{scratch}/text", f"{scratch}/q").collect()}
    assert set(out) == {1, 2}
    assert out[1]["text"] == "2 1:0 2:-1.25 3:3" and out[1]["entries"] == 3
    label, *entries = out[2]["text"].split(" ")
    assert label == "1" and [(int(i), float(v)) for i, v in (e.split(":") for e in entries)] == [(1, 0.1), (3, 1e-07)]
    assert spark.read.parquet(f"{scratch}/q").count() == 3


def test_weather_rows_skip_incomplete_and_unknown_wind(spark):
    base = {c: 1.0 for c in weather_plan.FEATURES}
    cols = ["obs_id", "rain_tomorrow", *weather_plan.FEATURES, "wind_dir_9am", "wind_dir_3pm"]

    def row(obs_id, label, wind="N", **over):
        vals = dict(base, **over)
        return (obs_id, label, *[vals[c] for c in weather_plan.FEATURES], wind, "S")

    rows = [row(1, " yes"), row(2, "No"), row(3, "NA"), row(4, "no", wind="NA"), row(5, "no", sunshine=float("nan")), row(2, "No")]
    schema = ", ".join([f"{c} {'long' if c == 'obs_id' else 'string' if c in ('rain_tomorrow', 'wind_dir_9am', 'wind_dir_3pm') else 'double'}" for c in cols])
    df = spark.createDataFrame(rows, schema)
    got = sorted((r["obs_id"], r["rain"]) for r in weather_plan.training_rows(df).collect())
    assert got == [(1, "Yes"), (2, "No")]


def test_scoring_drift_flags_wide_lines_and_unseen_categories(spark):
    lines = [
        (1, "demo/train-00000.txt", "1 1:0 2:5.5 3:1"),
        (2, "demo/train-00000.txt", "0 1:1 2:7.25 3:2"),
        (3, "demo/train-00000.txt", "1 1:0 2:1.5"),
        (4, "demo/train-00000.txt", "0 1:1 2:3.5 3:9"),
        (5, "demo/train-00000.txt", "1 1:2 2:0.5 3:8"),
        (6, "demo/train-00000.txt", "0 1:1 2:2.5 3:7"),
        (10, "demo/test-00000.txt", "1 1:0 2:5.5 3:1"),
        (11, "demo/test-00000.txt", "1 1:3 2:5.5 3:1"),
        (12, "demo/test-00000.txt", "1 1:0 2:9.9 3:1 4:1"),
        (13, "demo/test-00000.txt", "1 1:4 4:2"),
        (14, "demo/test-00000.txt", "0 2:1"),
    ]
    df = spark.createDataFrame(lines, "line_id long, file_name string, line string")
    got = {r["reason"]: (r["lines"], r["example_line_id"]) for r in libsvm_plan.scoring_input_drift(df, "demo", 4).collect()}
    # Slot 1 takes {0, 1, 2} in training (categorical); slots 2 and 3 have too many values.
    assert got == {"too_wide": (2, 12), "unseen_category": (2, 11)}


def _observations(spark, rows):
    # Made-up deliveries: station, date text, obs_id, arrival time, rainfall.
    base = {c: 1.0 for c in weather_plan.FEATURES}
    cols = weather_plan.OBSERVATION_COLUMNS
    out = []
    for station, date, obs_id, loaded, rain in rows:
        r = dict(base, station_id=station, obs_id=obs_id, location="Somewhere", obs_date=date, rainfall=rain,
                 wind_gust_dir="N", wind_dir_9am="N", wind_dir_3pm="S", rain_today=" yes", rain_tomorrow="NO",
                 loaded_at=datetime.datetime.fromisoformat(loaded))
        for c in ("wind_gust_speed", "wind_speed_9am", "wind_speed_3pm", "humidity_9am", "humidity_3pm", "cloud_9am", "cloud_3pm"):
            r[c] = 1
        out.append(tuple(r[c] for c in ["obs_id", "station_id", "location", "obs_date"] + cols[4:]))
    schema = (
        "obs_id long, station_id long, location string, obs_date string, min_temp double, max_temp double, "
        "rainfall double, evaporation double, sunshine double, wind_gust_dir string, wind_gust_speed int, "
        "wind_dir_9am string, wind_dir_3pm string, wind_speed_9am int, wind_speed_3pm int, humidity_9am int, "
        "humidity_3pm int, pressure_9am double, pressure_3pm double, cloud_9am int, cloud_3pm int, temp_9am double, "
        "temp_3pm double, rain_today string, risk_mm double, rain_tomorrow string, loaded_at timestamp"
    )
    return spark.createDataFrame(out, schema)


def test_latest_observations_upsert_is_idempotent_and_takes_later_deliveries(spark, tmp_path):
    first = _observations(
        spark,
        [
            (1, "3/1/2010", 10, "2010-03-02 08:00:00", 1.0),
            (1, "2010-03-02", 11, "2010-03-03 08:00:00", 2.0),
            (2, "2/30/2010", 12, "2010-03-01 08:00:00", 3.0),
            (2, "3/1/2010", 13, "2010-03-02 08:00:00", 4.0),
        ],
    )
    table, quarantine = str(tmp_path / "t"), str(tmp_path / "q")
    once = weather_plan.upsert_latest_observations(first, table, quarantine)
    keys = lambda df: sorted((r["station_id"], str(r["day"]), r["obs_id"], r["rainfall"], r["rain_today"]) for r in df.collect())
    assert keys(once) == [(1, "2010-03-01", 10, 1.0, "Yes"), (1, "2010-03-02", 11, 2.0, "Yes"), (2, "2010-03-01", 13, 4.0, "Yes")]
    assert spark.read.parquet(quarantine).count() == 1
    twice = weather_plan.upsert_latest_observations(first, table, quarantine)
    assert keys(twice) == keys(once)
    correction = _observations(spark, [(1, "3/1/2010", 20, "2010-03-20 08:00:00", 9.5), (1, "3/2/2010", 21, "2010-03-01 00:00:00", 0.0)])
    after = weather_plan.upsert_latest_observations(correction, table, quarantine)
    assert keys(after) == [(1, "2010-03-01", 20, 9.5, "Yes"), (1, "2010-03-02", 11, 2.0, "Yes"), (2, "2010-03-01", 13, 4.0, "Yes")]


def test_column_preview_spells_values(spark):
    df = spark.createDataFrame(
        [(2, 1.5, None, "b", datetime.datetime(2010, 1, 2, 3, 4, 5)), (1, float("nan"), 7, "a", datetime.datetime(2010, 1, 2, 3, 4, 5, 250000))],
        "id long, x double, n int, s string, t timestamp",
    )
    rows = [tuple(r) for r in profile.column_preview(df, "id").orderBy("position").collect()]
    assert rows == [
        (0, "id", "bigint", "1"),
        (1, "x", "double", "NaN"),
        (2, "n", "int", "7"),
        (3, "s", "string", "a"),
        (4, "t", "timestamp", "2010-01-02 03:04:05.25"),
    ]
