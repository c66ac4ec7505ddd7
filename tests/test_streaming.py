"""Streaming jobs: stopping and restarting gives the same final result, with
nothing missing and nothing twice, and the result equals the batch job."""

from __future__ import annotations

import os
import pathlib
import shutil

import pyarrow.parquet as pq
import pytest
from oracle import canonical

from tablefit import storage
from tablefit.operators.models import load_model
from tablefit.plans import text as text_plan
from tablefit.plans import weather as weather_plan
from tablefit.sources import delimited
from tablefit.sources.tables import read_table
from tablefit.streaming import convert, jobs, observations, scoring


def _split_table(src: str, dst: str, parts: int) -> list[str]:
    """Write the rows of one Parquet table as ``parts`` files, in row order."""
    table = pq.read_table(src)
    n = table.num_rows
    names = []
    for i in range(parts):
        piece = table.slice(i * n // parts, (i + 1) * n // parts - i * n // parts)
        name = f"part-{i:03d}.parquet"
        pq.write_table(piece, os.path.join(dst, name))
        names.append(name)
    return names


def _rows(df, cols):
    return sorted(tuple(canonical(r[c]) for c in cols) for r in df.collect())


def _arrive(src_dir: str, landing: str, names: list[str]) -> None:
    for name in names:
        shutil.copy(os.path.join(src_dir, name), os.path.join(landing, name))


def test_conversion_resumes_without_loss_or_repeats(spark, data_root, tmp_path):
    table = f"{data_root}/sf0.01/delimited_lines.parquet"
    staged, landing = tmp_path / "staged", tmp_path / "landing"
    staged.mkdir()
    landing.mkdir()
    names = _split_table(table, str(staged), 4)
    schema = spark.read.parquet(table).schema
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")

    _arrive(str(staged), str(landing), names[:1])
    convert.convert_stream(spark, str(landing), schema, out, ckpt, max_files_per_trigger=1)
    _arrive(str(staged), str(landing), names[1:3])
    convert.convert_stream(spark, str(landing), schema, out, ckpt, max_files_per_trigger=1)
    # A restart with nothing new changes nothing.
    convert.convert_stream(spark, str(landing), schema, out, ckpt, max_files_per_trigger=1)
    _arrive(str(staged), str(landing), names[3:])
    result = convert.convert_stream(spark, str(landing), schema, out, ckpt, max_files_per_trigger=1)

    expected = delimited.delimited_to_libsvm(spark.read.parquet(table))
    cols = ["line_id", "file_name", "text"]
    assert _rows(result, cols) == _rows(expected, cols)
    assert result.count() == result.select("line_id").distinct().count()


def test_replayed_batch_is_written_once(spark, data_root, tmp_path):
    table = f"{data_root}/sf0.01/delimited_lines.parquet"
    landing = tmp_path / "landing"
    landing.mkdir()
    _split_table(table, str(landing), 2)
    schema = spark.read.parquet(table).schema
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    first = convert.convert_stream(spark, str(landing), schema, out, ckpt, max_files_per_trigger=1).count()
    # Forget that the last batch was committed, as after a crash between the
    # sink write and the commit: the restart replays that batch.
    commits = sorted(os.listdir(os.path.join(ckpt, "commits")), key=lambda s: (len(s), s))
    last = [c for c in commits if not c.startswith(".")][-1]
    os.remove(os.path.join(ckpt, "commits", last))
    crc = os.path.join(ckpt, "commits", f".{last}.crc")
    if os.path.exists(crc):
        os.remove(crc)
    again = convert.convert_stream(spark, str(landing), schema, out, ckpt, max_files_per_trigger=1)
    assert again.count() == first
    assert again.select("line_id").distinct().count() == first


def test_weather_scores_stream_equals_batch(spark, data_root, tmp_path):
    tables = f"{data_root}/sf0.01"
    model = weather_plan.weather_tree_model(spark, tables)
    landing = tmp_path / "landing"
    landing.mkdir()
    _split_table(f"{tables}/weather_obs.parquet", str(landing), 3)
    schema = spark.read.parquet(f"{tables}/weather_obs.parquet").schema
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    scoring.score_stream(spark, str(landing), schema, scoring.weather_scorer(model), out, ckpt, max_files_per_trigger=1)
    streamed = scoring.scored_rows(spark, out, scoring.WEATHER_SCORES, "obs_id")
    batch = weather_plan.score_rain(weather_plan.weather(spark, tables), model, extra=("loaded_at",))
    cols = ["obs_id", "prediction", "prob_yes", "predicted_label"]
    assert _rows(streamed, cols) == _rows(batch, cols)


def test_text_scores_stream_equals_batch(spark, data_root, tmp_path):
    tables = f"{data_root}/odd"
    model = load_model(spark, text_plan.text_model_path(spark, tables))
    landing = tmp_path / "landing"
    landing.mkdir()
    _split_table(f"{tables}/text_docs.parquet", str(landing), 3)
    schema = spark.read.parquet(f"{tables}/text_docs.parquet").schema
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    scoring.score_stream(spark, str(landing), schema, scoring.text_scorer(model), out, ckpt, max_files_per_trigger=1)
    streamed = scoring.scored_rows(spark, out, scoring.TEXT_SCORES, "doc_id")
    batch = text_plan.score_documents(text_plan.documents(spark, tables), model, extra=("received_at",))
    cols = ["doc_id", "probability", "prediction"]
    assert _rows(streamed, cols) == _rows(batch, cols)


@pytest.mark.parametrize("compact_every", [2, 10])
def test_upsert_stream_equals_batch_table_in_any_arrival_order(spark, data_root, tmp_path, compact_every):
    tables = f"{data_root}/odd"
    src = f"{tables}/weather_obs.parquet"
    landing = tmp_path / "landing"
    landing.mkdir()
    staged = tmp_path / "staged"
    staged.mkdir()
    names = _split_table(src, str(staged), 4)
    schema = spark.read.parquet(src).schema
    table, quarantine, ckpt = str(tmp_path / "t"), str(tmp_path / "q"), str(tmp_path / "c")
    # Later deliveries arrive first.
    for chunk in (names[3:], names[1:3], names[:1]):
        _arrive(str(staged), str(landing), chunk)
        result = observations.upsert_stream(
            spark, str(landing), schema, table, quarantine, ckpt, max_files_per_trigger=1, compact_every=compact_every
        )
    good, _ = weather_plan.split_quarantine(weather_plan.weather(spark, tables))
    expected = weather_plan.merge_observations(None, good)
    cols = ["station_id", "day", "obs_id", "loaded_at", "rain_today", "rainfall", "rain_tomorrow"]
    assert _rows(result, cols) == _rows(expected, cols)


@pytest.mark.parametrize("newest_first", [False, True])
def test_daily_accuracy_ignores_late_rows_in_any_order(spark, data_root, tmp_path, newest_first):
    tables = f"{data_root}/sf0.01"
    model = weather_plan.weather_tree_model(spark, tables)
    src = f"{tables}/weather_obs.parquet"
    landing = tmp_path / "landing"
    landing.mkdir()
    _split_table(src, str(landing), 2)
    files = sorted(landing.glob("*.parquet"), reverse=newest_first)
    for at, file in enumerate(files):
        os.utime(file, (1_700_000_000 + at, 1_700_000_000 + at))  # the order in which the stream reads them
    schema = spark.read.parquet(src).schema
    result = observations.daily_accuracy_stream(
        spark, str(landing), schema, model, str(tmp_path / "t"), str(tmp_path / "c"), max_files_per_trigger=1
    )
    raw = read_table(spark, tables, "weather_obs").toPandas()
    raw = raw.drop_duplicates("obs_id")
    got = {r["day"].isoformat(): (r["rows"], r["correct"]) for r in result.collect()}
    assert sum(v[0] for v in got.values()) > 0
    scored = weather_plan.score_rain(read_table(spark, tables, "weather_obs"), model).select("obs_id", "predicted_label")
    predicted = dict(scored.distinct().collect())
    # Brute force the kept-row count per day from the raw table.
    import pandas as pd

    day = pd.to_datetime(raw["obs_date"], format="%m/%d/%Y", errors="coerce").fillna(
        pd.to_datetime(raw["obs_date"], format="%Y-%m-%d", errors="coerce")
    )
    label = raw["rain_tomorrow"].str.strip().str.lower()
    ok = day.notna() & (pd.to_datetime(raw["loaded_at"]) < day + pd.Timedelta(days=3)) & label.isin(["yes", "no"])
    for c in weather_plan.FEATURES:
        ok &= raw[c].notna()
    counts = day[ok].dt.date.astype(str).value_counts().to_dict()
    assert {d: v[0] for d, v in got.items()} == counts
    right = ok & (raw["obs_id"].map(predicted).str.strip().str.lower() == label)
    hits = day[right].dt.date.astype(str).value_counts().to_dict()
    assert {d: v[1] for d, v in got.items()} == {d: hits.get(d, 0) for d in counts}


STREAMED = [
    ("delimited_lines", jobs.libsvm_stream_convert, ["line_id", "text"]),
    ("text_docs", jobs.text_stream_score, ["doc_id"]),
    ("weather_obs", jobs.weather_stream_score, ["obs_id"]),
    ("weather_obs", jobs.weather_stream_upsert, ["station_id", "day", "obs_id"]),
    ("weather_obs", jobs.weather_stream_daily_accuracy, ["day", "rows"]),
]


@pytest.mark.parametrize(("name", "job", "columns"), STREAMED, ids=[job.__name__ for _, job, _ in STREAMED])
def test_a_later_run_reads_only_new_files(spark, tables, tmp_path, name, job, columns):
    whole, grows, full = spark.read.parquet(f"{tables}/{name}.parquet"), tmp_path / "grows", tmp_path / "full"
    first, second = whole.randomSplit([0.7, 0.3], seed=4)
    first.coalesce(1).write.parquet(f"{grows}/{name}.parquet")
    whole.coalesce(1).write.parquet(f"{full}/{name}.parquet")
    streams = pathlib.Path(storage.work_root(spark)) / "streams"
    known = set(streams.glob("*"))
    early = job(spark, str(grows))
    rows = early.count()
    (folder,) = set(streams.glob("*")) - known
    assert len({p.name for p in folder.rglob("batch=*")}) == 1
    second.coalesce(1).write.mode("append").parquet(f"{grows}/{name}.parquet")
    both = job(spark, str(grows))
    assert set(streams.glob("*")) - known == {folder} and len({p.name for p in folder.rglob("batch=*")}) == 2
    assert early.count() == rows <= both.count()
    assert _rows(both, columns) == _rows(job(spark, str(full)), columns)
