"""LIBSVM validation and parsing, and delimited-to-LIBSVM conversion, on small made-up lines."""

from __future__ import annotations

from tablefit.sources import delimited, libsvm


def _lines(spark, texts, file_name="demo/train-00000.txt"):
    rows = [(i + 1, file_name, t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "line_id long, file_name string, line string")


def test_validation_reasons_in_order(spark):
    cases = {
        "": "empty",
        "   \t ": "empty",
        "x 1:2": "bad_label",
        "? 1:2": "bad_label",
        "1 1:2:3": "bad_token",
        "1 12": "bad_token",
        "1 0:5": "bad_index",
        "1 a:5": "bad_index",
        "1 -1:5": "bad_index",
        "1 1:?": "bad_value",
        "1 1:": "bad_value",
        "1 2:1 1:1": "unordered",
        "1 1:1 1:2": "unordered",
        "1 0:1 1:?": "bad_index",
        "2.0 1:.5 2:-.5 3:1e3": None,
        " 1\t1:1  2:2 ": None,
        "4": None,
    }
    parsed = libsvm.parse_lines(_lines(spark, list(cases))).orderBy("line_id").collect()
    for row, (text, reason) in zip(parsed, cases.items()):
        assert row["reason"] == reason, text


def test_equivalent_spellings_read_the_same(spark):
    df = _lines(spark, ["1 1:.5 3:2", "1.0\t1:0.5   3:2.0"])
    rows = libsvm.valid_lines(df).orderBy("line_id").collect()
    assert rows[0]["label"] == rows[1]["label"] == 1.0
    assert rows[0]["indices"] == rows[1]["indices"] == [0, 2]
    assert rows[0]["values"] == rows[1]["values"] == [0.5, 2.0]


def test_width_and_dense_vectors(spark):
    df = _lines(spark, ["1 1:1 4:4", "0 2:2", "bad line"])
    parsed = libsvm.valid_lines(df)
    width = libsvm.width_of(parsed)
    assert width == 4
    dense = libsvm.with_dense(parsed, width).orderBy("line_id").select("dense").collect()
    assert [r["dense"] for r in dense] == [[1.0, 0.0, 0.0, 4.0], [0.0, 2.0, 0.0, 0.0]]


def test_dataset_and_kind_from_file_name(spark):
    df = spark.createDataFrame(
        [(1, "rain/train-00001.txt", "1 1:1"), (2, "rain/test-00002.txt", "0 1:2")],
        "line_id long, file_name string, line string",
    )
    rows = libsvm.valid_lines(df).orderBy("line_id").collect()
    assert [(r["dataset"], r["kind"]) for r in rows] == [("rain", "train"), ("rain", "test")]
    assert libsvm.valid_lines(df, "rain", "test").count() == 1


def test_written_text_reads_back_exactly(spark, scratch):
    df = _lines(spark, ["2 1:0.25 2:0 5:-3.5", "4 3:1e-05", "2 1:7"])
    parsed = libsvm.valid_lines(df)
    text = parsed.select(libsvm.to_text(parsed).alias("text"))
    libsvm.write_text(text, scratch)
    back = libsvm.read_files(spark, scratch, 5).collect()
    got = sorted((r["label"], tuple(r["features"].toArray())) for r in back)
    assert got == [
        (2.0, (0.25, 0.0, 0.0, 0.0, -3.5)),
        (2.0, (7.0, 0.0, 0.0, 0.0, 0.0)),
        (4.0, (0.0, 0.0, 1e-05, 0.0, 0.0)),
    ]


def _delimited(spark, rows):
    return spark.createDataFrame(
        [(i + 1, f, line) for i, (f, line) in enumerate(rows)], "line_id long, file_name string, line string"
    )


def test_comma_conversion_rules(spark):
    rows = [
        ("clinic/lung-00000.csv", "status,site,days"),
        ("clinic/lung-00000.csv", "2,27,823\r"),
        ("clinic/lung-00000.csv", "1,NA,5"),
        ("clinic/lung-00000.csv", "1,,5,"),
        ("clinic/lung-00000.csv", ""),
        ("clinic/tumor-00000.csv", "4, 3,?"),
        ("clinic/tumor-00000.csv", "2,.28, 7"),
    ]
    out = delimited.comma_rows_to_libsvm(_delimited(spark, rows)).orderBy("line_id").collect()
    assert [(r["line_id"], r["text"]) for r in out] == [(2, "2 1:27 2:823"), (4, "1 2:5"), (7, "2 1:.28 2:7")]


def test_tab_conversion_keeps_every_non_empty_row(spark):
    rows = [
        ("meters/dump-00000.tsv", "1\t0.5\t\t-2"),
        ("meters/dump-00000.tsv", "  "),
        ("meters/dump-00000.tsv", "3\t?\tNA"),
    ]
    out = delimited.tab_rows_to_libsvm(_delimited(spark, rows)).orderBy("line_id").collect()
    assert [r["text"] for r in out] == ["1 1:0.5 3:-2", "3 1:? 2:NA"]
    for r in out:
        fields = rows[r["line_id"] - 1][1].split("\t")
        assert r["text"].count(":") == sum(1 for f in fields[1:] if f.strip())


def test_sentinel_rows_dropped_without_trimming(spark):
    df = spark.createDataFrame(
        [(1, ["2", "?", "3"]), (2, ["2", " ?", "NA"]), (3, None), (4, ["1", None])],
        "line_id long, fields array<string>",
    )
    kept = delimited.drop_sentinel_rows(df).orderBy("line_id").select("line_id").collect()
    assert [r["line_id"] for r in kept] == [2, 3, 4]


def test_conversion_has_no_shuffle(spark):
    df = _delimited(spark, [("clinic/lung-00000.csv", "1,2,3")])
    plan = delimited.delimited_to_libsvm(df)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_converted_text_lands_in_one_folder_per_input_file(spark, tmp_path):
    rows = [
        ("clinic/lung-00000.csv", "1,2,3"),
        ("clinic/lung-00001.csv", "2,,4"),
        ("meters/dump-00000.tsv", "3\t1.5"),
    ]
    converted = delimited.delimited_to_libsvm(_delimited(spark, rows))
    delimited.write_per_file(converted, str(tmp_path / "out"))
    folders = sorted(p.name for p in (tmp_path / "out").iterdir() if p.is_dir())
    assert len(folders) == 3 and all(f.startswith("file_name=") for f in folders)
    texts = sorted(r["value"] for r in spark.read.text(str(tmp_path / "out")).collect())
    assert texts == ["1 1:2 2:3", "2 2:4", "3 1:1.5"]
