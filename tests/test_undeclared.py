"""Undeclared CSV files: types decided by every field, exact profiles, typed tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrameWriter

from loopstat.sources import undeclared

# made-up table: 'late' turns into text in its last line, 'when' holds one instant in two spellings
LINES = [
    'id,amount,when,late,none,name,long',
    '1,2.5,2026-11-01 01:00:00-08,1,,"a, b",99999999999999999999',
    '2,-1e3,2026-11-01 02:00:00-07,2,,"two\nlines",1',
    '-3,.5,,3,, ,2',
    '2,7,2026-11-01 01:00:00-07,x,,,2',
]
EXPECTED = {
    "id": ("integer", 4, 4, 3), "amount": ("double", 4, 4, 4), "when": ("timestamp", 4, 3, 2), "late": ("string", 4, 4, 4),
    "none": ("string", 4, 0, 0), "name": ("string", 4, 3, 3), "long": ("integer", 4, 4, 3),
}


def _profiles(df):
    return {r["column_name"]: tuple(r)[2:] for r in df.collect()}


def test_types_and_profiles_come_from_every_field(spark, tmp_path):
    (tmp_path / "raw.csv").write_text("\n".join(LINES) + "\n")
    out = str(tmp_path / "out")
    assert _profiles(undeclared.load_tables(spark, {"t": str(tmp_path / "raw.csv")}, out)) == EXPECTED
    table = spark.read.parquet(f"{out}/t")
    assert dict(table.dtypes) == {"id": "bigint", "amount": "double", "when": "timestamp", "late": "string", "none": "string",
                                  "name": "string", "long": "string"}
    rows = {(r["id"], r["late"]): r for r in table.collect()}
    assert rows[1, "1"]["name"] == "a, b" and rows[2, "2"]["name"] == "two\nlines" and rows[-3, "3"]["name"] == " "
    assert rows[1, "1"]["long"] == "99999999999999999999"
    assert rows[2, "2"]["amount"] == -1000.0
    assert rows[2, "x"]["when"] - rows[1, "1"]["when"] == dt.timedelta(hours=-1)


def test_order_of_lines_does_not_matter_and_short_lines_are_set_aside(spark, tmp_path):
    (tmp_path / "raw.csv").write_text("\n".join([LINES[0], "5,6", *reversed(LINES[1:])]) + "\n")
    (tmp_path / "header.csv").write_text("a,b\n")
    out = str(tmp_path / "out")
    found = undeclared.load_tables(spark, {"t": str(tmp_path / "raw.csv"), "e": str(tmp_path / "header.csv")}, out)
    assert _profiles(found.where("table_name = 't'")) == EXPECTED
    assert _profiles(found.where("table_name = 'e'")) == {c: ("string", 0, 0, 0) for c in "ab"}
    assert spark.read.option("header", True).csv(f"{out}/_quarantine/t").count() == 1


def test_only_real_times_of_the_exact_form_are_timestamps(spark):
    forms = {"2026-11-01 01:00:00-08": "timestamp", "2026-11-01 01:00:00+0530": "timestamp", "2026-02-30 01:00:00-08": "string",
             "0000-01-01 01:00:00-08": "string", "2026-11-01 24:00:00-08": "string", "2026-11-01 01:00:00": "string",
             "2026-11-01T01:00:00-08": "string", "2026-11-01 01:00:00-19": "string", " 2026-11-01 01:00:00-08": "string"}
    table = spark.createDataFrame([tuple(forms)], [f"c{i}" for i in range(len(forms))])
    found = {r["position"]: r["value_type"] for r in undeclared.column_profiles(table).collect()}
    assert [found[i] for i in range(len(forms))] == list(forms.values())


def test_times_are_read_without_a_format_pattern(spark):
    plan = undeclared.column_profiles(spark.createDataFrame([("1",)], ["a"]))._jdf.queryExecution().toString()
    assert "gettimestamp" not in plan.lower() and "try_to_timestamp" not in plan.lower()


def test_only_a_source_with_faulty_lines_is_read_again_for_them(spark, tmp_path, monkeypatch):
    sources = {"whole": "a,b\n1,2\n,\n1,2\n", "some": "a,b\n1,2\n3\n", "none": "a,b\n1\n1,2,3\n", "header": "a,b\n"}  # made-up lines
    for name, lines in sources.items():
        (tmp_path / f"{name}.csv").write_text(lines)
    write, scans = DataFrameWriter.csv, {}

    def noted(self, path, *args, **kwargs):
        scans[path.rsplit("/", 1)[1]] = "csv" in self._df._jdf.queryExecution().optimizedPlan().toString()
        write(self, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "csv", noted)
    out = str(tmp_path / "out")
    found = undeclared.load_tables(spark, {name: str(tmp_path / f"{name}.csv") for name in sources}, out)
    assert not scans["whole"] and scans["some"] and scans["none"]
    aside = {name: spark.read.option("header", True).csv(f"{out}/_quarantine/{name}") for name in sources}
    assert all(df.columns == ["a", "b", "failed_columns", "raw_line"] for df in aside.values())
    assert {name: sorted(r["raw_line"] for r in df.collect()) for name, df in aside.items()} == {
        "whole": [], "some": ["3"], "none": ["1", "1,2,3"], "header": []}
    assert _profiles(found.where("table_name = 'whole'")) == {"a": ("integer", 3, 2, 1), "b": ("integer", 3, 2, 1)}
    assert spark.read.parquet(f"{out}/whole").count() == 3 and spark.read.parquet(f"{out}/none").count() == 0
