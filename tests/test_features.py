"""Catalog cleaning: parsing, repair with the raw mean, statistics and z-scores."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from encore.operators import clustering, features
from encore.sources.schemas import CATALOG_RAW
from encore.spec import FEATURES


def _catalog(spark, rows):
    """Catalog rows with given text for every feature (small made-up inputs)."""
    data = []
    for i, cells in enumerate(rows):
        cells = cells if isinstance(cells, dict) else {f: cells for f in FEATURES}
        data.append((i, f"t{i}", "a", "g", *[cells.get(f, "0.5") for f in FEATURES]))
    return spark.createDataFrame(data, CATALOG_RAW)


def test_parse_feature_cases(spark):
    df = spark.createDataFrame(
        [(v,) for v in ["x", "0,5", "1.5", "NaN", "nan", " 0.25\t", "1.19e-06", "-7.3", ".5", "5.", "1.2.3", "-", "", None]],
        "v string",
    )
    got = [r[0] for r in df.select(features.parse_feature(F.col("v"))).collect()]
    assert got[0] is None and got[1] is None
    assert got[2] == 1.5 and math.isnan(got[3]) and math.isnan(got[4])
    assert got[5] == 0.25 and got[6] == 1.19e-06 and got[7] == -7.3
    assert got[8] == 0.5 and got[9] == 5.0
    assert got[10:] == [None, None, None, None]


def test_impute_uses_dirty_raw_mean(spark):
    cat = _catalog(spark, [{"energy": v} for v in ["0", "1", None, "5"]])
    parsed = features.cast_features(cat)
    means = features.raw_means(parsed)
    assert means["energy"] == pytest.approx(2.0)
    imputed = features.impute_features(parsed, means)
    got = [r["energy"] for r in imputed.orderBy("track_id").collect()]
    assert got == pytest.approx([0.0, 1.0, 2.0, 2.0])


def test_impute_ignores_nan_in_mean(spark):
    cat = _catalog(spark, [{"energy": v} for v in ["0.25", "0.75", "NaN"]])
    parsed = features.cast_features(cat)
    imputed = features.impute_features(parsed, features.raw_means(parsed))
    assert [r["energy"] for r in imputed.orderBy("track_id").collect()] == pytest.approx([0.25, 0.75, 0.5])


def test_all_null_column_takes_range_minimum_then_zero(spark):
    cat = _catalog(spark, [{"tempo": None}, {"tempo": "n/a"}, {"tempo": "?"}])
    prepared = features.prepare_catalog(cat)
    rows = prepared.imputed.collect()
    assert all(r["tempo"] == 40.0 for r in rows)
    assert all(r["tempo"] == 0.0 for r in prepared.zscored.collect())


def test_zscore_of_one_two_three(spark):
    cat = _catalog(spark, [{"danceability": v} for v in ["0.1", "0.2", "0.3"]])
    prepared = features.prepare_catalog(cat)
    got = [r["danceability"] for r in prepared.zscored.orderBy("track_id").collect()]
    assert got == pytest.approx([-1.0, 0.0, 1.0])


def test_single_row_has_null_sd_and_divisor_one(spark):
    cat = _catalog(spark, [{"energy": "0.4"}])
    parsed = features.cast_features(cat)
    stats = features.feature_stats_table(features.impute_features(parsed, features.raw_means(parsed)))
    row = stats.filter(F.col("feature") == "energy").first()
    assert row["n_rows"] == 1 and row["sd"] is None and row["divisor"] == 1.0


def test_quality_report_counts_each_cell_once(spark):
    cat = _catalog(spark, [{"energy": v} for v in [None, "", "  ", "NaN", "abc", "0,5", "2.5", "0.5"]])
    report = {r["feature"]: r for r in features.quality_report(cat).collect()}
    e = report["energy"]
    assert (e["n_missing"], e["n_nan"], e["n_unreadable"], e["n_out_of_range"]) == (3, 1, 2, 1)
    assert e["n_repaired"] == 7
    assert e["raw_mean"] == pytest.approx(1.5)


def test_constant_columns_standardise_to_zero(spark):
    rows = [(i, "t", "a", "g", *["0.3"] * len(FEATURES)) for i in range(1003)]
    raw = spark.createDataFrame(rows, CATALOG_RAW).repartition(7)
    prepared = features.prepare_catalog(raw)
    # 0.3 is out of range for some features, whose cells all become one mean.
    assert all(prepared.stats.divisor(f) == 1.0 for f in FEATURES)
    worst = prepared.zscored.agg(*[F.max(F.abs(f)).alias(f) for f in FEATURES]).first()
    assert all(v <= 1e-9 for v in worst)
    table = features.feature_stats_table(prepared.imputed)
    again = features.stats_as_table(spark, prepared.stats)
    assert sorted(table.collect()) == sorted(again.collect())
    scaled, _ = clustering.standard_scale(clustering.assemble_vectors(prepared.zscored))
    assert max(abs(x) for x in scaled.first()["scaled_features"]) == 0


def test_number_with_a_line_break_is_unreadable(spark):
    row = spark.createDataFrame([("0.5\n", "0.5\t")], "a string, b string").select(features.parse_feature(F.col("a")), features.parse_feature(F.col("b"))).first()
    assert row[0] is None and row[1] == 0.5


def test_one_pass_gives_the_statistics_of_the_repaired_columns(spark, sf0001):
    columns = {
        "acousticness": ["0.5", "0.5", "9"], "danceability": ["0.5", "0.5", "0.5"], "duration_ms": [None, "x", "NaN"],
        "energy": ["0.1", "0.9", None], "instrumentalness": ["7", "8", "9"],
    }
    rows = [("t", *[columns.get(f, ["0.3", "0.4", "50"])[i] for f in FEATURES]) for i in range(3)]
    made_up = spark.createDataFrame(rows, "track_name string, " + ", ".join(f"{f} string" for f in FEATURES))
    stored = spark.read.parquet(os.path.join(sf0001, "track_catalog.parquet"))
    for catalog in (made_up, made_up.limit(1), stored):
        parsed = features.cast_features(catalog)
        means, stats = features.repaired_stats(parsed)
        assert means == pytest.approx(features.raw_means(parsed))
        expected = features.collect_feature_stats(features.impute_features(parsed, means))
        assert stats.n_rows == expected.n_rows and stats.mean == pytest.approx(expected.mean, rel=1e-12)
        for f, sd in expected.sd.items():
            assert stats.sd[f] == (None if sd is None else pytest.approx(sd, rel=1e-9))
    assert features.repaired_stats(parsed.limit(0))[1].n_rows == 0
