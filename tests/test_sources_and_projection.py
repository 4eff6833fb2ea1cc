"""Delimited catalog files, and the profile projection identity."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from encore.operators import clustering, features, taste
from encore.sources.delimited import read_delimited
from encore.sources.tables import read_catalog_csv
from encore.spec import DEFAULT_SPEC, FEATURES


def test_delimited_catalog_reads_every_column_as_text(spark, scratch):
    path = os.path.join(scratch, "catalog.csv")
    # Another order than the table's, with columns that it does not have.
    header = ";".join(["popularity", *reversed(FEATURES), "genre", "track_name", "key", "artist_name"])
    values = [" 0,53", "NaN", "215373", "n/a", "1.19e-06", "", "-7.3", "?", "120", "1"]
    rows = [
        ";".join(["7", *["0.5"] * 10, "pop", "Song A", "C#", "Artist"]),
        ";".join(["8", *reversed(values), "rock", "Şarkı (Live)", "D", ""]),
    ]
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("\n".join([header, *rows]) + "\n")
    df = read_catalog_csv(spark, path)
    assert df.columns[:4] == ["track_id", "track_name", "artist_name", "genre"]
    assert all(t == "string" for name, t in df.dtypes if name != "track_id")
    got = df.orderBy("track_id").collect()
    assert got[1]["track_name"] == "Şarkı (Live)" and got[1]["acousticness"] == " 0,53"
    assert [r["track_id"] for r in got] == [0, 1]
    parsed = features.cast_features(df).orderBy("track_id").collect()
    assert parsed[1]["acousticness"] is None and parsed[1]["duration_ms"] == 215373.0


def test_catalog_file_without_a_needed_column_is_refused(spark, scratch):
    path = os.path.join(scratch, "catalog.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("track_name;artist_name\nSong A;Artist\n")
    with pytest.raises(ValueError, match="genre"):
        read_catalog_csv(spark, path)


ODD_VALUES = [None, "", " ", "  padded\t", 'say "hi"', '"', '""', "a;b", ";", "C:\\temp\\", "\\", '\\"', "line\nbreak", "\n", "\n\n;\n", "return\rhere", "cr\r\nlf", "end\r", "null", "NaN", "Ünïcödé 🎵", "\u2028", "#comment", "'", "=1+1", "x" * 3000]


def _written(rows, end="\n", quote_all=True):
    def field(value):
        value = value or ""
        plain = not quote_all and not set(value) & set('";\r\n')
        return value if plain else '"' + value.replace('"', '""') + '"'

    return "".join(";".join(map(field, row)) + end for row in rows)


def test_values_of_any_kind_survive_delivery(spark, scratch):
    rng = random.Random(3)
    rows = [(str(n), rng.choice(ODD_VALUES), rng.choice(ODD_VALUES), rng.choice(["", "x"])) for n in range(700)]
    header = ("n", "title", "artist name", "unused")
    parts = [rows[:300], rows[300:301], [], rows[301:]]
    for n, part in enumerate(parts):
        end, quote_all = (("\n", True), ("\r\n", False), ("\n", False), ("\n", False))[n]
        with open(os.path.join(scratch, f"part-{n}.csv"), "w", encoding="utf-8", newline="") as fh:
            fh.write(_written([header, *part], end, quote_all) + end * n)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        for size in ("128m", "700b"):  # whole files, and blocks that begin within records
            spark.conf.set("spark.sql.files.maxPartitionBytes", size)
            found = read_delimited(spark, scratch, ["title", "n", "artist name"]).orderBy("position").collect()
            assert [tuple(r) for r in found] == [(i, r[1] or None, r[0], r[2] or None) for i, r in enumerate(rows)]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_broken_deliveries_are_refused(spark, scratch):
    for name, texts in {"open": ['a;b\n1;"2\n3;4\n'], "headers": ["a;b\n1;2\n", "b;a\n1;2\n"]}.items():
        os.makedirs(f"{scratch}/{name}")
        for n, text in enumerate(texts):
            with open(f"{scratch}/{name}/{n}.csv", "w", encoding="utf-8") as fh:
                fh.write(text)
        with pytest.raises(ValueError, match="never closed" if name == "open" else "different headers"):
            read_delimited(spark, f"{scratch}/{name}", ["a"])


def test_profile_through_weights_and_fitted_scaler_equals_mean_zscore(spark):
    """Weighting, re-standardising and the fitted scaler cancel on a profile."""
    rng = np.random.default_rng(8)
    rows = [(i, f"t{i}", "a", "g", *[str(float(v)) for v in rng.uniform(0.05, 0.95, size=len(FEATURES))])
            for i in range(200)]
    schema = "track_id long, track_name string, artist_name string, genre string, " + ", ".join(
        f"{f} string" for f in FEATURES
    )
    raw = spark.createDataFrame(rows, schema)
    for f in ("duration_ms", "tempo", "loudness"):
        lo, hi = DEFAULT_SPEC.ranges[f]
        raw = raw.withColumn(f, (F.lit(lo) + F.col(f).cast("double") * (hi - lo)).cast("string"))
    prepared = features.prepare_catalog(raw)
    weighted = features.weight_features(prepared.zscored)
    scaled, scaler = clustering.standard_scale(clustering.assemble_vectors(weighted))
    members = [3, 17, 42, 99, 150]
    picked = weighted.filter(F.col("track_id").isin(members))
    stats = weighted.agg(*[F.avg(f).alias(f"m_{f}") for f in FEATURES], *[F.stddev(f).alias(f"s_{f}") for f in FEATURES]).first()
    profile = picked.agg(*[F.avg(f).alias(f) for f in FEATURES]).first()
    step = {f: (profile[f] - stats[f"m_{f}"]) / stats[f"s_{f}"] * DEFAULT_SPEC.weights[f] for f in FEATURES}
    one = spark.createDataFrame([tuple(step[f] for f in FEATURES)], ", ".join(f"{f} double" for f in FEATURES))
    full = scaler.transform(clustering.assemble_vectors(one)).select(vector_to_array("scaled_features")).first()[0]
    plain = taste.project_profiles(
        prepared.zscored.filter(F.col("track_id").isin(members)).groupBy(F.lit("L").alias("listener_id")).agg(
            *[F.avg(f).alias(f) for f in FEATURES]
        )
    ).first()["vector"]
    assert full == pytest.approx(plain, abs=1e-9)
