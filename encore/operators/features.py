"""Catalog feature cleaning: parse, repair, summarise and standardise.

Preparing the catalog takes one aggregate pass, from which both the raw means
that repair bad cells and the mean and sample deviation of the repaired columns
follow. It returns a single row (a few numbers per feature), which is brought to
the driver and applied as literals, so the row-level work is one codegen'd
projection.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.spec import DEFAULT_SPEC, FeatureSpec

# A decimal number: optional sign, digits with an optional fraction (or a
# bare fraction), optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
_EDGE_SPACES_TABS = r"^[ \t]+|[ \t]+$"
_BLANK = r"^\s*$"


def parse_feature(col: Column) -> Column:
    """Feature text to double: number text parses, ``NaN`` (any case) is NaN, else null."""
    text = F.regexp_replace(col, _EDGE_SPACES_TABS, "")
    return (
        F.when(F.lower(text) == "nan", F.lit(float("nan")))
        .when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))
        .otherwise(F.lit(None).cast("double"))
    )


def cast_features(catalog_raw: DataFrame, spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    """Replace each feature's text with its parsed double; other columns are kept."""
    return catalog_raw.withColumns({f: parse_feature(F.col(f)) for f in spec.names})


def raw_means(parsed: DataFrame, spec: FeatureSpec = DEFAULT_SPEC) -> dict[str, float]:
    """Mean of each parsed feature over values that are neither null nor NaN.

    Out-of-range values are included, as the cleaning step has always done;
    a column with no usable value falls back to its range minimum.
    """
    row = parsed.agg(
        *[F.avg(F.when(~F.isnan(f), F.col(f))).alias(f) for f in spec.names]
    ).first()
    return {f: (row[f] if row[f] is not None else spec.low(f)) for f in spec.names}


def _needs_repair(col: Column, low: float, high: float) -> Column:
    return col.isNull() | F.isnan(col) | (col < F.lit(low)) | (col > F.lit(high))


def impute_features(
    parsed: DataFrame, means: dict[str, float], spec: FeatureSpec = DEFAULT_SPEC
) -> DataFrame:
    """Replace null, NaN and out-of-range values with the feature's raw mean."""
    return parsed.withColumns(
        {
            f: F.when(_needs_repair(F.col(f), spec.low(f), spec.high(f)), F.lit(float(means[f])))
            .otherwise(F.col(f))
            for f in spec.names
        }
    )


@dataclass(frozen=True)
class FeatureStats:
    """Row count, and mean and sample deviation of each repaired feature."""

    n_rows: int
    mean: dict[str, float]
    sd: dict[str, float | None]

    def divisor(self, name: str) -> float:
        sd = self.sd[name]
        return 1.0 if sd is None or sd == 0.0 else sd


def _stats_aggregates(spec: FeatureSpec) -> list[Column]:
    cols = [F.count(F.lit(1)).alias("n_rows")]
    for f in spec.names:
        # Sums of equal values round, so a constant column is told by its range.
        constant = F.min(f) == F.max(f)
        cols.append(F.when(constant, F.min(f)).otherwise(F.avg(f)).alias(f"{f}__mean"))
        cols.append(F.when(constant & (F.count(f) > 1), 0.0).otherwise(F.stddev_samp(f)).alias(f"{f}__sd"))
    return cols


def collect_feature_stats(imputed: DataFrame, spec: FeatureSpec = DEFAULT_SPEC) -> FeatureStats:
    row = imputed.agg(*_stats_aggregates(spec)).first()
    return FeatureStats(
        n_rows=int(row["n_rows"]),
        mean={f: row[f"{f}__mean"] for f in spec.names},
        sd={f: row[f"{f}__sd"] for f in spec.names},
    )


def repaired_stats(parsed: DataFrame, spec: FeatureSpec = DEFAULT_SPEC) -> tuple[dict[str, float], FeatureStats]:
    """The raw means that repair cells, and the statistics that the repaired columns will have, in one pass.

    A repaired column holds its valid values and as many times the raw mean as
    there are other cells, so its mean and deviation follow from those of the
    valid values.
    """
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for f in spec.names:
        valid = F.when(~_needs_repair(F.col(f), spec.low(f), spec.high(f)), F.col(f))
        raw = F.avg(F.when(~F.isnan(f), F.col(f)))
        parts = {"raw": raw, "n": F.count(valid), "mean": F.avg(valid), "var": F.var_pop(valid), "low": F.min(valid), "high": F.max(valid)}
        aggs.append(F.struct(*[value.alias(name) for name, value in parts.items()]).alias(f))
    row = parsed.agg(*aggs).first()
    n, means, mean, sd = row["n_rows"], {}, {}, {}
    for f in spec.names:
        valid = row[f]
        means[f] = spec.low(f) if valid["raw"] is None else valid["raw"]
        repaired = n - valid["n"]
        values = {valid["low"], valid["high"], means[f] if repaired else valid["low"]} - {None}
        if len(values) <= 1:
            mean[f], sd[f] = values.pop() if values else means[f], 0.0 if n > 1 else None
            continue
        mean[f] = (valid["n"] * valid["mean"] + repaired * means[f]) / n
        squares = valid["n"] * (valid["var"] + (valid["mean"] - mean[f]) ** 2) + repaired * (means[f] - mean[f]) ** 2
        sd[f] = math.sqrt(squares / (n - 1))
    return means, FeatureStats(n, mean, sd)


def feature_stats_table(imputed: DataFrame, spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    """One row per feature: position, row count, mean, sample sd and the z-score divisor."""
    wide = imputed.agg(*_stats_aggregates(spec))
    entries = [
        F.struct(
            F.lit(f).alias("feature"),
            F.lit(i).alias("position"),
            F.col(f"{f}__mean").alias("mean"),
            F.col(f"{f}__sd").alias("sd"),
        )
        for i, f in enumerate(spec.names)
    ]
    long = wide.select("n_rows", F.explode(F.array(*entries)).alias("s"))
    return long.select(
        F.col("s.feature").alias("feature"),
        F.col("s.position").alias("position"),
        F.col("n_rows"),
        F.col("s.mean").alias("mean"),
        F.col("s.sd").alias("sd"),
        F.when(F.col("s.sd").isNull() | (F.col("s.sd") == 0), F.lit(1.0))
        .otherwise(F.col("s.sd"))
        .alias("divisor"),
    )


def stats_as_table(spark: SparkSession, stats: FeatureStats) -> DataFrame:
    """The rows of :func:`feature_stats_table` from statistics already at hand."""
    rows = [(f, i, stats.n_rows, stats.mean[f], stats.sd[f], stats.divisor(f)) for i, f in enumerate(stats.mean)]
    return spark.createDataFrame(rows, "feature string, position int, n_rows long, mean double, sd double, divisor double")


def stats_from_table(stats: DataFrame) -> FeatureStats:
    """Rebuild ``FeatureStats`` from a written feature-statistics table."""
    rows = stats.collect()
    return FeatureStats(
        n_rows=int(rows[0]["n_rows"]),
        mean={r["feature"]: r["mean"] for r in rows},
        sd={r["feature"]: r["sd"] for r in rows},
    )


def zscore_features(imputed: DataFrame, stats: FeatureStats, spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    """``(x - mean) / divisor`` per feature, the divisor being sd or 1 when sd is null or 0."""
    return imputed.withColumns(
        {
            f: (F.col(f) - F.lit(float(stats.mean[f]))) / F.lit(float(stats.divisor(f)))
            for f in spec.names
        }
    )


def weight_features(zscored: DataFrame, spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    """Multiply each z-scored feature by its importance weight."""
    return zscored.withColumns({f: F.col(f) * F.lit(float(spec.weights[f])) for f in spec.names})


@dataclass(frozen=True)
class PreparedCatalog:
    """The standardised catalog with the statistics used to build it."""

    zscored: DataFrame
    imputed: DataFrame
    means: dict[str, float]
    stats: FeatureStats


def prepare_catalog(catalog_raw: DataFrame, spec: FeatureSpec = DEFAULT_SPEC) -> PreparedCatalog:
    """Parse, repair and standardise every catalog row; nothing is dropped.

    Weights are left out of the stored values: a weighted z-score is later
    divided by its own spread (w), so weighting never changes a result.
    """
    parsed = cast_features(catalog_raw, spec)
    means, stats = repaired_stats(parsed, spec)
    imputed = impute_features(parsed, means, spec)
    return PreparedCatalog(zscore_features(imputed, stats, spec), imputed, means, stats)


def quality_report(catalog_raw: DataFrame, spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    """Per feature, how many cells were missing, NaN, unreadable or out of range.

    One aggregate pass over the raw text and its parsed value gives every
    count and the raw mean that repairs use.
    """
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for f in spec.names:
        raw = F.col(f)
        parsed = parse_feature(raw)
        missing = raw.isNull() | raw.rlike(_BLANK)
        nan = ~missing & F.isnan(parsed)
        unreadable = ~missing & parsed.isNull()
        usable = ~missing & parsed.isNotNull() & ~F.isnan(parsed)
        out_of_range = usable & ((parsed < F.lit(spec.low(f))) | (parsed > F.lit(spec.high(f))))
        aggs += [
            F.count_if(missing).alias(f"{f}__missing"),
            F.count_if(nan).alias(f"{f}__nan"),
            F.count_if(unreadable).alias(f"{f}__unreadable"),
            F.count_if(out_of_range).alias(f"{f}__oor"),
            F.avg(F.when(usable, parsed)).alias(f"{f}__mean"),
        ]
    wide = catalog_raw.agg(*aggs)
    entries = [
        F.struct(
            F.lit(f).alias("feature"),
            F.col(f"{f}__missing").alias("n_missing"),
            F.col(f"{f}__nan").alias("n_nan"),
            F.col(f"{f}__unreadable").alias("n_unreadable"),
            F.col(f"{f}__oor").alias("n_out_of_range"),
            F.coalesce(F.col(f"{f}__mean"), F.lit(spec.low(f))).alias("raw_mean"),
        )
        for f in spec.names
    ]
    long = wide.select("n_rows", F.explode(F.array(*entries)).alias("s"))
    return long.select(
        F.col("s.feature").alias("feature"),
        F.col("n_rows"),
        F.col("s.n_missing").alias("n_missing"),
        F.col("s.n_nan").alias("n_nan"),
        F.col("s.n_unreadable").alias("n_unreadable"),
        F.col("s.n_out_of_range").alias("n_out_of_range"),
        (F.col("s.n_missing") + F.col("s.n_nan") + F.col("s.n_unreadable") + F.col("s.n_out_of_range")).alias(
            "n_repaired"
        ),
        F.col("s.raw_mean").alias("raw_mean"),
    )
