"""Delimited text files of any size, read in parallel with quoted line breaks and exact row positions.

Spark splits a text file into blocks of lines. Whether a line break ends a
record depends on the quotes before it, so each block first counts its quotes
and, for both cases, its records. Running totals over the few blocks then tell
every line which record it belongs to. Only records of several lines are put
together in a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore import storage


def _numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every line of the files, with what it takes to number its record."""
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("line"),
        "value",
        ((F.length("value") - F.length(F.translate("value", '"', ""))) % 2).alias("odd"),
    )
    block = Window.partitionBy("file", "block").orderBy("line")
    before = F.coalesce(F.sum("odd").over(block.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)) % 2
    lines = lines.withColumn("quoted", before)
    so_far = block.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    filled = ~F.col("value").isin("", "\r")
    # How many records have begun, if the block starts outside of quotes or within them.
    counts = [F.count_if(filled & (F.col("quoted") == state)).over(so_far) for state in (0, 1)]
    return lines.withColumn("begun", F.array(*counts))


def _block_totals(lines: DataFrame) -> DataFrame:
    """For each block, whether it starts ``within`` quotes and how many records began before it.

    There is one row for each block of a file (128 MB by default), so the two
    totals over all files are short.
    """
    blocks = lines.groupBy("file", "block").agg((F.sum("odd") % 2).alias("odd"), F.max(F.struct("line", "begun"))["begun"].alias("begun"))
    in_file = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("within", (F.coalesce(F.sum("odd").over(in_file), F.lit(0)) % 2).cast("int"))
    blocks = blocks.withColumn("_records", F.get("begun", "within"))
    earlier = Window.orderBy("file", "block").rowsBetween(Window.unboundedPreceding, -1)
    return blocks.select(
        "file", "block", "within", "odd",
        F.coalesce(F.sum("_records").over(in_file), F.lit(0)).alias("before_in_file"),
        F.coalesce(F.sum("_records").over(earlier), F.lit(0)).alias("before"),
        F.dense_rank().over(Window.orderBy("file")).alias("files"),
    )


def read_delimited(spark: SparkSession, path: str, columns: list[str], sep: str = ";") -> DataFrame:
    """(position, *columns) of a delimited file, or of a folder of such files in the order of their names.

    Every file begins with a header line; columns are found by their names in
    it and others are ignored. ``position`` counts data rows from 0 across all
    files. All values are text, exactly as delivered: a field in double quotes
    may hold separators, line breaks and doubled quotes. An empty field is null.
    Lines may end with a carriage return, and blank lines are skipped. A missing
    column, files with different headers and a quote that is never closed are
    errors. Files without any line give no rows.
    """
    out = storage.new_run_dir(spark, "delimited")
    lines = storage.write_table(_numbered_lines(spark, path), f"{out}/lines")
    blocks = storage.write_table(_block_totals(lines), f"{out}/blocks")
    open_files = blocks.groupBy("file").agg((F.sum("odd") % 2).alias("odd")).filter("odd = 1").select("file").limit(1).collect()
    if open_files:
        raise ValueError(f"{open_files[0]['file']} has a quote that is never closed")

    placed = lines.join(blocks.drop("odd"), ["file", "block"])
    begun = F.get("begun", "within")
    placed = placed.select(
        "block", "line", "value", "odd",
        ((F.col("quoted") + F.col("within")) % 2 == 0).alias("outside"),
        (F.col("before_in_file") + begun).alias("in_file"),
        (F.col("before") + begun - F.col("files") - 1).alias("position"),
    ).filter(~F.col("outside") | ~F.col("value").isin("", "\r"))

    options = {"sep": sep, "quote": '"', "escape": '"', "multiLine": "true", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "maxCharsPerColumn": "-1"}
    lines = placed.filter("in_file = 1 and outside").select(F.regexp_replace("value", "^\ufeff|\r$", "").alias("line")).distinct().collect()
    headers = {_fields(spark, r["line"], options) for r in lines}
    if len(headers) > 1:
        raise ValueError(f"the files of {path} have different headers")
    names = headers.pop() if headers else tuple(columns)
    missing = [name for name in columns if name not in names]
    if missing:
        raise ValueError(f"{path} has no column {', '.join(missing)}")

    rows = placed.filter("in_file > 1")
    whole = rows.filter("outside and odd = 0").select("position", F.col("value").alias("record"))
    parts = rows.filter("not outside or odd = 1").groupBy("position").agg(F.sort_array(F.collect_list(F.struct("block", "line", "value"))).alias("parts"))
    records = whole.union(parts.select("position", F.array_join("parts.value", "\n")))
    schema = ", ".join(f"c{i} string" for i in range(len(names)))
    fields = F.from_csv(F.regexp_replace("record", r"\r\z", ""), schema, options)
    parsed = records.select("position", fields.alias("fields"))
    return parsed.select("position", *[F.nullif(F.col(f"fields.c{names.index(name)}"), F.lit("")).alias(name) for name in columns])


def _fields(spark: SparkSession, line: str, options: dict[str, str]) -> tuple[str, ...]:
    """The fields of one line, as the rows will be read."""
    schema = ", ".join(f"c{i} string" for i in range(line.count(options["sep"]) + 1))
    row = spark.range(1).select(F.from_csv(F.lit(line), schema, options).alias("f")).first()["f"]
    return tuple(name for name in row if name is not None)
