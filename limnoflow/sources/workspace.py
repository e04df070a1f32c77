"""Importing a legacy workspace of CSV files into long tables, and writing its wide files.

A series is labelled ``{station}_{parameter}_{unit}``.  Narrow files are named
after their series and hold an unnamed row-number column, a ``date`` column and
one value column.  Wide files have a ``date`` column and one column per series,
headed by its label.  Stations may contain spaces, dots and underscores, so
labels are split from the right.  All files of a folder are read in one scan;
what a column holds follows from its file's header line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from limnoflow.sources.sinks import export_model_csv, to_wide

# station, then parameter, then unit, split from the right of the label
LABEL = r"^(.+)_([^_]+)_([^_]+)$"
#: A comma outside of double quotes.
SEPARATOR = r',(?=(?:[^"]*"[^"]*")*[^"]*$)'


def series_label(station: str | Column, parameter: str | Column, unit: str | Column) -> Column:
    """The label of a series; a slash in the unit becomes a hyphen, as file names need it."""
    return F.concat_ws("_", station, parameter, F.regexp_replace(unit, "/", "-"))


def _cells(line: str) -> Column:
    """The fields of a CSV line without their quotes and outer blanks."""
    unquote = lambda x: F.replace(F.regexp_replace(F.trim(x), '^"|"$', ""), F.lit('""'), F.lit('"'))
    return F.transform(F.split(line, SEPARATOR), unquote)


def read_series_csv(spark: SparkSession, paths: list[str] | str, null_tokens: tuple[str, ...] = ("NA", "")) -> DataFrame:
    """Long observations (station, parameter, unit, date, value, source_file) from narrow and wide legacy files.

    ``paths`` are files, folders or globs.  The column ``date`` holds ISO dates
    or timestamps; the columns after it hold values.  A column whose header is
    no label takes its file's name.  Unparsable values and the null tokens
    become null; rows without a date are left out.
    """
    lines = spark.read.text(paths).select(_cells("value").alias("cells"), F.col("_metadata.file_name").alias("source_file"))
    at = F.array_position(F.transform("cells", lambda x: F.lower(x)), "date").cast("int")
    headers = lines.where(at > 0).select("source_file", at.alias("at"), F.col("cells").alias("headers"))
    rows = lines.join(headers.dropDuplicates(["source_file"]), "source_file")
    after = lambda cells: F.slice(cells, F.col("at") + 1, F.size("headers"))
    # the file name arrives percent-encoded (a space as %20, a caret as %5E); decode every escape,
    # keeping a literal plus sign, and keep the raw name if it holds a stray percent sign
    escaped = F.regexp_replace("source_file", r"\+", "%2B")
    name = F.regexp_replace(F.coalesce(F.try_url_decode(escaped), F.col("source_file")), r"\.csv$", "")
    values = rows.select(
        "source_file", F.try_to_date(F.substring(F.get("cells", F.col("at") - 1), 1, 10), "yyyy-MM-dd").alias("date"),
        F.explode(F.arrays_zip(after("headers").alias("header"), after("cells").alias("text"))).alias("c"),
    ).where(F.col("date").isNotNull())
    label = F.when(F.col("c.header").rlike(LABEL), F.col("c.header")).otherwise(name)
    return values.select(
        *(F.regexp_extract(label, LABEL, k).alias(part) for k, part in enumerate(("station", "parameter", "unit"), 1)),
        "date", F.when(~F.col("c.text").isin(*null_tokens), F.col("c.text").try_cast("double")).alias("value"), "source_file",
    )


def write_wide_series(series: DataFrame, path: str) -> None:
    """Write (station, parameter, unit, date, value) as wide CSV files: a row per date and a column per series."""
    labelled = series.select("date", series_label("station", "parameter", "unit").alias("series"), "value")
    export_model_csv(to_wide(labelled, ["date"], "series", "value"), path)
