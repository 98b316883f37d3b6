"""Parsing raw delivery CSV lines, each file by its own header.

Delivery files arrive as (source_file, line_no, line) rows. Line 1 of
each file names its columns; files use different layouts, so fields are
mapped to columns by name, never by position alone. Parsing stays on the
JVM: one anchored regular expression walks the fields of a line
(`regexp_extract_all` with `\\G`, so each field must start where the
previous one ended), and field values are unquoted with string
functions. No Python runs per line.

Field grammar (comma-separated):
  * a quoted field: a double quote, any text with inner quotes doubled, a
    closing quote (anything after the closing quote up to the next comma
    is kept, as lenient CSV readers do);
  * an unquoted field: text without commas that does not start with a
    quote;
  * an empty field.
A field that opens a quote and never closes it stops the walk; such a
line is 'unterminated_quote'. A line whose field count differs from its
header's is 'field_count'. An empty unquoted field is NULL; a quoted
empty field is empty text.

Lines are joined to their file's header (one row per file); that table is
broadcast only when its checked row count is small, otherwise joined by
shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadence import config
from cadence.session import materialize

# One field, preceded by its separator; the line is prefixed with a comma
# so every match is non-empty and the \G anchor chains the matches.
# Possessive quantifiers consume whole runs of text without backtracking,
# so the regex engine's stack depth does not grow with the field length.
FIELD_PATTERN = r'\G,(?:"(?:[^"]++|"")*+"[^,]*+|[^,"][^,]*+|)'
QUOTED_PATTERN = r'^"((?:[^"]++|"")*+)"(.*)$'

# Columns of a parsed delivery row, in output order, with their types.
PARSED_COLUMNS = (
    ("track_id", T.StringType()),
    ("artists", T.StringType()),
    ("album_name", T.StringType()),
    ("track_name", T.StringType()),
    ("popularity", T.StringType()),
    ("duration_ms", T.LongType()),
    ("explicit", T.BooleanType()),
    *[(f, T.DoubleType()) for f in config.AUDIO_FEATURES],
    ("track_genre", T.StringType()),
)

# Tables with a row for each file or split are broadcast up to this many rows.
SIDE_BROADCAST_LIMIT = 200_000


def read_csv_files(spark: SparkSession, path: str) -> DataFrame:
    """Raw CSV files as (source_file, line_no, line) rows, ready for header-driven parsing.

    Large files are read in splits by many tasks. A task knows where in the
    file its split begins, but not how many lines lie before, so each line is
    first stored with its split and its place in it. The lines of each split
    are then counted, and running sums over a file's splits turn the places
    into line numbers. However the files are cut, the numbers are the same.

    `source_file` is the file's path, or the value of a partition folder
    `source_file=...`. Carriage returns stay on the lines, as delivered.
    """
    text = spark.read.option("lineSep", "\n").text(path)
    name = F.col("source_file") if "source_file" in text.columns else F.col("_metadata.file_path")
    stored = materialize(
        text.select(
            name.cast("string").alias("source_file"),
            F.col("_metadata.file_block_start").alias("_split"),
            F.monotonically_increasing_id().alias("_place"),
            F.col("value").alias("line"),
        ),
        "csv-lines",
    )
    earlier = Window.partitionBy("source_file").orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    splits = (
        stored.groupBy("source_file", "_split")
        .agg(F.min("_place").alias("_first"), F.count(F.lit(1)).alias("_lines"))
        .withColumn("_before", F.coalesce(F.sum("_lines").over(earlier), F.lit(0)))
        .drop("_lines")
    )
    side = F.broadcast(splits) if splits.count() <= SIDE_BROADCAST_LIMIT else splits
    line_no = F.col("_before") + F.col("_place") - F.col("_first") + 1
    return stored.join(side, ["source_file", "_split"]).select("source_file", line_no.cast("int").alias("line_no"), "line")


def strip_cr(c: Column) -> Column:
    """The line without one trailing carriage return."""
    return F.regexp_replace(c, r"\r\z", "")


def field_tokens(text: Column) -> Column:
    """The raw field tokens of a line, each with its leading comma."""
    return F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(FIELD_PATTERN), 0)


def _unquote(token: Column) -> Column:
    body = F.substring(token, 2, 1 << 30)
    inner = F.regexp_extract(body, QUOTED_PATTERN, 1)
    tail = F.regexp_extract(body, QUOTED_PATTERN, 2)
    quoted = F.concat(F.regexp_replace(inner, '""', '"'), tail)
    return (
        F.when(body == "", F.lit(None).cast("string"))
        .when(F.startswith(body, F.lit('"')), quoted)
        .otherwise(body)
    )


def annotate_lines(lines: DataFrame) -> DataFrame:
    """Adds text (CR removed), has_cr, blank, tokens, fields and unterminated flags."""
    text = strip_cr(F.col("line"))
    tokens = field_tokens(F.col("_text"))
    matched = F.aggregate(F.col("_tokens"), F.lit(0), lambda acc, t: acc + F.length(t))
    return (
        lines.withColumn("_text", text)
        .withColumn("has_cr", F.endswith(F.col("line"), F.lit("\r")))
        .withColumn("blank", F.col("_text") == "")
        .withColumn("_tokens", tokens)
        .withColumn("unterminated", matched != F.length(F.col("_text")) + 1)
        .withColumn("fields", F.size("_tokens"))
    )


def headers(lines: DataFrame) -> DataFrame:
    """One row per file: header text, its column names and their count."""
    head = lines.filter(F.col("line_no") == 1).select(
        "source_file", strip_cr(F.col("line")).alias("header")
    )
    return head.withColumn("header_names", F.split("header", ",")).withColumn(
        "expected", F.size("header_names")
    )


def _with_headers(annotated: DataFrame, heads: DataFrame) -> DataFrame:
    heads = heads.select("source_file", "header_names", "expected")
    side = F.broadcast(heads) if heads.count() <= SIDE_BROADCAST_LIMIT else heads
    return annotated.join(side, "source_file", "left")


def classify(lines: DataFrame) -> DataFrame:
    """Body lines (not header, not blank) with reason NULL, 'unterminated_quote' or 'field_count'."""
    annotated = annotate_lines(lines).filter((F.col("line_no") != 1) & ~F.col("blank"))
    joined = _with_headers(annotated, headers(lines))
    reason = (
        F.when(F.col("unterminated"), F.lit("unterminated_quote"))
        .when(F.col("expected").isNull() | (F.col("fields") != F.col("expected")), F.lit("field_count"))
    )
    return joined.withColumn("reason", reason)


def quarantined(lines: DataFrame) -> DataFrame:
    """Malformed body lines with file, line number, reason, field counts and the stored text."""
    return classify(lines).filter(F.col("reason").isNotNull()).select(
        "source_file",
        "line_no",
        "reason",
        F.when(F.col("reason") == "unterminated_quote", F.lit(None)).otherwise(F.col("fields")).cast("int").alias("fields"),
        F.col("expected").cast("int"),
        "line",
    )


def _typed(value: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.StringType):
        return value
    if isinstance(dtype, T.BooleanType):
        return F.when(F.lower(value) == "true", F.lit(True)).when(F.lower(value) == "false", F.lit(False))
    if isinstance(dtype, T.LongType):
        return F.when(value.rlike(r"\A-?[0-9]+\z"), value.try_cast("long"))
    # A cast would take the type suffix of "1.5f" or "12d" for part of a number.
    return F.when(~value.rlike(r"[0-9.][dDfF]\s*\z"), value.try_cast(dtype.simpleString()))


def _typed_columns(columns: Sequence[tuple[str, T.DataType]]) -> list[Column]:
    """The columns of a classified line, found by their place in its file's header."""
    out = []
    for name, dtype in columns:
        pos = F.array_position(F.col("header_names"), F.lit(name)).cast("int")
        raw = F.when(F.col("reason").isNull() & (pos > 0), F.element_at(F.col("_values"), pos))
        out.append(_typed(raw, dtype).alias(name))
    return out


def parsed_rows(
    lines: DataFrame, columns: Sequence[tuple[str, T.DataType]] = PARSED_COLUMNS
) -> DataFrame:
    """Typed catalogue rows of the well-formed body lines, mapped by each file's header."""
    good = classify(lines).filter(F.col("reason").isNull()).withColumn("_values", F.transform("_tokens", _unquote))
    return good.select("source_file", F.col("line_no").cast("int").alias("line_no"), *_typed_columns(columns))


def write_parsed(lines: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Parses every line once and writes typed rows and malformed lines into folders side by side.

    Replaces earlier output at `path`. Returns the rows read back from
    `outcome=parsed` and the malformed lines from `outcome=quarantine`.
    """
    every = classify(lines).withColumn("_values", F.transform("_tokens", _unquote))
    malformed = F.col("reason").isNotNull()
    table = every.select(
        "source_file",
        F.col("line_no").cast("int").alias("line_no"),
        *_typed_columns(PARSED_COLUMNS),
        "reason",
        F.when(F.col("reason") == "field_count", F.col("fields")).cast("int").alias("fields"),
        F.when(malformed, F.col("expected")).cast("int").alias("expected"),
        F.when(malformed, F.col("line")).alias("line"),
        F.when(malformed, "quarantine").otherwise("parsed").alias("outcome"),
    )
    table.write.mode("overwrite").partitionBy("outcome").parquet(path)
    stored = lines.sparkSession.read.schema(table.schema).parquet(path)
    names = [name for name, _ in PARSED_COLUMNS]
    return (
        stored.filter(F.col("outcome") == "parsed").select("source_file", "line_no", *names),
        stored.filter(F.col("outcome") == "quarantine").select(
            "source_file", "line_no", "reason", "fields", "expected", "line"
        ),
    )


def file_report(lines: DataFrame) -> DataFrame:
    """Per file: header, column count, all lines, blank, malformed, parsed and CR endings.

    Lines are first reduced per (file, line kind, field count) so only a
    handful of rows per file are combined with the header.
    """
    annotated = annotate_lines(lines)
    is_header = F.col("line_no") == 1
    kinds = annotated.groupBy(
        "source_file",
        is_header.alias("is_header"),
        "blank",
        "unterminated",
        "fields",
    ).agg(
        F.count(F.lit(1)).alias("n"),
        F.max(F.when(is_header, F.col("_text"))).alias("header"),
        F.bool_or("has_cr").alias("has_cr"),
    )
    per_file = kinds.groupBy("source_file").agg(
        F.max("header").alias("header"),
        F.sum("n").alias("lines"),
        F.sum(F.when(~F.col("is_header") & F.col("blank"), F.col("n")).otherwise(0)).alias("blank"),
        F.bool_or("has_cr").alias("crlf"),
        F.collect_list(
            F.when(~F.col("is_header") & ~F.col("blank"), F.struct("unterminated", "fields", "n"))
        ).alias("_body"),
    )
    expected = F.size(F.split("header", ","))
    malformed = F.aggregate(
        F.col("_body"),
        F.lit(0).cast("long"),
        lambda acc, k: acc + F.when(k["unterminated"] | (k["fields"] != expected), k["n"]).otherwise(F.lit(0)),
    )
    return per_file.select(
        "source_file",
        "header",
        F.when(F.col("header").isNotNull(), expected).cast("int").alias("columns"),
        F.col("lines").cast("long"),
        F.col("blank").cast("long"),
        malformed.cast("long").alias("malformed"),
        (F.col("lines") - F.when(F.col("header").isNotNull(), 1).otherwise(0) - F.col("blank") - malformed).cast("long").alias("parsed"),
        F.col("crlf"),
    )
