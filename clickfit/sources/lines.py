"""LibSVM lines: reading, validation and parsing with built-in Spark functions.

A line table has one record per text line: ``line_id`` (a stable id of
the line), ``file_name``, ``line_no`` (position in the file), ``value``
(the text) and ``landed_at`` (when it arrived).  A record may be
delivered more than once; copies share the ``line_id`` and count once.

Grammar of a line, checked as written:

* tokens are separated by runs of ASCII whitespace (space, tab, CR, LF,
  FF, VT), ignored at both ends; nothing else separates tokens;
* a line without tokens is blank and is skipped, not an error;
* a valid line is a label, then zero or more ``index:value`` tokens;
* a number is an optional sign, ASCII digits with an optional point and
  fraction (or a point and digits), and an optional exponent;
* the label is a number equal to 0 or 1; an index is ASCII digits with a
  value from 0 to 2147483647; a value is a number with a finite double.

Indices keep their written order; repeats and explicit zeros are kept.
Everything runs as Catalyst expressions, so parsing is a narrow map that
scales with the number of executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickfit.session import stored_bytes

LINE_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType(), True),
        T.StructField("file_name", T.StringType(), True),
        T.StructField("line_no", T.LongType(), True),
        T.StructField("value", T.StringType(), True),
        T.StructField("landed_at", T.TimestampNTZType(), True),
    ]
)

EXAMPLE_SCHEMA = T.StructType(
    [
        T.StructField("row_id", T.LongType(), True),
        T.StructField("label", T.DoubleType(), True),
        T.StructField("indices", T.ArrayType(T.IntegerType(), True), True),
        T.StructField("vals", T.ArrayType(T.DoubleType(), True), True),
    ]
)

# ASCII whitespace separating tokens besides the space: tab, LF, VT, FF, CR.
_OTHER_WS = "\t\n\x0b\f\r"
_NUMBER = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
_PAIR = r"[0-9]+:" + _NUMBER
# Nothing but pairs.  The possessive repeats (++, *+) keep Java's regex engine in a loop: it neither
# recurses once per token nor goes back over a line.
_ALL_PAIRS = (r"^(?: ++[0-9]++:[+-]?+(?:[0-9]++(?:\.[0-9]*+)?+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+(?= |\z))*+\z")
_NUMBER_TOKEN = rf"^{_NUMBER}$"
_MAX_INDEX = 2147483647

# Stored lines (compressed) whose parsed rows make one part; these take some ten times the memory.
PART_BYTES = 16 << 20

BLANK, VALID, INVALID = "blank", "valid", "invalid"

_TMP = ("_text", "_label_tok", "_rest", "_leftover", "_idx", "_vals", "_label_num",
        "_shape_ok", "_label_ok", "_index_ok", "_vals_ok")


def _with_parse(lines: DataFrame) -> DataFrame:
    """Add the parse columns in stages, each computed once per line.

    The five other ASCII whitespace characters are mapped to spaces where a
    line has any, and the ends trimmed; the label is the text up to the first
    space, and three regular expressions do the rest: one checks all
    ``index:value`` tokens and two pull out the indices and the values, which
    are cast as whole arrays.  Only lines that fail the check are searched for
    their malformed token.  No lambda functions, so every step stays in
    generated code.
    """
    inf = F.lit(float("inf"))
    staged = (
        lines.withColumn("_text", F.trim(
            F.when(F.col("value").rlike(f"[{_OTHER_WS}]"), F.translate("value", _OTHER_WS, " " * len(_OTHER_WS)))
            .otherwise(F.col("value")), F.lit(" ")))
        .withColumn("_label_tok", F.substring_index("_text", " ", 1))
        .withColumn("_rest", F.expr("substring(_text, length(_label_tok) + 1)"))
        .withColumn("_leftover", F.when(~F.col("_rest").rlike(_ALL_PAIRS),
                                        F.regexp_replace("_rest", rf" +{_PAIR}(?= |$)", "")).otherwise(""))
        .withColumn("_idx", F.regexp_extract_all("_rest", F.lit(r" ([0-9]++):"), F.lit(1))
                    .try_cast("array<bigint>"))
        .withColumn("_vals", F.regexp_extract_all("_rest", F.lit(r":([^ ]++)"), F.lit(1))
                    .try_cast("array<double>"))
        .withColumn("_label_num", F.col("_label_tok").try_cast("double"))
    )
    checks = staged.select(
        "*",
        (F.col("_label_tok").rlike(_NUMBER_TOKEN) & (F.col("_leftover") == "")).alias("_shape_ok"),
        F.coalesce(F.col("_label_num").isin(0.0, 1.0), F.lit(False)).alias("_label_ok"),
        # An index too long for the cast is null, and a search for a number that is not there then gives null.
        (F.array_contains("_idx", F.lit(-1).cast("bigint")).isNotNull()
         & (F.coalesce(F.array_max("_idx"), F.lit(0)) <= F.lit(_MAX_INDEX))).alias("_index_ok"),
        # Values that match the number grammar parse; only overflow (1e400) is not finite.
        (~F.array_contains("_vals", inf) & ~F.array_contains("_vals", -inf)).alias("_vals_ok"),
    )
    blank = F.col("value").isNull() | (F.col("_text") == "")
    valid = F.col("_shape_ok") & F.col("_label_ok") & F.col("_index_ok") & F.col("_vals_ok")
    status = F.when(blank, F.lit(BLANK)).when(valid, F.lit(VALID)).otherwise(F.lit(INVALID))
    is_valid = ~blank & valid
    return checks.select(
        *lines.columns,
        status.alias("status"),
        F.when(~blank & ~valid, _reason()).alias("reason"),
        F.when(is_valid, F.when(F.col("_label_num") == 1.0, 1.0).otherwise(0.0)).alias("label"),
        F.when(is_valid, F.col("_idx").cast("array<int>")).alias("indices"),
        F.when(is_valid, F.col("_vals")).alias("vals"),
    )


def _reason() -> Column:
    """A short text naming the first problem of an invalid line."""
    first_bad = F.regexp_extract("_leftover", r"^ *([^ ]+)", 1)
    return (
        F.when(F.col("_text").startswith("#"), F.lit("comment line"))
        .when(F.col("_text").rlike(r"[^\x00-\x7F]"), F.lit("non-ASCII character in line"))
        .when(~F.col("_label_tok").rlike(_NUMBER_TOKEN),
              F.concat(F.lit("label is not a number: "), F.col("_label_tok")))
        .when(~F.col("_label_ok"), F.concat(F.lit("label is not 0 or 1: "), F.col("_label_tok")))
        .when(F.col("_leftover") != "", F.concat(F.lit("malformed index:value token: "), first_bad))
        .when(~F.col("_index_ok"), F.lit("index outside 0..2147483647"))
        .otherwise(F.lit("value is not a finite number"))
    )


def line_status(lines: DataFrame) -> DataFrame:
    """The line table with ``status`` (blank, valid or invalid) added."""
    return _with_parse(lines).drop("reason", "label", "indices", "vals")


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add ``status``, ``reason``, ``label``, ``indices`` and ``vals`` to a line table.

    Nothing is filtered here: blank, valid and invalid lines all stay, so
    callers can route each set where it belongs.  The parsed columns are inlined from one
    struct, so that such a filter stays above the parse: the optimizer would otherwise copy
    the parse of every column it names into it.
    """
    parsed = F.struct("status", "reason", "label", "indices", "vals")
    return _with_parse(lines).select(*lines.columns, F.inline(F.array(parsed)))


def examples_from_parsed(parsed: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """The example table (row_id = line_id) from parsed lines, plus ``extra`` columns."""
    return parsed.filter(F.col("status") == VALID).select(
        F.col("line_id").alias("row_id"),
        "label",
        "indices",
        "vals",
        *extra,
    )


def distinct_parsed(lines: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Parsed lines, one per ``line_id``: status, reason, label, arrays and ``extra``.

    Lines are parsed where they are read and the copies removed with one
    shuffle on ``line_id``.  Filters on ``status`` belong above this
    step: there the optimizer cannot push them under the parse (which
    would parse each line a second time inside the filter).  The text is
    kept for invalid lines only, so the shuffle carries arrays, not text.
    The parts grow in number with the stored lines, so that their size, and that of the
    tasks of every later pass, does not depend on the session's number of shuffle partitions.
    """
    parsed = _with_parse(lines).select(
        "line_id", "status", "reason", "label", "indices", "vals",
        F.when(F.col("status") == INVALID, F.col("value")).alias("value"),
        *[c for c in dict.fromkeys(("file_name", "line_no", *extra)) if c != "value"],
    )
    parts = -(-stored_bytes(lines) // PART_BYTES)
    # Without a number, small tables may be merged into fewer parts.
    more = [parts] if parts > int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions")) else []
    return parsed.repartition(*more, "line_id").dropDuplicates(["line_id"])


def libsvm_examples(lines: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Valid lines as examples: row_id, label, indices, vals (one per line_id).

    ``extra`` line columns (such as ``file_name``) are carried along.
    """
    return examples_from_parsed(distinct_parsed(lines, extra), extra)


def quarantine(lines: DataFrame) -> DataFrame:
    """Every distinct line that is neither blank nor valid, with a reason."""
    return (
        distinct_parsed(lines)
        .filter(F.col("status") == INVALID)
        .select("line_id", "file_name", "line_no", "value", "reason")
    )


def validation_report(lines: DataFrame) -> DataFrame:
    """Per file: records, distinct lines, blank, valid and invalid lines, redeliveries.

    Lines are classified where they are read; only ``(line_id, file,
    status)`` is shuffled to count copies, then one row per line goes to
    the per-file aggregate.  Both aggregates combine map-side, so a hot
    file adds rows to partial aggregates, never one task's state.
    """
    classified = line_status(lines).select("line_id", "file_name", "status")
    per_line = classified.groupBy("line_id", "file_name", "status").agg(
        F.count(F.lit(1)).alias("copies")
    )
    return per_line.groupBy("file_name").agg(
        F.sum("copies").cast("bigint").alias("records"),
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        F.count(F.when(F.col("status") == BLANK, 1)).cast("bigint").alias("blank_lines"),
        F.count(F.when(F.col("status") == VALID, 1)).cast("bigint").alias("valid_lines"),
        F.count(F.when(F.col("status") == INVALID, 1)).cast("bigint").alias("invalid_lines"),
        (F.sum("copies") - F.count(F.lit(1))).cast("bigint").alias("redelivered"),
    )
