"""Keyed feature records: ``key:v0,v1,...`` lines, image strings and JSON requests.

Each check is a column expression, so parsing, validation and the reject
reason are computed in one pass, inside one codegen stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from millrace.functions import numbers as N
from millrace.functions.messages import json_field, json_long_or_digits, json_of, json_string, is_json_object, message_id, utf8_text


def rows_where(df: DataFrame, condition: Column, columns: list) -> DataFrame:
    """The ``columns`` of rows meeting ``condition``, as a zero-or-one-row explode.

    A plain filter on a column computed in earlier projections is pushed below
    them with the expressions substituted back in, so costly checks would run
    in the filter and again in the projection. A generator reads the computed
    column, so every check runs once per row.
    """
    kept = F.when(condition, F.array(F.struct(*columns))).otherwise(F.array())
    return df.select(F.explode(kept).alias("_row")).select("_row.*")


def _colons(line: Column) -> Column:
    return F.length(line) - F.length(F.replace(line, F.lit(":"), F.lit("")))


def keyed_line_parts(line: Column) -> tuple[Column, Column, Column]:
    """``(has_one_colon, key, payload)`` of a ``key:payload`` line; the key is null unless valid."""
    one_colon = _colons(line) == 1
    key = F.when(one_colon, N.strict_long(F.substring_index(line, ":", 1)))
    payload = F.when(one_colon, F.substring_index(line, ":", -1))
    return one_colon, key, payload


def with_vector(df: DataFrame, payload: Column, dim: int) -> DataFrame:
    """Adds ``_problem`` ('width', 'number' or null) and ``_features`` for a non-null payload.

    Each step is its own projection: the optimizer keeps a costly expression
    that later steps use more than once in its own projection, so the text is
    scanned by the field regex and converted to floats once per row (checks
    inside CASE branches would otherwise be evaluated per branch).
    """
    staged = df.withColumn("_payload", payload)
    staged = staged.withColumn("_width", N.field_count(F.col("_payload")))
    staged = staged.withColumn(
        "_numbers", F.when(F.col("_width") == dim, N.all_decimal_fields(F.col("_payload"), dim))
    )
    staged = staged.withColumn("_floats", F.when(F.col("_numbers"), N.float_vector(F.col("_payload"))))
    problem = (
        F.when(F.col("_width") != dim, F.lit("width"))
        .when(~F.col("_numbers") | N.has_infinity(F.col("_floats")), F.lit("number"))
    )
    staged = staged.withColumn("_problem", problem)
    return staged.withColumn("_features", F.when(F.col("_problem").isNull(), F.col("_floats"))).drop(
        "_payload", "_width", "_numbers", "_floats"
    )


def check_keyed_lines(df: DataFrame, dim: int, line: str = "value") -> DataFrame:
    """Adds ``key``, ``features`` and ``reason`` (null for a valid line).

    Reasons, first failing check wins: 'empty', 'colon', 'key', 'width', 'number'.
    """
    text = F.col(line)
    one_colon, key, payload = keyed_line_parts(text)
    staged = df.withColumn("_blank", N.is_blank(text)).withColumn("_one_colon", one_colon).withColumn("key", key)
    staged = with_vector(staged, F.when(F.col("_one_colon"), F.substring_index(text, ":", -1)), dim)
    reason = (
        F.when(F.col("_blank"), F.lit("empty"))
        .when(~F.col("_one_colon"), F.lit("colon"))
        .when(F.col("key").isNull(), F.lit("key"))
        .otherwise(F.col("_problem"))
    )
    checked = staged.withColumn("reason", reason)
    return checked.withColumn("features", F.when(F.col("reason").isNull(), F.col("_features"))).drop(
        "_blank", "_one_colon", "_problem", "_features"
    )


def parse_keyed_lines(df: DataFrame, dim: int, line: str = "value", keep: tuple[str, ...] = ("path", "line_no")) -> tuple[DataFrame, DataFrame]:
    """``(valid, rejected)``: valid has ``*keep, key, features``; rejected ``*keep, value, reason``."""
    checked = check_keyed_lines(df, dim, line)
    valid = rows_where(checked, F.col("reason").isNull(), [*keep, "key", "features"])
    rejected = rows_where(checked, F.col("reason").isNotNull(), [*keep, F.col(line).alias("value"), "reason"])
    return valid, rejected


def feature_vectors(df: DataFrame, dim: int, key: str = "key", image: str = "image") -> DataFrame:
    """Image strings to vectors: ``key, features, problem`` ('null', 'width', 'number' or null)."""
    staged = with_vector(df.select(F.col(key).alias("key"), F.col(image).alias("_image")), F.col("_image"), dim)
    problem = F.when(F.col("_image").isNull(), F.lit("null")).otherwise(F.col("_problem"))
    checked = staged.withColumn("problem", problem)
    return checked.select("key", F.when(F.col("problem").isNull(), F.col("_features")).alias("features"), "problem")


REQUEST_SCHEMA = StructType([StructField("key", LongType()), StructField("image", StringType())])


def request_rows(messages: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """JSON scoring requests ``{"key": 7, "image": "..."}`` as rows, one per distinct message.

    ``key`` is a JSON integer or a string of digits fitting 64 bits, ``image`` a
    JSON string; ``corrupt`` holds the text of values that are not JSON objects,
    and ``value`` the bytes of every message.
    """
    staged = messages.dropDuplicates(message_id(messages)).withColumn("_json", json_of(F.col("value")))
    v = F.col("_json")
    obj = is_json_object(v)
    return staged.select(
        *message_id(messages), "value", *keep,
        F.when(obj, json_long_or_digits(json_field(v, "key"))).alias("key"),
        F.when(obj, json_string(json_field(v, "image"))).alias("image"),
        F.when(~obj, utf8_text(F.col("value"))).alias("corrupt"),
    )


def checked_requests(requests: DataFrame, dim: int) -> DataFrame:
    """Requests with their ``features`` and ``reason``, which is null for a request that can be scored."""
    staged = with_vector(requests, F.col("image"), dim)
    reason = (
        F.when(F.col("corrupt").isNotNull(), F.lit("corrupt"))
        .when(F.col("key").isNull(), F.lit("key"))
        .when(F.col("image").isNull(), F.lit("image"))
        .otherwise(F.col("_problem"))
    )
    return staged.withColumn("reason", reason).withColumnRenamed("_features", "features").drop("_problem")
