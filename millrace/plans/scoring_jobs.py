"""Scoring jobs: keyed feature lines, image tables and request topics in; class scores out.

Every job parses and checks its input with column expressions, sets bad rows
aside with a reason, scores the rest with a model loaded once per Python
worker, and writes ``imageKey, pred0 .. pred9`` to its sink.
"""

from __future__ import annotations

import os

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType, StructField, StructType

from millrace.functions import numbers as N
from millrace.operators import constraints, records, scoring
from millrace.session import new_work_dir, spread
from millrace.sources import files, jdbc, topics
from millrace.sources.tables import read_table, table_exists, table_overwrite, table_scan

IMAGE_DIM = 784
EMBEDDING_DIM = 64

SCORE_SCHEMA = StructType(
    [StructField("imageKey", LongType())] + [StructField(f"pred{i}", DoubleType()) for i in range(scoring.CLASSES)]
)
RESULT_COLUMNS = [jdbc.Column("imageKey", "BIGINT", False)] + [
    jdbc.Column(f"pred{i}", "DOUBLE") for i in range(scoring.CLASSES)
]


def batch_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten class scores for every complete 64-value embedding, with the fixed model."""
    emb = spread(read_table(spark, data_dir, "embeddings").select("vec_id", "embedding"))
    return scoring.batch_score(emb, scoring.FixedModelLoader(EMBEDDING_DIM), EMBEDDING_DIM, features="embedding", key="vec_id")


def _image_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "image_lines").select("path", "line_no", "value"))


def parse_keyed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Well-formed ``key:v0,...,v783`` lines as keyed float vectors."""
    valid, _ = records.parse_keyed_lines(_image_lines(spark, data_dir), IMAGE_DIM)
    return valid


def reject_keyed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Malformed keyed lines with the first rule each breaks."""
    _, rejected = records.parse_keyed_lines(_image_lines(spark, data_dir), IMAGE_DIM)
    return rejected


def feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The images table's image strings checked and converted to vectors."""
    return records.feature_vectors(spread(read_table(spark, data_dir, "images")), IMAGE_DIM)


def request_messages_to_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct scoring-request messages decoded, with a corrupt-record column."""
    return records.request_rows(read_table(spark, data_dir, "image_messages")).drop("value")


def read_score_lines(spark: SparkSession, directory: str) -> DataFrame:
    return spark.read.schema(SCORE_SCHEMA).json(directory)


def score_text_files(spark: SparkSession, pattern: str, output: str, quarantine: str,
                     loader=None, dim: int = IMAGE_DIM) -> DataFrame:
    """Read keyed feature lines from text files, score valid lines, write JSON lines.

    Malformed lines go to ``quarantine`` (Parquet, with the reason). Returns
    the written score records read back.
    """
    checked = records.check_keyed_lines(files.text_scan(spark, pattern), dim).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        records.rows_where(checked, F.col("reason").isNotNull(), ["path", "value", "reason"]).write.parquet(quarantine)
        valid = records.rows_where(checked, F.col("reason").isNull(), ["key", "features"])
        scored = scoring.batch_score(valid, loader or scoring.FixedModelLoader(dim), dim)
        files.json_lines_sink(scoring.widen_scores(scored), output)
    finally:
        checked.unpersist()
    return read_score_lines(spark, output)


def score_vectors(vectors: DataFrame, loader, dim: int) -> DataFrame:
    """``imageKey, pred0..`` for rows of ``feature_vectors`` without a problem."""
    valid = records.rows_where(vectors, F.col("problem").isNull(), ["key", "features"])
    return scoring.widen_scores(scoring.batch_score(valid, loader, dim))


def score_jdbc_table(spark: SparkSession, url: str, source_table: str, results_table: str, quarantine: str,
                     loader=None, dim: int = IMAGE_DIM, properties: dict[str, str] | None = None) -> DataFrame:
    """Score a relational ``key, image`` table and upsert the results table by ``imageKey``."""
    images = jdbc.jdbc_scan(spark, url, source_table, split_by="key", schema="key BIGINT, image STRING", properties=properties)
    vectors = records.feature_vectors(images, dim).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        records.rows_where(vectors, F.col("problem").isNotNull(), ["key", "problem"]).write.parquet(quarantine)
        scores = score_vectors(vectors, loader or scoring.FixedModelLoader(dim), dim)
        jdbc.jdbc_upsert(scores, url, results_table, RESULT_COLUMNS, ["imageKey"], properties=properties)
    finally:
        vectors.unpersist()
    return jdbc.jdbc_scan(spark, url, results_table, split_by="imageKey", properties=properties)


def score_warehouse(spark: SparkSession, images: DataFrame, target: str, loader=None, dim: int = IMAGE_DIM) -> DataFrame:
    """Score ``key, image`` rows and replace the target table's contents."""
    scores = score_vectors(records.feature_vectors(images, dim), loader or scoring.FixedModelLoader(dim), dim)
    table_overwrite(scores, target, SCORE_SCHEMA)
    return table_scan(spark, target)


def score_warehouse_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the images table into a results table whose contents are replaced."""
    target = os.path.join(new_work_dir(spark, "results"), "results")
    return score_warehouse(spark, spread(read_table(spark, data_dir, "images")), target)


REFRESHED_SCHEMA = StructType(SCORE_SCHEMA.fields + [StructField("scored_in", IntegerType()), StructField("image_sha256", StringType())])


def refresh_scores(spark: SparkSession, images: DataFrame, target: str, run: int, quarantine: str,
                   loader=None, dim: int = IMAGE_DIM) -> DataFrame:
    """Brings the score table at ``target`` in step with ``images`` (``key, image``, one row per key).

    Only images that are new or whose text has changed since they were scored pass the
    model; they get ``run`` as their ``scored_in``. Scores of images that are gone or
    can't be scored any more go, and ``quarantine`` lists the latter with their problem.
    The table is replaced in one step at the end, so a run that fails leaves it as it was.
    """
    known = table_scan(spark, target) if table_exists(spark, target) else spark.createDataFrame([], REFRESHED_SCHEMA)
    identity = ["imageKey", "image_sha256"]
    present = images.select(F.col("key").alias("imageKey"), F.sha2(F.col("image").cast("binary"), 256).alias("image_sha256"), "image")
    pending = present.join(known.select(*identity), identity, "left_anti").select(F.struct(*identity).alias("key"), "image")
    vectors = records.feature_vectors(pending, dim).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        records.rows_where(vectors, F.col("problem").isNotNull(), ["key.imageKey", "problem"]).write.parquet(quarantine)
        valid = records.rows_where(vectors, F.col("problem").isNull(), ["key", "features"])
        scored = scoring.batch_score(valid, loader or scoring.FixedModelLoader(dim), dim).select(
            "key.*", *[F.col("scores")[i].alias(f"pred{i}") for i in range(scoring.CLASSES)], F.lit(run).alias("scored_in"))
        kept = known.join(present.select(*identity), identity, "left_semi")
        table_overwrite(kept.unionByName(scored), target, REFRESHED_SCHEMA)
    finally:
        vectors.unpersist()
    return table_scan(spark, target).drop("image_sha256")


def image_lines_to_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload an images table from keyed lines, or report key and length violations."""
    target = os.path.join(new_work_dir(spark, "images"), "images")
    return reload_images(spark, _image_lines(spark, data_dir), target)


def reload_images(spark: SparkSession, lines: DataFrame, target: str, max_image: int = 10_000) -> DataFrame:
    """Candidate ``key, image`` rows from lines with one colon and a valid key.

    The table at ``target`` is replaced with them only when no key repeats and
    no image is longer than ``max_image`` characters; returns the violations.
    """
    one_colon, key, payload = records.keyed_line_parts(F.col("value"))
    candidates = lines.select(key.alias("key"), N.trim_white(payload).alias("image")).where(F.col("key").isNotNull())
    schema = StructType([StructField("key", LongType(), False), StructField("image", StringType())])
    return constraints.table_reload(candidates, target, schema, "key", max_lengths={"image": (max_image, "too_long")})


def compare_models(spark: SparkSession, table: str, old: str, new: str, dim: int = IMAGE_DIM) -> DataFrame:
    """``imageKey, old_class, old_score, new_class, new_score``: the best class of two saved models for each image.

    ``table`` is a catalog table or folder of ``key, image``; images that can't be
    scored are left out. Both models score a batch of rows in the same pass.
    """
    vectors = records.feature_vectors(table_scan(spark, table).select("key", "image"), dim)
    valid = records.rows_where(vectors, F.col("problem").isNull(), ["key", "features"])
    scored = scoring.batch_score(valid, scoring.SavedModelsLoader([old, new]), dim)

    def best(name: str, start: int) -> list:
        scores = F.slice("scores", start, scoring.CLASSES)
        return [(F.array_position(scores, F.array_max(scores)) - 1).cast("int").alias(f"{name}_class"), F.array_max(scores).alias(f"{name}_score")]

    return scored.select(F.col("key").alias("imageKey"), *best("old", 1), *best("new", scoring.CLASSES + 1))


def fit_penalised_softmax(labelled: DataFrame, dim: int, penalty: float, classes: int = scoring.CLASSES,
                          features: str = "features", label: str = "label") -> scoring.LinearSoftmax:
    """The one ``softmax(W x + b)`` with the least mean log-loss plus ``penalty`` times the squares of all of W and b.

    Spark ML leaves the intercept out of its penalty, so the bias is fitted as the
    weight of a further feature that is always 1. As Spark ML also ignores constant
    features, all of them are reflected at a plane first, which keeps the penalty.
    """
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.functions import array_to_vector

    normal = np.random.default_rng(3).normal(size=dim + 1)
    normal /= np.linalg.norm(normal)
    widened = F.concat(F.transform(features, lambda x: x.cast("double")), F.array(F.lit(1.0)))
    plane = F.array(*[F.lit(float(x)) for x in normal])
    along = F.aggregate(F.zip_with("x", plane, lambda x, v: x * v), F.lit(0.0), lambda a, x: a + x)
    reflected = F.zip_with("x", plane, lambda x, v: x - 2 * v * F.col("along"))
    classed = F.col(label).cast("double").alias("label", metadata={"ml_attr": {"type": "nominal", "num_vals": classes}})
    data = labelled.select(classed, widened.alias("x")).select("*", along.alias("along")).select(
        "label", array_to_vector(reflected).alias("vec")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        fitted = LogisticRegression(featuresCol="vec", labelCol="label", family="multinomial", fitIntercept=False, standardization=False,
                                    regParam=2 * penalty, elasticNetParam=0.0, maxIter=1000, tol=1e-11).fit(data)
    finally:
        data.unpersist()
    weights = fitted.coefficientMatrix.toArray().T
    weights = weights - 2 * np.outer(normal, normal @ weights)
    return scoring.LinearSoftmax(weights[:dim], weights[dim])


def held_out_accuracy(vectors: DataFrame, held_out, dim: int, model_path: str, penalty: float = 0.005,
                      features: str = "features", label: str = "label") -> DataFrame:
    """``label, rows, accuracy, log_loss`` of a scorer on the rows where ``held_out`` holds, after fitting it on the others.

    Rows without a label from 0 to 9 or without exactly ``dim`` finite values don't
    count. The model is saved at ``model_path``, where scoring jobs can load it.
    """
    finite = F.forall(features, lambda x: ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.where(F.col(label).between(0, scoring.CLASSES - 1) & scoring.complete_vectors(F.col(features), dim) & finite)
    scoring.save_model(fit_penalised_softmax(usable.where(~held_out), dim, penalty, features=features, label=label), model_path)
    tested = usable.where(held_out).select(F.col(label).cast("int").alias("key"), F.col(features).alias("features"))
    own = F.get("scores", F.col("key"))
    right = F.array_position("scores", F.array_max("scores")) - 1 == F.col("key")
    return scoring.batch_score(tested, scoring.SavedModelLoader(model_path), dim).groupBy(F.col("key").alias("label")).agg(
        F.count("*").alias("rows"), F.avg(right.cast("double")).alias("accuracy"), F.avg(-F.log(own)).alias("log_loss"))


def score_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy and log-loss per class on every fifth embedding, for a scorer fitted on the others."""
    vectors = read_table(spark, data_dir, "embeddings")
    return held_out_accuracy(vectors, F.col("vec_id") % 5 == 0, EMBEDDING_DIM,
                             os.path.join(new_work_dir(spark, "accuracy"), "scorer.npz"), features="embedding")


def train_linear_softmax(labelled: DataFrame, dim: int, model_path: str, classes: int = scoring.CLASSES,
                         features: str = "features", label: str = "label", key: str = "key") -> DataFrame:
    """Fit ``softmax(W x + b)`` by multinomial logistic regression and save it.

    Training is Spark ML's distributed L-BFGS over cached rows; the fitted
    weights are saved as a model file that :class:`SavedModelLoader` reads.
    Returns ``key, label, pred0..`` for the training rows.
    """
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.functions import array_to_vector, vector_to_array

    usable = labelled.where(
        F.col(label).between(0, classes - 1) & scoring.complete_vectors(F.col(features), dim)
    )
    meta = {"ml_attr": {"type": "nominal", "num_vals": classes}}
    data = usable.select(
        F.col(key).alias("key"),
        F.col(label).cast("int").alias("label_int"),
        F.col(label).cast("double").alias("label", metadata=meta),
        array_to_vector(F.col(features)).alias("vec"),
    ).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        lr = LogisticRegression(featuresCol="vec", labelCol="label", family="multinomial",
                                maxIter=200, regParam=1e-4, elasticNetParam=0.0, tol=1e-7)
        fitted = lr.fit(data)
        weights = fitted.coefficientMatrix.toArray().T
        bias = fitted.interceptVector.toArray()
        scoring.save_model(scoring.LinearSoftmax(weights, bias), model_path)
        probs = vector_to_array(F.col("probability"))
        out = fitted.transform(data).select(
            "key", F.col("label_int").alias("label"), *[probs[i].alias(f"pred{i}") for i in range(classes)]
        )
        out.write.parquet(model_path + ".train_scores")
    finally:
        data.unpersist()
    return labelled.sparkSession.read.parquet(model_path + ".train_scores")


def daily_predictions(messages: DataFrame, loader, dim: int) -> DataFrame:
    """Messages per UTC day and predicted digit, with their share of the day and the mean of their greatest scores.

    Requests that can't be scored have a null digit. They pass the model as zero
    vectors, so that each message is read and parsed once.
    """
    checked = records.checked_requests(records.request_rows(messages, keep=("timestamp",)), dim)
    day = F.to_date(F.date_trunc("day", "timestamp"))
    usable = F.coalesce("features", F.array_repeat(F.lit(0.0).cast("float"), dim))
    key = F.struct(day.alias("day"), F.col("reason").isNull().alias("scored"))
    # All rows, taken this way so that the scorer's check of the vectors doesn't parse each message again.
    rows = records.rows_where(checked, F.lit(True), [key.alias("key"), usable.alias("features")])
    scores = scoring.batch_score(rows, loader, dim)
    best = F.array_max("scores")
    digits = scores.select("key.day", F.when(F.col("key.scored"), F.array_position("scores", best) - 1).cast("int").alias("digit"),
                           F.when(F.col("key.scored"), best).alias("score"))
    mix = digits.groupBy("day", "digit").agg(F.count("*").alias("messages"), F.avg("score").alias("mean_score"))
    total = F.sum("messages").over(Window.partitionBy("day"))
    return mix.select("day", "digit", "messages", (F.col("messages") / total).alias("share"), "mean_score")


def prediction_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily mix of predicted digits in the scoring topic."""
    return daily_predictions(read_table(spark, data_dir, "image_messages"), scoring.FixedModelLoader(IMAGE_DIM), IMAGE_DIM)


def train_scorer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a ten-class linear softmax scorer on the labelled embeddings."""
    emb = read_table(spark, data_dir, "embeddings").select("vec_id", "embedding", "label")
    model_path = os.path.join(new_work_dir(spark, "model"), "scorer.npz")
    return train_linear_softmax(emb, EMBEDDING_DIM, model_path, features="embedding", key="vec_id")


SOURCES = SINKS = ("text", "jdbc", "warehouse", "topic", "payload")


def score_job(spark: SparkSession, source: str, sink: str, input: str, output: str, work: str,
              loader=None, dim: int = IMAGE_DIM, source_table: str | None = None,
              properties: dict[str, str] | None = None, model: str | None = None) -> DataFrame:
    """The scoring job for a chosen source and sink, chosen separately.

    Sources: ``text`` (a file pattern of keyed lines), ``jdbc`` (``input`` is
    a URL, ``source_table`` the table) and ``warehouse`` (a table name or Parquet
    path of ``key, image``), ``topic`` and ``payload`` (``input`` is
    ``location|topic`` of JSON requests, the second without keys). Sinks: ``text``
    (JSON lines in a folder), ``jdbc`` (``output`` is ``url|table``, upserted by
    ``imageKey``), ``warehouse`` (replaced), ``topic`` and ``payload`` (``output`` is
    ``location|topic``, JSON scores). Topics are read to their present end; to
    follow one, use :func:`millrace.streaming.jobs.score_stream`. ``model`` is a saved
    model's path; without it and ``loader`` the fixed model scores. Unknown names raise.
    """
    if source not in SOURCES:
        raise ValueError(f"unknown source {source!r}; expected one of {SOURCES}")
    if sink not in SINKS:
        raise ValueError(f"unknown sink {sink!r}; expected one of {SINKS}")
    loader = loader or (scoring.SavedModelLoader(model) if model else scoring.FixedModelLoader(dim))
    quarantine = os.path.join(work, "quarantine")
    if source == "text":
        valid, rejected = records.parse_keyed_lines(files.text_scan(spark, input), dim, keep=("path",))
        rejected.write.parquet(quarantine)
        scores = scoring.widen_scores(scoring.batch_score(valid, loader, dim))
    elif source in ("topic", "payload"):
        location, topic = input.rsplit("|", 1)
        requests = topics.read_topics(spark, location, [topic])
        checked = records.checked_requests(records.request_rows(topics.keyless(requests) if source == "payload" else requests), dim)
        records.rows_where(checked, F.col("reason").isNotNull(), ["value", "reason"]).write.parquet(quarantine)
        scores = scoring.widen_scores(scoring.batch_score(checked.select("key", "features"), loader, dim))
    else:
        if source == "jdbc":
            images = jdbc.jdbc_scan(spark, input, source_table, split_by="key", schema="key BIGINT, image STRING", properties=properties)
        else:
            images = table_scan(spark, input)
        vectors = records.feature_vectors(images.select("key", "image"), dim)
        records.rows_where(vectors, F.col("problem").isNotNull(), ["key", "problem"]).write.parquet(quarantine)
        scores = score_vectors(vectors, loader, dim)
    if sink == "text":
        files.json_lines_sink(scores, output)
        return read_score_lines(spark, output)
    if sink in ("topic", "payload"):
        location, topic = output.rsplit("|", 1)
        topics.payload_write(scores.select(F.encode(F.to_json(F.struct("*")), "UTF-8").alias("value")), location, topic)
        sent = topics.read_topics(spark, location, [topic]).select(F.from_json(F.col("value").cast("string"), SCORE_SCHEMA).alias("s"))
        return sent.select("s.*")
    if sink == "jdbc":
        url, table = output.rsplit("|", 1)
        jdbc.jdbc_upsert(scores, url, table, RESULT_COLUMNS, ["imageKey"], properties=properties)
        return jdbc.jdbc_scan(spark, url, table, split_by="imageKey", properties=properties)
    table_overwrite(scores, output, SCORE_SCHEMA)
    return table_scan(spark, output)


def score_images_to_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scoring job with the images warehouse table as source and JSON lines as sink."""
    work = new_work_dir(spark, "score-job")
    return score_job(spark, "warehouse", "text", os.path.join(data_dir, "images.parquet"),
                     os.path.join(work, "scores"), work)


def score_lines(lines: DataFrame, dim: int, loader=None) -> DataFrame:
    """Parse ``key:v0,...`` lines at width ``dim``, keep the valid ones and score them."""
    valid, _ = records.parse_keyed_lines(lines, dim, keep=())
    return scoring.widen_scores(scoring.batch_score(valid, loader or scoring.FixedModelLoader(dim), dim))


# DuckDB statements over the same tables that state what the scoring jobs return.
_DUCK_WS = "' ' || chr(9) || chr(13) || chr(10)"
_DUCK_FIELD = r"[ \t\r\n]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t\r\n]*"


def _duck_floats(fields: str) -> str:
    return f"list_transform({fields}, lambda x: CAST(trim(x, {_DUCK_WS}) AS FLOAT))"


def _duck_all_numbers(fields: str) -> str:
    return f"list_bool_and(list_transform({fields}, lambda x: regexp_full_match(x, '{_DUCK_FIELD}')))"


def duck_checked_lines(table: str, dim: int) -> str:
    """Keyed lines with ``key``, ``fields`` and the first failing check as ``reason``."""
    return f"""
SELECT path, line_no, value, payload, fields,
  CASE WHEN colons = 1 AND regexp_full_match(k, '[+-]?[0-9]+') THEN TRY_CAST(k AS BIGINT) END AS key,
  CASE WHEN trim(value, {_DUCK_WS}) = '' THEN 'empty'
       WHEN colons <> 1 THEN 'colon'
       WHEN NOT regexp_full_match(k, '[+-]?[0-9]+') OR TRY_CAST(k AS BIGINT) IS NULL THEN 'key'
       WHEN len(fields) <> {dim} THEN 'width'
       WHEN NOT {_duck_all_numbers('fields')} THEN 'number'
  END AS reason
FROM (SELECT path, line_no, value, colons, k, payload, string_split(payload, ',') AS fields FROM (
  SELECT path, line_no, value,
         length(value) - length(replace(value, ':', '')) AS colons,
         trim(split_part(value, ':', 1), {_DUCK_WS}) AS k,
         split_part(value, ':', 2) AS payload
  FROM {table}))
"""


def duck_logits(features: str, dim: int) -> str:
    """The fixed model's ten logits of a feature list."""
    return (
        f"list_transform(range({scoring.CLASSES}), lambda j: list_sum(list_transform(range({dim}), "
        f"lambda i: CAST({features}[i + 1] AS DOUBLE) * ((((i * 7 + j * 13) % 17) - 8) / 8.0))))"
    )


def duck_softmax(z: str) -> str:
    return f"list_transform({z}, lambda v: exp(v) / list_sum(list_transform({z}, lambda u: exp(u))))"


def duck_widened(keyed_features: str, dim: int) -> str:
    """``imageKey, pred0..`` from a statement giving ``key, features``."""
    preds = ", ".join(f"s[{i + 1}] AS pred{i}" for i in range(scoring.CLASSES))
    return (
        f"SELECT imageKey, {preds} FROM (SELECT key AS imageKey, {duck_softmax('z')} AS s FROM "
        f"(SELECT key, {duck_logits('features', dim)} AS z FROM ({keyed_features})))"
    )


def duck_valid_images(table: str, dim: int) -> str:
    return f"""
SELECT key, CASE WHEN problem IS NULL THEN {_duck_floats('fields')} END AS features, problem FROM (
  SELECT key, fields,
    CASE WHEN image IS NULL THEN 'null' WHEN len(fields) <> {dim} THEN 'width'
         WHEN NOT {_duck_all_numbers('fields')} THEN 'number' END AS problem
  FROM (SELECT key, image, string_split(image, ',') AS fields FROM {table}))
"""


PARSE_KEYED_LINES_SQL = (
    f"SELECT path, line_no, key, {_duck_floats('fields')} AS features FROM ({duck_checked_lines('image_lines', IMAGE_DIM)}) "
    "WHERE reason IS NULL"
)

REJECT_KEYED_LINES_SQL = (
    f"SELECT path, line_no, value, reason FROM ({duck_checked_lines('image_lines', IMAGE_DIM)}) WHERE reason IS NOT NULL"
)

FEATURE_VECTORS_SQL = duck_valid_images("images", IMAGE_DIM)

BATCH_SCORE_SQL = (
    f"SELECT key, {duck_softmax('z')} AS scores FROM (SELECT vec_id AS key, {duck_logits('embedding', EMBEDDING_DIM)} AS z "
    f"FROM embeddings WHERE len(embedding) = {EMBEDDING_DIM} AND list_bool_and(list_transform(embedding, lambda x: x IS NOT NULL)))"
)

SCORE_IMAGES_SQL = duck_widened(
    f"SELECT key, features FROM ({duck_valid_images('images', IMAGE_DIM)}) WHERE problem IS NULL", IMAGE_DIM
)

SCORE_LINES_SQL = duck_widened(
    f"SELECT key, {_duck_floats('fields')} AS features FROM ({duck_checked_lines('image_lines', IMAGE_DIM)}) "
    "WHERE reason IS NULL",
    IMAGE_DIM,
)

VALID_REQUEST_LINES_SQL = (
    f"SELECT key, trim(payload, {_DUCK_WS}) AS image FROM ({duck_checked_lines('image_lines', IMAGE_DIM)}) "
    "WHERE reason IS NULL"
)

EMBEDDING_SCORES_SQL = duck_widened(
    f"SELECT vec_id AS key, embedding AS features FROM embeddings WHERE len(embedding) = {EMBEDDING_DIM} "
    "AND list_bool_and(list_transform(embedding, lambda x: x IS NOT NULL))",
    EMBEDDING_DIM,
)

IMAGE_LINES_TO_IMAGES_SQL = f"""
WITH cand AS (
  SELECT TRY_CAST(k AS BIGINT) AS key, trim(payload, {_DUCK_WS}) AS image
  FROM (SELECT length(value) - length(replace(value, ':', '')) AS colons,
               trim(split_part(value, ':', 1), {_DUCK_WS}) AS k, split_part(value, ':', 2) AS payload
        FROM image_lines)
  WHERE colons = 1 AND regexp_full_match(k, '[+-]?[0-9]+') AND TRY_CAST(k AS BIGINT) IS NOT NULL
)
SELECT key, 'duplicate' AS problem FROM cand GROUP BY key HAVING count(*) > 1
UNION ALL
SELECT DISTINCT key, 'too_long' AS problem FROM cand WHERE length(image) > 10000
"""
