"""Helpers that the corpus operators share: Arrow batches of bounded size, work tables, bounded samples."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.session import new_work_dir

#: Text that a task holds as Python objects at once; a single longer text is still taken whole.
BATCH_BYTES = 4 << 20
#: 64-bit words in the map of :func:`only_among`: 2 MB. With very many ids more rows pass it, but none is lost.
ID_WORDS = 1 << 18


def slices(batch: pa.RecordBatch, column: int, most: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """Cuts a batch into runs of rows whose texts hold about ``most`` bytes."""
    lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_pylist()
    start = total = 0
    for i, n in enumerate(lengths):
        if total and total + n > most:
            yield batch.slice(start, i - start)
            start, total = i, 0
        total += n
    if start < batch.num_rows:
        yield batch.slice(start)


def map_texts(df: DataFrame, schema: str, make: Callable[[], Callable[..., tuple]], flat: bool = False) -> DataFrame:
    """Maps each row of ``df``, whose last column is the text, to a tuple of ``schema``'s columns.

    ``make`` runs once per task and returns the row function, so models are
    loaded once. With ``flat`` the row function returns a list of tuples.
    """
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import _parse_datatype_string

    arrow = to_arrow_schema(_parse_datatype_string(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = make()
        for batch in batches:
            for part in slices(batch, batch.num_columns - 1):
                made = [row(*values) for values in zip(*(c.to_pylist() for c in part.columns))]
                if flat:
                    made = [x for rows in made for x in rows]
                columns = list(zip(*made)) or [()] * len(arrow)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, f.type) for c, f in zip(columns, arrow)], schema=arrow)

    return df.mapInArrow(run, schema)


def written(df: DataFrame, label: str) -> DataFrame:
    """Writes ``df`` to a new folder in shared storage and returns it as a table: the lineage ends here."""
    spark = df.sparkSession
    path = new_work_dir(spark, label) + "/table"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def bounded_sample(ids: DataFrame, column: str, most: int) -> DataFrame:
    """At most ``most`` ids, the same ones on every run: those whose hashes are smallest."""
    return ids.select(column).distinct().orderBy(F.xxhash64(column), column).limit(most)


def only_among(rows: DataFrame, ids: DataFrame, column: str) -> DataFrame:
    """The rows whose ``column`` is among the values of ``ids``, by the same plan at every size.

    The ids' hashes set bits in a map of fixed size, which drops most other rows
    where they are read, without Python. Only the rest is shuffled and joined exactly.
    """
    place = F.pmod(F.xxhash64(column), F.lit(ID_WORDS * 64))
    word, bit = F.floor(place / 64).cast("int"), (place % 64).cast("int")
    words = ids.groupBy(word.alias("word")).agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit)).alias("bits"))
    every = ids.sparkSession.range(ID_WORDS).select(F.col("id").cast("int").alias("word")).join(words, "word", "left").na.fill(0)
    table = every.agg(F.sort_array(F.collect_list(F.struct("word", "bits")))["bits"]).scalar()
    return rows.where(F.getbit(F.get(table, word), bit) == 1).join(ids.hint("merge"), column, "left_semi")


def id_remainder(column: str, divisor: int):
    """CRC-32 of an id written as text, modulo ``divisor``: splits rows into folds that never change."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % divisor


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    from millrace.sources.tables import read_table

    return read_table(spark, data_dir, "documents")
