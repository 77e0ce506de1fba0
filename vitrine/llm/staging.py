"""Small helpers that the operators of this package share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.sources.storage import fresh_dir


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write df as Parquet in the session's shared folder and read it back.

    Work after it neither repeats df nor loses it with an executor.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_key(text: Column) -> Column:
    """A 64-bit key of a text; null has the key of the empty text.

    Among n different texts about n * n / 4e19 pairs share a key.
    """
    return F.xxhash64(F.coalesce(text, F.lit("")))


def pack(docs: DataFrame) -> DataFrame:
    """doc_id and text of docs, with all other columns in the struct packed.

    Columns added to the result can't clash with those of docs.
    """
    others = [F.col(f"`{name}`") for name in docs.columns if name not in ("doc_id", "text")]
    return docs.select("doc_id", "text", F.struct(F.lit(0).alias("_"), *others).alias("packed"))


def unpack(packed: DataFrame, columns: list[str]) -> DataFrame:
    """The columns of the DataFrame that pack was given."""
    return packed.select([name if name in ("doc_id", "text") else F.col(f"packed.`{name}`") for name in columns])


def cut_spans(docs: DataFrame, spans: str) -> DataFrame:
    """docs without the parts of text that the column spans lists, and without that column.

    A span is a struct with first_byte and last_byte, places in the UTF-8 text; spans are in
    order and don't overlap. Texts without spans stay as they are.
    """
    found = F.col(spans)

    def joined(data: Column) -> Column:
        # Part i lies between the spans i - 1 and i; missing ones are the ends of the text.
        def part(i: Column) -> Column:
            begin = F.coalesce(F.get(found, i - 1)["last_byte"], F.lit(0)).cast("int")
            end = F.coalesce(F.get(found, i)["first_byte"], F.octet_length(data)).cast("int")
            return F.substring(data, begin + 1, end - begin).cast("string")

        return F.array_join(F.transform(F.sequence(F.lit(0), F.size(found)), part), "")

    # The lambda holds the bytes, so that a text with many spans is converted once.
    cut = F.get(F.transform(F.array(F.col("text").cast("binary")), joined), 0)
    return docs.withColumn("text", F.when(F.size(found) > 0, cut).otherwise(F.col("text"))).drop(spans)
