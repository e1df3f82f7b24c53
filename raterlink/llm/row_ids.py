"""One id for each row, also where documents have none or share one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from raterlink.config import materialize


def hold_documents(docs: DataFrame) -> DataFrame:
    """One column ``doc`` that holds all columns of ``docs``, whatever their names."""
    return docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"))


def with_row_ids(docs: DataFrame) -> DataFrame:
    """``_row``, different in every row, and ``doc``, as ``hold_documents`` gives it.

    The id is ``doc_id`` where each row has one of its own.  If some are null or
    occur twice, rows are numbered and written once, so that the numbers stay.
    """
    held = hold_documents(docs)
    rows, ids = docs.agg(F.count("*"), F.count_distinct("doc_id")).first()
    if rows == ids:
        return held.select(F.col("doc.doc_id").cast("long").alias("_row"), "doc")
    return materialize(held.select(F.monotonically_increasing_id().alias("_row"), "doc"), "numbered_rows")


def documents_of(rows: DataFrame, text: Column | None = None) -> DataFrame:
    """The documents in ``doc`` again, with ``text`` in place of theirs if it is given."""
    names = rows.schema["doc"].dataType.names
    return rows.select(*[(text if text is not None and c == "text" else F.col("doc")[c]).alias(c) for c in names])
