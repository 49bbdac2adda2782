"""Token counts of whole texts without their token ids.

Each task splits its texts into units (white space and the word behind it),
encodes every distinct unit once, and joins the units' counts back to each
document's units by their hash.  The join stays in the task: per-document unit
frequencies are about as large as the texts, so a shuffle of them would cost
more than encoding a frequent unit again in another task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haltline.llm.pieces import sentencepiece_units, units
from haltline.llm.tables import text_or_empty
from haltline.llm.words import slices, text_bytes


def count_tokens(docs: DataFrame, model: bytes, limit: int, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: id, n_bytes, n_tokens and over_limit (n_tokens > limit).

    ``model`` is a SentencePiece model file's content; it has to keep white
    space as it is.  Null and empty texts have no bytes and no tokens.  Repeated
    rows are counted each; other columns are ignored.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = sentencepiece_units(model)
        for batch in batches:
            for part in slices(batch, "text"):
                data, offsets = text_bytes(part.column("text"))
                starts, ends, first = units(data, offsets, b" ")
                sizes = table.sizes(table.find(data, starts, ends))
                upto = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])[first]
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), part.column("n_bytes"), pa.array(np.diff(upto))], ["id", "n_bytes", "n_tokens"])

    text = text_or_empty(text_col)
    rows = docs.select(F.col(id_col).alias("id"), F.octet_length(text).cast("long").alias("n_bytes"),
                       F.when(text != "", F.concat(F.lit(" "), text)).otherwise("").alias("text"))
    id_type = docs.schema[id_col].dataType.simpleString()
    counted = rows.mapInArrow(count, f"id {id_type}, n_bytes long, n_tokens long")
    return counted.select(F.col("id").alias(id_col), "n_bytes", "n_tokens",
                          (F.col("n_tokens") > limit).alias("over_limit"))
