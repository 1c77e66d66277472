"""Which documents a model may learn from, and how well it does on the others."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FOLDS, HELD_OUT = 3, 1


def is_held_out(doc_id: Column) -> Column:
    """A fixed third of all documents, by checksum of the id, that no model learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % FOLDS == HELD_OUT, F.lit(False))
