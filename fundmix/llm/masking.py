"""Redact scanner findings with placeholders, so the affected documents do not have to be dropped."""

from collections.abc import Callable, Iterable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundmix.llm.batches import add_batch_columns, sanitize_text, temp_column_name

_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)


def mask_spans(text: str, spans: Iterable[dict]) -> str:
    """Replace each span with ``[KIND]``. Overlapping spans merge, taking the kind of the earliest (longest on ties)."""
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: (span["start"], -span["end"])):
        if span["start"] >= cursor:
            parts += [text[cursor : span["start"]], f"[{span['kind'].upper()}]"]
        cursor = max(cursor, span["end"])
    return "".join([*parts, text[cursor:]])


def mask_findings(
    documents: DataFrame, scanner: Callable[[pa.Array], Sequence], text: str
) -> DataFrame:
    """Scan and mask the ``text`` column in one pass. Only modified texts are sent back from the Python workers."""

    def mask_batch(texts: pa.Array) -> list:
        spans = pa.array(scanner(texts)[0], _SPANS_TYPE)
        masked_texts = [None] * len(texts)
        for row in np.flatnonzero(spans.value_lengths().to_numpy()):
            masked_texts[row] = mask_spans(texts[row].as_py(), spans[row].as_py())
        return [masked_texts]

    masked_col = temp_column_name()
    scanned_df = add_batch_columns(
        documents, sanitize_text(text), mask_batch, f"{masked_col} string"
    )
    return scanned_df.withColumn(text, F.coalesce(masked_col, text)).drop(masked_col)
