"""Counts and digests for validating formatted conversations against their source.

Both functions take the output of ``format_conversations`` and return, per ``conv_id``:
``n_turns``, ``turns_sha256`` (over each role and text, newline-terminated), ``loss_chars`` and
``loss_sha256`` (over the text in the loss spans), and ``formatted_chars``.
"""

import hashlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    length,
    lit,
    sha2,
    size,
    transform,
)
from pyspark.sql.pandas.types import to_arrow_schema

from riskframe.llm.chat import ChatTemplate
from riskframe.llm.texts import limit_arrow_batch_size

_HASH_COLUMNS = ("turns_sha256", "loss_sha256")
_SUM_COLUMNS = ("n_turns", "loss_chars", "formatted_chars")


def digest_single_part_conversations(
    parts: DataFrame, template: ChatTemplate
) -> DataFrame:
    """Compute digests of single-part conversations with Spark expressions and no shuffle."""
    return _parse_formatted_parts(parts, template).withColumns(
        {name: sha2(name, 256) for name in _HASH_COLUMNS}
    )


def digest_multipart_conversations(
    parts: DataFrame, template: ChatTemplate
) -> DataFrame:
    """Compute digests of conversations of any length in bounded memory.

    Parts are parsed in parallel, then fed in order to an incremental hasher, because SHA-256 is
    sequential and Spark's implementation only accepts a complete value.
    """
    schema = digest_single_part_conversations(parts, template).schema
    arrow_schema = to_arrow_schema(schema)

    def digest_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for conv_id, conv_parts in groupby(rows, itemgetter("conv_id")):
            sums, hashers = dict.fromkeys(_SUM_COLUMNS, 0), {
                name: hashlib.sha256() for name in _HASH_COLUMNS
            }
            for part in conv_parts:
                for name in sums:
                    sums[name] += part[name]
                for name, hasher in hashers.items():
                    hasher.update(part[name])
            digests = {name: hasher.hexdigest() for name, hasher in hashers.items()}
            yield pa.RecordBatch.from_pylist(
                [{"conv_id": conv_id} | sums | digests], arrow_schema
            )

    limit_arrow_batch_size(parts.sparkSession)
    parsed = _parse_formatted_parts(parts, template, "part").repartition("conv_id")
    return parsed.sortWithinPartitions("conv_id", "part").mapInArrow(
        digest_partition, schema
    )


def _parse_formatted_parts(
    parts: DataFrame, template: ChatTemplate, *extra_cols: str
) -> DataFrame:
    """Return each part's counts, with the raw bytes to be hashed in the digest columns."""
    formatted = col("formatted")
    loss_text = template.masked_text(formatted, col("loss_spans"))
    lines = transform(
        "turns", lambda turn: concat_ws("\n", turn.role, turn.text, lit(""))
    )
    return parts.withColumns(
        {"turns": template.parse(formatted), "learned": loss_text}
    ).select(
        "conv_id",
        *extra_cols,
        size("turns").cast("long").alias("n_turns"),
        array_join(lines, "").cast("binary").alias("turns_sha256"),
        length("learned").cast("long").alias("loss_chars"),
        col("learned").cast("binary").alias("loss_sha256"),
        length(formatted).cast("long").alias("formatted_chars"),
    )
