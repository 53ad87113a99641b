"""SHA-256 digests for verifying the turns and loss masks of formatted conversations."""

import hashlib
from collections.abc import Iterable, Iterator
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame

from tallyhouse.llm.batches import slice_by_weight

DIGEST_FIELDS = {
    "conv_id": ("long", pa.int64()),
    "n_turns": ("long", pa.int64()),
    "turns_sha256": ("string", pa.string()),
    "loss_chars": ("long", pa.int64()),
    "loss_sha256": ("string", pa.string()),
    "formatted_chars": ("long", pa.int64()),
}
BATCH_ROWS = 5000

SINGLE_PART_DIGESTS_SQL = r"""struct(
    BIGINT(size(turns)) AS n_turns,
    sha2(array_join(transform(turns, t -> t.role || '\n' || t.text || '\n'), ''), 256)
        AS turns_sha256,
    BIGINT(char_length(trained_text)) AS loss_chars,
    sha2(trained_text, 256) AS loss_sha256,
    n_chars AS formatted_chars
)"""


def compute_conversation_digests(decoded_df: DataFrame) -> DataFrame:
    """Compute one row of digests per conversation from the output of ``decode_chats``.

    ``turns_sha256`` covers each turn's role and text, each followed by a line feed. ``loss_sha256``
    and ``loss_chars`` cover the text included in the loss. Unsplit conversations are hashed before
    repartitioning to avoid shuffling their text. Hashing is sequential, so the parts of a split
    conversation stream in order through a single task, one at a time.
    """
    schema = pa.schema(
        {name: arrow_type for name, (_, arrow_type) in DIGEST_FIELDS.items()}
    )

    def digest_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            b[rows]
            for b in batches
            for rows in slice_by_weight(b["n_chars"].to_numpy())
        )
        groups = groupby(
            (row for chunk in chunks for row in chunk.to_pylist()),
            itemgetter("conv_id"),
        )
        for rows in batched(
            (_digest_parts(*conversation) for conversation in groups), BATCH_ROWS
        ):
            yield pa.RecordBatch.from_pylist(rows, schema)

    prehashed_df = decoded_df.selectExpr(
        "conv_id",
        "part",
        "n_chars",
        f"IF(is_whole, {SINGLE_PART_DIGESTS_SQL}, NULL) AS digests",
        "IF(is_whole, NULL, turns) AS turns",
        "IF(is_whole, NULL, trained_text) AS trained_text",
    )
    sorted_df = prehashed_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", "part"
    )
    return sorted_df.mapInArrow(
        digest_batches, ", ".join(f"{n} {sql}" for n, (sql, _) in DIGEST_FIELDS.items())
    )


def _digest_parts(conv_id: int | None, parts: Iterable[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for part in parts:
        if part["digests"]:
            return {"conv_id": conv_id, **part["digests"]}
        for turn in part["turns"]:
            turns_hash.update(f"{turn['role']}\n{turn['text']}\n".encode())
        loss_hash.update(part["trained_text"].encode())
        n_turns += len(part["turns"])
        loss_chars += len(part["trained_text"])
        formatted_chars += part["n_chars"]
    values = (
        conv_id,
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )
    return dict(zip(DIGEST_FIELDS, values))
