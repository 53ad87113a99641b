"""Encode conversations as token ids with a loss mask, and decode them back into turns.

Each text is tokenized separately, and the template's reserved ids are inserted in between. This
ensures that no text produces a control id, no token crosses a turn boundary, and the mask is exact.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, sort_array
from tokenizers import Tokenizer

from tallyhouse.llm.batches import (
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    slice_by_weight,
)
from tallyhouse.llm.chat_template import ChatTemplate, ControlStringEscaper
from tallyhouse.llm.tokens import CachingEncoder, broadcast_tokenizer
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.running import with_running_totals

PART_BYTES = 1 << 20
TURN_BYTES = 64

KEY_SCHEMA = "conv_id long, part long, is_whole boolean"
FORMATTED_SCHEMA = f"{KEY_SCHEMA}, n_turns long, text string, token_ids array<int>, loss_mask array<boolean>"
PARSED_SCHEMA = f"{KEY_SCHEMA}, turns array<struct<role string, text string>>, trained_text string, n_chars long"

CONTENT_MARKER = -1


class ChatCodec:
    """Per-task codec that converts between conversation turns and token ids."""

    def __init__(self, tokenizer_broadcast: Broadcast, template: ChatTemplate):
        self.template = template
        self.encoder = CachingEncoder(tokenizer_broadcast)
        self.tokenizer, *_ = tokenizer_broadcast.value
        self.first_id = self.tokenizer.get_vocab_size()
        self.controls = template.controls
        self.ids = {
            control: self.first_id + i for i, control in enumerate(self.controls)
        }
        self.role_opened_by = {
            opening: role for role, (opening, _) in template.roles.items()
        }
        added_tokens = self.tokenizer.get_added_tokens_decoder().values()
        self.escaping = ControlStringEscaper(
            [*self.controls, *(t.content for t in added_tokens if t.special)]
        )

    def assemble(self, parts: pa.RecordBatch) -> dict[str, pa.Array]:
        rows = zip(parts["turns"].to_pylist(), parts["part"].to_pylist())
        segments_by_row = [
            list(self._segments(turns, part == 0)) for turns, part in rows
        ]
        strings, control_ids, in_loss = zip(
            *(segment for row in segments_by_row for segment in row)
        )
        control_ids = np.array(control_ids)
        in_loss = np.array(in_loss)
        is_content = control_ids == CONTENT_MARKER
        content_ids, content_offsets = self.encoder.encode(
            pa.array(strings).filter(is_content)
        )

        lengths = np.ones(len(control_ids), np.int64)
        lengths[is_content] = np.diff(content_offsets)
        segment_offsets = lengths_to_offsets(lengths)
        ids = np.repeat(control_ids, lengths).astype(np.int32)
        ids[concat_ranges(segment_offsets[:-1][is_content], lengths[is_content])] = (
            content_ids
        )
        # Build the mask as a prefix sum: +1 where a loss segment starts and -1 where it ends.
        deltas = np.zeros(len(ids) + 1, np.int64)
        np.add.at(deltas, segment_offsets[:-1][in_loss], 1)
        np.add.at(deltas, segment_offsets[1:][in_loss], -1)
        row_offsets = segment_offsets[
            lengths_to_offsets([len(row) for row in segments_by_row])
        ]
        return {
            "n_turns": parts["turns"].value_lengths().cast(pa.int64()),
            "text": pa.array(
                "".join(segment[0] for segment in row) for row in segments_by_row
            ),
            "token_ids": to_list_array(ids, row_offsets),
            "loss_mask": to_list_array(np.cumsum(deltas[:-1]) > 0, row_offsets),
        }

    def parse(self, parts: pa.RecordBatch) -> dict[str, pa.Array]:
        rows = zip(parts["token_ids"], parts["loss_mask"])
        turns, loss_texts, n_chars = zip(
            *(self._read(ids.values, mask.values) for ids, mask in rows)
        )
        turns_type = pa.list_(pa.struct({"role": pa.string(), "text": pa.string()}))
        return {
            "turns": pa.array(turns, turns_type),
            "trained_text": loss_texts,
            "n_chars": n_chars,
        }

    def _segments(
        self, turns: list[dict], is_first_part: bool
    ) -> Iterator[tuple[str, int, bool]]:
        """Yield (string, control id or ``CONTENT_MARKER``, loss flag) for each segment."""

        def make_control_segment(
            string: str, in_loss: bool = False
        ) -> tuple[str, int, bool]:
            return string, self.ids[string], in_loss

        if is_first_part:
            yield make_control_segment(self.template.begin)
        for turn in turns:
            in_loss = turn["role"] in self.template.trained
            delimiters = self.template.roles.get(turn["role"], self.template.other_role)
            opening, *role_separator, closing = delimiters
            yield make_control_segment(opening)
            if role_separator:
                yield self.escaping.escape(turn["role"]), CONTENT_MARKER, False
                yield make_control_segment(*role_separator)
            yield self.escaping.escape(turn["text"]), CONTENT_MARKER, in_loss
            yield make_control_segment(closing, in_loss and self.template.learn_to_stop)

    def _read(self, token_ids: pa.Array, loss_mask: pa.Array) -> tuple[list, str, int]:
        ids = token_ids.to_numpy()
        mask = loss_mask.to_numpy(zero_copy_only=False)
        control_positions = np.flatnonzero(ids >= self.first_id).tolist()
        turns, loss_texts, n_chars, role = [], [], 0, None
        for start, stop in pairwise([*control_positions, len(ids)]):
            control = self.controls[ids[start] - self.first_id]
            content_ids = ids[start + 1 : stop]
            content_mask = mask[start + 1 : stop]
            escaped_text = self._decode(content_ids)
            text = self.escaping.restore(escaped_text)
            n_chars += len(control) + len(escaped_text)
            if (n_loss_tokens := np.count_nonzero(content_mask)) == len(content_mask):
                loss_texts.append(text)
            elif n_loss_tokens:
                loss_texts.append(
                    self.escaping.restore(self._decode(content_ids[content_mask]))
                )
            if control == self.template.other_role[0]:
                role = text
            elif role is not None or control in self.role_opened_by:
                turns.append((self.role_opened_by.get(control, role), text))
                role = None
        return turns, "".join(loss_texts), n_chars

    def _decode(self, ids: np.ndarray) -> str:
        return (
            self.tokenizer.decode(ids.tolist(), skip_special_tokens=False)
            if len(ids)
            else ""
        )


def format_chats(
    turns_df: DataFrame,
    tokenizer: Tokenizer,
    template: ChatTemplate = ChatTemplate(),
    *,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``text`` as one row per conversation.

    Returns ``n_turns``, the templated and escaped ``text``, ``token_ids`` and ``loss_mask``.
    A conversation larger than ``part_bytes`` is split at turn boundaries into rows with
    ``is_whole`` set to false. Concatenate them in ``part`` order to reconstruct it.

    Turns are sorted by ``turn`` (nulls last), then by role and text; duplicates are preserved. A
    null role or text is treated as empty. Rows with a null ``conv_id`` form one conversation.
    Other columns are ignored, and empty input produces empty output.
    """
    sized_df = turns_df.selectExpr(
        "BIGINT(conv_id) AS conv_id",
        "xxhash64(conv_id) AS key",
        """named_struct(
            'unnumbered', turn IS NULL,
            'turn', turn,
            'role', coalesce(make_valid_utf8(role), ''),
            'text', coalesce(make_valid_utf8(text), '')
        ) AS said""",
    ).selectExpr(
        "*",
        f"{TURN_BYTES}L + octet_length(said.role) + octet_length(said.text) AS size",
    )
    totals_df = sized_df.groupBy("key").agg(F.sum("size").alias("total"))
    flagged_df = lookup_join(
        sized_df, totals_df.filter(col("total") > part_bytes), ["key"], "left"
    )
    whole_df = flagged_df.filter("total IS NULL").selectExpr(
        "conv_id", "0L", "true", "said", "size"
    )
    split_df = with_running_totals(
        flagged_df.filter("total IS NOT NULL"),
        {"upto": col("size")},
        ["said"],
        ["conv_id"],
    ).selectExpr("conv_id", f"(upto - size) div {part_bytes}", "false", "said", "size")
    combined_df = whole_df.union(split_df).toDF(
        "conv_id", "part", "is_whole", "said", "size"
    )
    parts_df = combined_df.groupBy("conv_id", "part", "is_whole").agg(
        sort_array(collect_list("said")).alias("turns"), F.sum("size").alias("size")
    )
    return _map_parts(
        parts_df, tokenizer, template, ChatCodec.assemble, FORMATTED_SCHEMA
    )


def decode_chats(
    formatted_df: DataFrame,
    tokenizer: Tokenizer,
    template: ChatTemplate = ChatTemplate(),
) -> DataFrame:
    """Decode each ``format_chats`` output row using only its token ids and loss mask.

    Returns the unescaped ``turns`` and ``trained_text`` (the text included in the loss), plus the
    templated text's length as ``n_chars``. With a byte-level tokenizer, turns round-trip exactly.
    """
    parts_df = formatted_df.selectExpr(
        "conv_id",
        "part",
        "is_whole",
        "token_ids",
        "loss_mask",
        "4L * size(token_ids) AS size",
    )
    return _map_parts(parts_df, tokenizer, template, ChatCodec.parse, PARSED_SCHEMA)


def _map_parts(
    parts_df: DataFrame, tokenizer: Tokenizer, template: ChatTemplate, func, schema: str
):
    tokenizer_broadcast = broadcast_tokenizer(parts_df.sparkSession, tokenizer)

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = None
        for batch in batches:
            codec = codec or ChatCodec(tokenizer_broadcast, template)
            for chunk in (
                batch[rows] for rows in slice_by_weight(batch["size"].to_numpy())
            ):
                key_columns = {
                    name: chunk[name] for name in ("conv_id", "part", "is_whole")
                }
                yield pa.record_batch(key_columns | func(codec, chunk))

    return parts_df.mapInArrow(process_batches, schema)
