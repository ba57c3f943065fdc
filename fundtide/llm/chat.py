"""Convert conversations to training examples with rendered text, token ids and an offset-aligned loss mask.

Each conversation is rendered in full and tokenized once. The sorted turn spans are then intersected with
the token spans by binary search. The template's markers are special tokens, so no token crosses a turn
boundary and the mask covers exactly the assistant's text.
"""

import hashlib
import re
from collections.abc import Collection, Iterator
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import groupby, permutations
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundtide.llm.arrays import RaggedArray, sizes_to_offsets
from fundtide.llm.groups import with_key_totals
from fundtide.llm.tasks import (
    Columns,
    map_batches,
    map_groups,
    map_partitions,
    sanitize_text,
)
from fundtide.llm.tokenizing import Vocabulary
from fundtide.operators.joins import lookup_join
from fundtide.operators.ranking import with_global_row_number
from fundtide.sources.scratch import materialize

_TURN_ORDER = ("unnumbered", "turn", "role", "text")
_EXAMPLE_SCHEMA = (
    "part int, n_parts int, text string, input_ids array<int>, loss_mask array<boolean>"
)
_DIGESTS_SCHEMA = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders each turn as ``start``, role, ``separator``, text and ``end``.

    Roles and texts are escaped by doubling backslashes and inserting one after the first character of every
    marker and ``reserved`` string. This prevents text from being parsed as a marker; :meth:`unescape` reverses it.
    """

    start: str = "<|im_start|>"
    separator: str = "<|im_sep|>"
    end: str = "<|im_end|>"
    reserved: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]")

    def __post_init__(self) -> None:
        control_tokens = {*self.markers, *self.reserved}
        if any(len(token) < 2 or "\\" in token for token in control_tokens):
            raise ValueError(
                "A control string needs two characters or more, and no backslash"
            )
        prefixes = {token[:i] for token in control_tokens for i in range(1, len(token))}
        has_nested_marker = any(
            inner in outer for inner, outer in permutations(self.markers, 2)
        )
        if has_nested_marker or any(
            token[i:] in prefixes for token in control_tokens for i in range(len(token))
        ):
            raise ValueError("Control strings must not overlap one another")

    @property
    def markers(self) -> tuple[str, str, str]:
        return self.start, self.separator, self.end

    def escape(self, text: str) -> str:
        return self._needs_backslash.sub(r"\g<0>\\", text)

    def unescape(self, text: str) -> str:
        return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)

    def parse(self, rendered: str) -> list[tuple[str, str]]:
        """Parse a rendered conversation into one (role, text) pair per turn."""
        turns = (
            turn.removeprefix(self.start).split(self.separator)
            for turn in rendered.split(self.end)[:-1]
        )
        return [(self.unescape(role), self.unescape(text)) for role, text in turns]

    @cached_property
    def _needs_backslash(self) -> re.Pattern:
        patterns = (
            f"{re.escape(token[0])}(?={re.escape(token[1:])})"
            for token in (*self.markers, *self.reserved)
        )
        return re.compile("|".join([r"\\", *patterns]))


class ChatFormat:
    """A chat template and a byte-level vocabulary extended with the template's markers as special tokens.

    The loss mask covers the text of turns from ``trained_roles``. With ``train_on_end`` it also covers the
    end marker of those turns, which teaches a model to stop.
    """

    def __init__(
        self,
        vocabulary: Vocabulary,
        template: ChatTemplate | None = None,
        trained_roles: Collection[str] = ("assistant",),
        train_on_end: bool = False,
    ) -> None:
        template = template or ChatTemplate()
        self.template = replace(
            template, reserved=(*template.reserved, *vocabulary.special_tokens())
        )
        self.vocabulary = vocabulary.with_special_tokens(template.markers)
        self.vocabulary.token_bytes()
        self.trained_roles = frozenset(trained_roles)
        self.train_on_end = train_on_end

    def apply(self, turns_df: DataFrame, part_turns: int = 1000) -> DataFrame:
        """Build one training example per conversation from (conv_id, turn, role, text) rows.

        The output columns are ``conv_id``, ``part``, ``n_parts``, ``text``, ``input_ids`` and ``loss_mask``.
        Long conversations are split across tasks into parts of at most ``part_turns`` turns. The parts are
        numbered from 0, and concatenating them reproduces the full example exactly.

        Rows are ordered by ``turn`` (nulls last), then by role and text; duplicate rows become repeated
        turns. A null role or text is treated as empty, and rows with a null ``conv_id`` form one
        conversation. Other columns are ignored.
        """
        sanitized_df = turns_df.select(
            "conv_id",
            F.isnull("turn").alias("unnumbered"),
            "turn",
            *(sanitize_text(name).alias(name) for name in ("role", "text")),
        )
        schema = f"conv_id {sanitized_df.dtypes[0][1]}, {_EXAMPLE_SCHEMA}"
        return map_groups(
            _split_long_conversations(sanitized_df, part_turns),
            ["conv_id", "part"],
            _TURN_ORDER,
            self._examples,
            schema,
        )

    def digests(self, examples_df: DataFrame) -> DataFrame:
        """Decode each conversation's ids and mask into checksums for reconciliation with the source turns.

        ``turns_sha256`` hashes role, newline, text and newline for each of the ``n_turns`` turns. ``loss_sha256``
        hashes the ``loss_chars`` characters of unescaped text covered by the loss mask. ``formatted_chars`` is
        the length of the rendered text. Only the parts of split conversations are shuffled as text, and they
        are hashed incrementally.
        """
        key_ddl = f"conv_id {examples_df.schema['conv_id'].dataType.simpleString()}"
        encoded_df = examples_df.select(
            "conv_id", "part", "n_parts", "input_ids", "loss_mask"
        )
        parts_df = map_batches(
            encoded_df,
            self._read_back,
            f"{key_ddl}, part int, {_DIGESTS_SCHEMA}, turns binary, loss binary",
        )
        sorted_df = parts_df.repartition("conv_id").sortWithinPartitions(
            "conv_id", "part"
        )
        return map_partitions(
            sorted_df, _combine_digests, f"{key_ddl}, {_DIGESTS_SCHEMA}"
        )

    def _examples(self, turns: pa.RecordBatch, bounds: np.ndarray) -> Columns:
        start, separator, end = self.template.markers
        roles = turns["role"].to_pylist()
        escape = self.template.escape
        # Each turn has three segments: header, text and end marker.
        segments = RaggedArray.of_bytes(
            [
                segment.encode()
                for role, text in zip(roles, turns["text"].to_pylist(), strict=True)
                for segment in (start + escape(role) + separator, escape(text), end)
            ]
        )
        rendered = (
            segments.join_rows(3 * bounds).to_binary_array().cast(pa.large_string())
        )
        ids = self.vocabulary.encode(rendered)

        # Token and segment offsets are both byte offsets from the start of the batch.
        token_offsets = sizes_to_offsets(
            self.vocabulary.token_bytes().sizes[ids.values]
        )
        text_idx = (
            3 * np.flatnonzero([role in self.trained_roles for role in roles]) + 1
        )
        mask = token_overlap_mask(
            token_offsets,
            segments.bounds[text_idx],
            segments.bounds[text_idx + 1 + self.train_on_end],
        )
        keys = turns.select(["conv_id", "part", "n_parts"]).take(bounds[:-1])
        return (
            *keys.columns,
            rendered,
            ids.to_list_array(),
            RaggedArray(mask, ids.bounds).to_list_array(),
        )

    def _read_back(
        self,
        conv_ids: pa.Array,
        parts: pa.Array,
        n_parts: pa.Array,
        input_ids: pa.Array,
        masks: pa.Array,
    ) -> Columns:
        ids = RaggedArray.from_list_array(input_ids)
        decoded_texts = self.vocabulary.decode(ids).to_pylist()
        loss_texts = self.vocabulary.decode(
            ids.where(RaggedArray.from_list_array(masks).values)
        ).to_pylist()
        rows = []
        for rendered, escaped_loss_text, part_count in zip(
            decoded_texts, loss_texts, n_parts.to_pylist(), strict=True
        ):
            turns, loss_text = self.template.parse(rendered), self.template.unescape(
                escaped_loss_text
            )
            payloads = (
                "".join(f"{role}\n{text}\n" for role, text in turns).encode(),
                loss_text.encode(),
            )
            turns_digest, loss_digest = (
                hashlib.sha256(payload).hexdigest() for payload in payloads
            )
            partial_payloads = payloads if part_count > 1 else (None, None)
            rows.append(
                (
                    len(turns),
                    turns_digest,
                    len(loss_text),
                    loss_digest,
                    len(rendered),
                    *partial_payloads,
                )
            )
        return conv_ids, parts, *zip(*rows, strict=True)


def token_overlap_mask(
    token_offsets: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Return a mask of the tokens that overlap any span. Token ``i`` runs from offset ``i`` to offset ``i + 1``."""
    non_empty = starts < stops
    start_idx = np.searchsorted(token_offsets, starts[non_empty], side="right") - 1
    stop_idx = np.searchsorted(token_offsets, stops[non_empty], side="left")
    deltas = np.bincount(start_idx, minlength=len(token_offsets)) - np.bincount(
        stop_idx, minlength=len(token_offsets)
    )
    return np.cumsum(deltas[:-1]) > 0


def _split_long_conversations(df: DataFrame, part_turns: int) -> DataFrame:
    single_part_cols = {"part": F.lit(0), "n_parts": F.lit(1)}
    # Wrap the id in a struct to make the join key null-safe.
    keyed_df = df.withColumn("key", F.struct("conv_id"))
    long_convs_df = materialize(
        keyed_df.groupBy("key").count().where(F.col("count") > part_turns),
        "long-conversations",
    )
    if long_convs_df.isEmpty():
        return df.withColumns(single_part_cols)

    numbered_df = with_global_row_number(
        lookup_join(keyed_df, long_convs_df, ["key"], "inner", _TURN_ORDER),
        ["conv_id", *_TURN_ORDER],
    )
    offsets_df = with_key_totals(
        numbered_df, ["key"], "row_no", {"first_no": F.min("row_no")}
    )
    part = F.floor((F.col("row_no") - F.col("first_no")) / part_turns)
    split_df = offsets_df.select(
        *df.columns,
        part.alias("part"),
        F.ceil(F.col("count") / part_turns).alias("n_parts"),
    )
    return (
        lookup_join(keyed_df, long_convs_df, ["key"], "left_anti", _TURN_ORDER)
        .drop("key")
        .withColumns(single_part_cols)
        .unionByName(split_df)
    )


def _combine_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    rows = []
    for conv_id, parts in groupby(
        (row for batch in batches for row in batch.to_pylist()), itemgetter("conv_id")
    ):
        turns_hasher = hashlib.sha256()
        loss_hasher = hashlib.sha256()
        counts = np.zeros(3, np.int64)
        for part in parts:
            counts += part["n_turns"], part["loss_chars"], part["formatted_chars"]
            digests = part["turns_sha256"], part["loss_sha256"]
            if part["turns"] is not None:
                turns_hasher.update(part["turns"])
                loss_hasher.update(part["loss"])
                digests = turns_hasher.hexdigest(), loss_hasher.hexdigest()
        rows.append((conv_id, counts[0], digests[0], counts[1], digests[1], counts[2]))
        if len(rows) == 10_000:
            yield list(zip(*rows, strict=True))
            rows = []
    if rows:
        yield list(zip(*rows, strict=True))
