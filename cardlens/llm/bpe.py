"""Byte-level BPE encoding and decoding as Spark expressions."""

import base64
import json
import os
import zlib
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from pathlib import Path
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlens.llm.frames import let
from cardlens.session import create_small_df, using_settings

# During merging, each token is serialized as a separator followed by a fixed-width id.
_SEPARATOR = ","
_FINISHED = "."
# Spark disallows subqueries in lambdas as they could reference lambda variables; a constant cannot.
_ALLOW_SUBQUERY = {
    "spark.sql.analyzer.allowSubqueryExpressionsInLambdasOrHigherOrderFunctions": "true"
}


@dataclass(frozen=True)
class Vocabulary:
    """Maps byte strings to ranks. A rank is both a token's id and its merge priority."""

    ranks: dict[bytes, int]

    def __post_init__(self) -> None:
        if any(bytes([byte]) not in self.ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a rank for every single byte"
            )

    @classmethod
    def load(cls, file_name: str, directory: str | None = None) -> Self:
        """Load a ``.tiktoken`` file from ``directory``, which defaults to ``$TOKENIZER_DIR``."""
        lines = (
            Path(directory or os.environ["TOKENIZER_DIR"], file_name)
            .read_bytes()
            .splitlines()
        )
        fields = (line.rpartition(b" ") for line in lines if line)
        return cls({base64.b64decode(token): int(rank) for token, _, rank in fields})

    def encode(self, df: DataFrame, words: Column) -> DataFrame:
        """Add an ``ids`` column with the token ids of each split-pattern match in ``words``."""
        rank_maps = _literal(self._rank_maps, "array<map<string, string>>")
        return _with_literal_subquery(
            df,
            "ids",
            rank_maps.cast("array<map<binary, string>>"),
            lambda lookup: F.transform(
                words, lambda word: self._fold(lookup, word.cast("binary"))
            ),
        )

    def decode(self, df: DataFrame) -> DataFrame:
        """Decode ``ids`` into a binary ``decoded`` column. Unknown ids raise an error."""
        tokens_by_id = [None] * (max(self.ranks.values()) + 1)
        for token, rank in self.ranks.items():
            tokens_by_id[rank] = base64.b64encode(token).decode()

        def decode_ids(lookup: Column) -> Column:
            error = F.raise_error("an id is not in the vocabulary")
            tokens = F.transform(
                "ids", lambda token_id: F.coalesce(F.get(lookup, token_id), error)
            )
            return F.array_join(tokens, "").cast("binary")

        # ``array_join`` requires strings, and casts between binary and string are lossless.
        lookup = _literal(tokens_by_id, "array<binary>").cast("array<string>")
        return _with_literal_subquery(df, "decoded", lookup, decode_ids)

    def _fold(self, lookup: Column, word: Column) -> Column:
        """Encode a word from single-byte tokens by repeatedly merging the lowest-ranked pair."""

        def get_token(token_bytes: Column) -> Column:
            return self._look_up(lookup, F.hex(token_bytes).cast("binary"))

        def merge_step(tokens: Column, _: Column) -> Column:
            is_finished = tokens.endswith(_FINISHED)
            return F.when(is_finished, tokens).otherwise(
                self._merge_best(lookup, tokens)
            )

        positions = F.sequence(F.lit(1), F.octet_length(word))
        byte_tokens = F.transform(
            positions, lambda pos: get_token(F.substring(word, pos, 1))
        )
        initial = F.coalesce(get_token(word), F.array_join(byte_tokens, ""))
        merged = F.btrim(
            F.aggregate(positions, initial, merge_step), F.lit(_SEPARATOR + _FINISHED)
        )
        return F.split(merged, _SEPARATOR).cast("array<int>")

    def _merge_best(self, lookup: Column, tokens: Column) -> Column:
        """Merge the lowest-ranked pair everywhere, left to right, or mark finished if none exists.

        A token ranks after its parts, so this is equivalent to merging one occurrence at a time,
        and the number of steps is bounded by the vocabulary size regardless of word length.
        """
        width = self._token_width

        def apply_best_merge(pairs: Column) -> Column:
            def replace_best(candidates: Column) -> Column:
                best = F.array_min(candidates)
                return F.replace(
                    tokens, pairs[F.array_position(candidates, best) - 1], best
                )

            return let(
                F.transform(pairs, lambda pair: self._look_up(lookup, pair)),
                replace_best,
            )

        def get_pairs(serialized: Column) -> Column:
            starts = F.sequence(F.lit(1), F.octet_length(serialized), F.lit(width))
            return F.transform(
                starts, lambda start: F.substring(serialized, start, 2 * width)
            )

        merged = let(let(tokens.cast("binary"), get_pairs), apply_best_merge)
        return F.coalesce(merged, F.concat(tokens, F.lit(_FINISHED)))

    def _look_up(self, lookup: Column, key: Column) -> Column:
        return lookup[F.crc32(key).bitwiseAND(len(self._rank_maps) - 1)][key]

    @cached_property
    def _token_width(self) -> int:
        return len(f"{_SEPARATOR}{max(self.ranks.values())}")

    @cached_property
    def _rank_maps(self) -> list[dict[str, str]]:
        """The rank map, bucketed by CRC32 into small maps as Spark map lookups are linear scans.

        Each token is keyed by the pair that merges into it or, if none, by its hex-encoded bytes.
        """

        def serialize_token(token: bytes) -> str:
            return _SEPARATOR + str(self.ranks[token]).zfill(self._token_width - 1)

        buckets = [{} for _ in range(1 << (len(self.ranks) // 4).bit_length())]
        for token in self.ranks:
            parts = self._parts(token)
            key = (
                "".join(map(serialize_token, parts))
                if len(parts) == 2
                else token.hex().upper()
            )
            buckets[zlib.crc32(key.encode()) % len(buckets)][key] = serialize_token(
                token
            )
        return buckets

    def _parts(self, token: bytes) -> list[bytes]:
        """Recover a token's parts just before its final merge, which rank files do not store."""
        parts = [bytes([byte]) for byte in token]
        token_rank = self.ranks[token]
        while len(parts) > 2:
            pairs = [left + right for left, right in pairwise(parts)]
            best = min(
                filter(self.ranks.__contains__, pairs), key=self.ranks.get, default=None
            )
            if best is None:
                break
            if self.ranks[best] > token_rank:
                raise ValueError(f"token {token_rank} ranks before one of its parts")
            index = pairs.index(best)
            parts[index : index + 2] = [best]
        return parts


def _literal(value: list, data_type: str) -> Column:
    """Build a large constant that the optimizer folds into a single literal."""
    return F.from_json(F.lit(json.dumps(value, separators=(",", ":"))), data_type)


def _with_literal_subquery(
    df: DataFrame,
    col_name: str,
    literal: Column,
    build_expr: Callable[[Column], Column],
) -> DataFrame:
    """Add ``build_expr(literal)`` to ``df`` as the column ``col_name``.

    The literal is passed as a scalar subquery. Otherwise Spark would inline megabytes of data in
    every query plan description that it generates and retains.
    """
    literal_df = create_small_df(df.sparkSession, [(1,)], "one int").select(
        literal.alias("literal")
    )
    with using_settings(df.sparkSession, _ALLOW_SUBQUERY):
        return df.withColumn(col_name, let(literal_df.scalar(), build_expr))
