"""Encodes whole documents with a byte-level BPE vocabulary, merging only distinct words.

All merges run as the Spark expressions in ``bpe``. The most frequent words in the corpus are
encoded first and broadcast. Tasks then split each text into words and look up their token ids.
The remaining distinct words are encoded within the text's own row, so no text is shuffled.
"""

import io
from collections.abc import Callable, Iterator
from functools import cache
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlens.llm.arrays import (
    TokenizedTexts,
    rebatch_by_text_size,
    bytes_of,
    lengths_to_offsets,
    concat_ranges,
)
from cardlens.llm.bpe import Vocabulary
from cardlens.llm.frames import (
    prepare_for_arrow,
    let,
    checkpoint_table,
    temp_column_name,
    text_or_empty,
)

# The pre-tokenization pattern used with the GPT-2 family of rank files.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
MAX_COMMON_WORDS = 1 << 20

_MAX_COMMON_BYTES = 48
_BATCH_BYTES = 6 << 20
_ENCODED_WORD_SCHEMA = pa.schema({"word": pa.string(), "ids": pa.list_(pa.int32())})
_PARTIAL_ENCODING_SCHEMA = (
    "struct<stretches: array<array<int>>, gaps: array<int>, rare: array<string>>"
)


def encode_documents(
    documents: DataFrame,
    vocabulary: Vocabulary,
    max_common_words: int = MAX_COMMON_WORDS,
) -> DataFrame:
    """Add an ``ids`` column with the token ids of each full text, without special tokens.

    ``max_common_words`` limits the broadcast size and does not affect the result. Null or empty
    text has no tokens. Rows are encoded independently, regardless of id. Other columns pass
    through, but an existing ``ids`` column is replaced. Empty input produces empty output.
    """
    documents = prepare_for_arrow(documents)
    words = _common_words(
        documents.select(text_or_empty().alias("text")), max_common_words
    )
    encoded = vocabulary.encode(words, F.array("word")).withColumn(
        "ids", F.flatten("ids")
    )
    parts = [
        part
        for (part,) in encoded.mapInArrow(_serialize_batches, "part binary").collect()
    ]
    broadcast_lookup = documents.sparkSession.sparkContext.broadcast(parts)
    split_long_words = _make_long_word_splitter(vocabulary)
    temp_col = temp_column_name(documents)

    @F.arrow_udf(_PARTIAL_ENCODING_SCHEMA)
    def encode_common_words(text_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        get_lookup = cache(lambda: _deserialize_batches(broadcast_lookup.value))
        for texts in text_batches:
            batches = rebatch_by_text_size(
                [pa.record_batch({"text": texts})], _BATCH_BYTES
            )
            word_batches = (split_long_words(split(batch["text"])) for batch in batches)
            yield pa.concat_arrays(
                [_build_partial_encoding(words, get_lookup()) for words in word_batches]
            )
        # Workers are reused across tasks, and Arrow would otherwise retain the freed memory.
        get_lookup.cache_clear()
        pa.default_memory_pool().release_unused()

    def fill_gaps(rare_ids: Column) -> Column:
        def append_rare_ids(common_ids: Column, rare_index: Column) -> Column:
            return F.when(rare_index.isNull(), common_ids).otherwise(
                F.concat(common_ids, rare_ids[rare_index])
            )

        return F.flatten(
            F.zip_with(F.col(temp_col).stretches, F.col(temp_col).gaps, append_rare_ids)
        )

    partially_encoded = documents.withColumn(
        temp_col, encode_common_words(text_or_empty())
    )
    with_rare_ids = vocabulary.encode(partially_encoded, F.col(temp_col).rare)
    return with_rare_ids.withColumn("ids", let(F.col("ids"), fill_gaps)).drop(temp_col)


def split(texts: pa.Array) -> TokenizedTexts:
    """Pre-tokenize each text into the matches of ``SPLIT_PATTERN``.

    Texts are first split where a match is guaranteed to start. Most parts are then plain words,
    so the pattern only needs to run on the remaining distinct parts.
    """
    content, offsets = bytes_of(texts)
    split_offsets = _safe_split_offsets(content, offsets)
    parts = pa.LargeStringArray.from_buffers(
        len(split_offsets) - 1, *map(pa.py_buffer, (split_offsets, content))
    )
    encoded = parts.cast(pa.string()).dictionary_encode()
    parts = TokenizedTexts(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        np.searchsorted(split_offsets, offsets),
    )
    is_plain_word = pc.match_substring_regex(parts.distinct, r"\A ?\pL+\z")
    return _split_selected_words(
        parts, pc.invert(is_plain_word), regex.compile(SPLIT_PATTERN).findall
    )


def _split_selected_words(
    words: TokenizedTexts, mask: pa.Array, split_fn: Callable[[str], list[str]]
) -> TokenizedTexts:
    """Replace each distinct word selected by ``mask`` with the pieces returned by ``split_fn``."""
    should_split = mask.to_numpy(zero_copy_only=False)
    if not should_split.any():
        return words
    pieces = list(
        map(
            split_fn, words.distinct.filter(should_split).to_numpy(zero_copy_only=False)
        )
    )
    new_words = pa.array(list(chain.from_iterable(pieces)), pa.string())
    encoded = pa.concat_arrays(
        [words.distinct.filter(~should_split), new_words]
    ).dictionary_encode()
    starts = lengths_to_offsets(~should_split)[:-1]
    counts = np.ones(len(should_split), np.int64)
    counts[should_split] = list(map(len, pieces))
    starts[should_split] = (~should_split).sum() + lengths_to_offsets(
        counts[should_split]
    )[:-1]
    starts = starts[words.codes]
    counts = counts[words.codes]
    codes = encoded.indices.to_numpy()[concat_ranges(starts, counts)]
    return TokenizedTexts(
        encoded.dictionary, codes, lengths_to_offsets(counts)[words.offsets]
    )


def _make_long_word_splitter(
    vocabulary: Vocabulary,
) -> Callable[[TokenizedTexts], TokenizedTexts]:
    """Return a function that splits very long words, which are slow to merge.

    Words are only split between two bytes that are not adjacent in any token. The pieces stay
    longer than any token, so that none is mistaken for a whole word.
    """
    mergeable_pairs = {pair for token in vocabulary.ranks for pair in pairwise(token)}
    min_length = 1 + max(map(len, vocabulary.ranks))

    def split_word(word: str) -> list[str]:
        bounds = [0]
        for i in range(min_length, len(word) - min_length):
            if i - bounds[-1] >= min_length:
                if (
                    word[i - 1].encode()[-1],
                    word[i].encode()[0],
                ) not in mergeable_pairs:
                    bounds.append(i)
        return [word[start:end] for start, end in pairwise([*bounds, len(word)])]

    return lambda words: _split_selected_words(
        words, pc.greater(pc.binary_length(words.distinct), min_length), split_word
    )


def _safe_split_offsets(content: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return byte offsets that are guaranteed to be ``SPLIT_PATTERN`` match boundaries.

    These are text boundaries, ASCII non-letters after a letter, and spaces before visible text.
    """
    # In UTF-8, non-ASCII whitespace starts with one of the bytes C2, E1, E2 and E3.
    is_visible = (
        (content > 0x20) & (content != 0xC2) & ((content < 0xE1) | (content > 0xE3))
    )
    is_letter = (content | 0x20 >= ord("a")) & (content | 0x20 <= ord("z"))
    is_start = np.zeros(len(content) + 1, bool)
    is_start[:-2] = (content[:-1] == ord(" ")) & is_visible[1:]
    is_start[offsets - 1] = False
    is_start[1:-1] |= is_letter[:-1] & ~is_letter[1:] & (content[1:] < 0x80)
    is_start[offsets] = True
    return np.flatnonzero(is_start)


def _common_words(texts: DataFrame, limit: int) -> DataFrame:
    """Return up to ``limit`` of the most frequent words no longer than ``_MAX_COMMON_BYTES``.

    Words tied at the cutoff frequency are all excluded.
    """

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches, _BATCH_BYTES):
            words = split(batch["text"])
            yield pa.record_batch(
                {"word": words.distinct, "uses": np.bincount(words.codes)}
            )

    word_counts = checkpoint_table(
        texts.mapInArrow(count_words, "word string, uses bigint")
        .filter(F.octet_length("word") <= _MAX_COMMON_BYTES)
        .groupBy("word")
        .agg(F.sum("uses").alias("uses"))
    )
    # Safe to collect: a corpus of n words has fewer than sqrt(2 n) distinct frequencies.
    cutoff, running_total = 0, 0
    for frequency, num_words in sorted(
        word_counts.groupBy("uses").count().collect(), reverse=True
    ):
        if (running_total := running_total + num_words) > limit:
            cutoff = frequency
            break
    num_cores = texts.sparkSession.sparkContext.defaultParallelism
    return (
        word_counts.filter(F.col("uses") > cutoff).select("word").repartition(num_cores)
    )


def _serialize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Serialize each batch of encoded words to Parquet bytes, which more than halves its size."""
    for batch in batches:
        buffer = io.BytesIO()
        pq.write_table(pa.table(batch).sort_by("word"), buffer, compression="zstd")
        yield pa.record_batch({"part": [buffer.getvalue()]})


def _deserialize_batches(parts: list[bytes]) -> pa.Table:
    tables = (
        pq.ParquetFile(io.BytesIO(part)).read(use_threads=False) for part in parts
    )
    return pa.concat_tables(
        [
            _ENCODED_WORD_SCHEMA.empty_table(),
            *(table.cast(_ENCODED_WORD_SCHEMA) for table in tables),
        ]
    )


def _build_partial_encoding(words: TokenizedTexts, lookup: pa.Table) -> pa.StructArray:
    """Encode the words found in ``lookup``, leaving placeholders for the rest.

    For each text, ``stretches`` holds the runs of known token ids and ``gaps`` the placeholders
    between them. Each placeholder is an index into the text's distinct ``rare`` words.
    """
    matches = pc.index_in(lookup["word"], words.distinct)
    common_ids = lookup["ids"].filter(matches.is_valid()).combine_chunks()
    lookup_index = np.full(len(words.distinct), -1)
    lookup_index[matches.drop_null().to_numpy()] = np.arange(len(common_ids))
    known_ids = common_ids.take(pa.array(lookup_index, mask=lookup_index < 0)).take(
        words.codes
    )
    gaps = np.flatnonzero(lookup_index[words.codes] < 0)
    gap_offsets = np.searchsorted(gaps, words.offsets)
    bounds = np.sort(np.concatenate([words.offsets, gaps]))
    known_runs = _to_list_array(known_ids.offsets.to_numpy()[bounds], known_ids.values)
    unmatched_codes = (
        words.codes[gaps[start:end]] for start, end in pairwise(gap_offsets)
    )
    rare_codes, rare_indices = zip(
        *(np.unique(codes, return_inverse=True) for codes in unmatched_codes),
        strict=True,
    )
    fields = {
        "stretches": _to_list_array(
            gap_offsets + np.arange(len(gap_offsets)), known_runs
        ),
        "gaps": _to_list_array(
            gap_offsets, pa.array(np.concatenate(rare_indices), pa.int32())
        ),
        "rare": _to_list_array(
            lengths_to_offsets(list(map(len, rare_codes))),
            words.distinct.take(np.concatenate(rare_codes)),
        ),
    }
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def _to_list_array(offsets: np.ndarray, values: pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
