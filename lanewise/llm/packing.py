"""Packing tokenised documents into training sequences by bounded-space online best fit (Csirik and Johnson, 2001).

Only documents longer than a sequence are split. Pieces are hash-partitioned into shards of bounded size, and each
shard is packed as a stream: a piece goes to the best-fitting open sequence, and the fullest sequence is closed when
too many are open.
"""

import math
import os
import re
from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    count_if,
    crc32,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from lanewise.llm.batches import (
    Batches,
    map_batches,
    split_batches_by_key,
    slice_text_batches,
)
from lanewise.llm.documents import select_texts
from lanewise.llm.words import (
    NON_SPACE,
    Words,
    counts_to_bounds,
    expand_group_indices,
    split_words,
)
from lanewise.storage.scratch import checkpoint

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 1
OPEN_SEQUENCES = 8192
# Each shard yields roughly 25,000 sequences, of which about one is left partially filled.
SHARD_PIECES = 100_000

_TOKENIZER_FILE = "word_bpe_49k.json"
# Bytes of text per word lookup batch, and the size limit in bytes of each worker's word-to-token-id cache.
_LOOKUP_BYTES = 1 << 22
_REMEMBERED_BYTES = 1 << 25
_TEXTS_AT_ONCE = 1_000
_IDS = pa.list_(pa.uint32())
_IS_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])
_PROBE = "It's a  Probe,\n\twith 12 .5 spaces: é \u0301x ΟΔΟΣ 語 ! ! \r\n\v\f's end "


def tokenize_pieces(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = END_OF_DOCUMENT,
) -> DataFrame:
    """Tokenise each document, append ``end_id`` and split into pieces of ``capacity`` tokens; the last may be shorter.

    Returns one row per piece: ``doc_id``, ``piece`` (zero-based), ``start`` (token offset), ``length`` and ``ids`` as
    little-endian unsigned 32-bit integers. ``tokenizer_file`` is a ``tokenizers`` library file, by default
    ``word_bpe_49k.json`` in ``$TOKENIZER_DIR``; it is broadcast, so executors need no copy. Null and empty texts
    yield only ``end_id``. Duplicate rows count once, rows with a null id are dropped, and other columns are ignored.
    """
    path = (
        Path(tokenizer_file)
        if tokenizer_file
        else Path(os.environ["TOKENIZER_DIR"], _TOKENIZER_FILE)
    )
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        {"definition": path.read_text(encoding="utf-8")}
    )
    schema = "doc_id long, piece int, start long, length long, ids binary"
    return map_batches(
        select_texts(docs),
        partial(_tokenize_batches, tokenizer_broadcast, capacity, end_id),
        schema,
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    open_sequences: int = OPEN_SEQUENCES,
    shard_pieces: int = SHARD_PIECES,
) -> DataFrame:
    """Assign each (``doc_id``, ``piece``, ``length``) row a ``sequence_id`` and an ``offset`` within that sequence.

    Each shard is processed in rounds of about ``open_sequences`` pieces, each sorted longest first, so that short
    pieces can fill the space left by long ones while those sequences are still open. Ties are broken by id, making
    the packing deterministic. Other columns are passed through, so drop ``ids`` first if only the assignments are
    needed; existing ``sequence_id`` and ``offset`` columns are replaced. Raises ``ValueError`` if any length is null
    or not between 1 and ``capacity``.
    """
    length = col("length")
    input_df = pieces.drop("sequence_id", "offset")
    checkpointed = checkpoint(
        input_df, misfits=count_if(length.isNull() | ~length.between(1, capacity))
    )
    if checkpointed.measures["misfits"]:
        raise ValueError(
            f"{checkpointed.measures['misfits']} pieces do not have 1 to {capacity} tokens"
        )
    num_shards = max(math.ceil(checkpointed.count / shard_pieces), 1)
    num_rounds = max(math.ceil(checkpointed.count / num_shards / open_sequences), 1)
    bucket = pmod(xxhash64("doc_id", "piece"), lit(num_shards * num_rounds))
    # sequence_id temporarily holds the shard id until packing overwrites it.
    sharded = checkpointed.rows.withColumn(
        "sequence_id", bucket % num_shards
    ).repartition(num_shards, "sequence_id")
    sorted_pieces = sharded.sortWithinPartitions(
        "sequence_id", bucket, length.desc(), "doc_id", "piece"
    )
    schema = StructType([*sorted_pieces.schema]).add("offset", "long")
    return map_batches(
        sorted_pieces,
        partial(_pack_shards, capacity, open_sequences, num_shards),
        schema,
    )


def plan_sequences(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Tokenise and pack all documents, replacing ``ids`` with the checksum ``ids_crc32`` to avoid shuffling tokens."""
    return pack_pieces(
        tokenize_pieces(docs, tokenizer_file)
        .withColumn("ids_crc32", crc32("ids"))
        .drop("ids")
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its pieces' concatenated ``ids``, plus their ``doc_ids`` and ``offsets``."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("parts")
    ids = aggregate("parts.ids", lit(b""), lambda acc, part: concat(acc, part))
    columns = (
        ids.alias("ids"),
        col("parts.doc_id").alias("doc_ids"),
        col("parts.offset").alias("offsets"),
    )
    return packed.groupBy("sequence_id").agg(parts).select("sequence_id", *columns)


class OpenSequences:
    """Tracks up to ``limit`` sequences with free space. Bit ``n`` of a bitset is set if one has exactly ``n`` tokens free."""

    def __init__(self, capacity: int, limit: int):
        self.capacity, self.limit = capacity, limit
        self.open_count = self.started = self._bitset = 0
        self._by_free: dict[int, list[int]] = defaultdict(list)

    def place(self, length: int) -> tuple[int, int]:
        """Place a piece in the fullest sequence that fits it, or a new one. Return the sequence id and offset."""
        if self._bitset >> length:
            sequence_id, free = self._take_fullest(length)
        else:
            if self.open_count == self.limit and length < self.capacity:
                self._take_fullest(1)
            sequence_id, free = self.started, self.capacity
            self.started += 1
        if free > length:
            self._by_free[free - length].append(sequence_id)
            self._bitset |= 1 << (free - length)
            self.open_count += 1
        return sequence_id, self.capacity - free

    def _take_fullest(self, min_free: int) -> tuple[int, int]:
        candidate_bits = self._bitset >> min_free
        free = min_free + (candidate_bits & -candidate_bits).bit_length() - 1
        sequence_id = self._by_free[free].pop()
        if not self._by_free[free]:
            self._bitset ^= 1 << free
        self.open_count -= 1
        return sequence_id, free


def _pack_shards(
    capacity: int, limit: int, shards: int, batches: Batches
) -> Iterator[list]:
    for (shard_id,), shard_batches in groupby(
        split_batches_by_key(batches, ["sequence_id"]), key=itemgetter(0)
    ):
        sequences = OpenSequences(capacity, limit)
        for _, batch in shard_batches:
            local_ids, offsets = zip(*map(sequences.place, batch["length"].to_pylist()))
            yield [
                *batch.columns[:-1],
                np.array(local_ids) * shards + shard_id,
                offsets,
            ]


class _Encoder:
    """Tokenises texts, caching ids per word if the tokenizer discards whitespace and encodes words independently."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        probe = " ".join(
            [_PROBE, *map(str, self._tokenizer.get_added_tokens_decoder().values())]
        )
        self._by_word = (
            self._encode(pa.array([probe])).flatten()
            == self._encode(pa.array(probe.split())).flatten()
        )
        self._may_simplify = _supports_word_normalization(self._tokenizer)
        self._words = pa.chunked_array([], pa.string())
        self._ids = pa.chunked_array([], _IDS)

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        if not self._by_word:
            encoded = self._encode(texts)
            return encoded.flatten().to_numpy(), encoded.offsets.to_numpy()
        words = split_words(texts, NON_SPACE, lower=False)
        if self._may_simplify:
            words = _normalize_words(words)
        dict_encoded = words.strings().dictionary_encode()
        encoded = self._recall(dict_encoded.dictionary.cast(pa.string())).take(
            dict_encoded.indices
        )
        return encoded.flatten().to_numpy(), encoded.offsets.to_numpy()[words.bounds]

    def _recall(self, words: pa.Array) -> pa.ListArray:
        # Building the hash table on the input words and probing with the cached ones is cheaper than the reverse.
        input_indices = pc.index_in(self._words, words)
        hit_indices = input_indices.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(words)), hit_indices)
        new_words = words.take(miss_indices)
        new_ids = self._encode(new_words)
        ids = pa.concat_arrays(
            [*self._ids.filter(input_indices.is_valid()).chunks, new_ids]
        )
        if self._words.nbytes + self._ids.nbytes < _REMEMBERED_BYTES:
            self._words = pa.chunked_array([*self._words.chunks, new_words])
            self._ids = pa.chunked_array([*self._ids.chunks, new_ids])
        return ids.take(np.argsort(np.append(hit_indices, miss_indices)))

    def _encode(self, texts: pa.Array) -> pa.ListArray:
        chunks = [pa.array([], _IDS)]
        for start in range(0, len(texts), _TEXTS_AT_ONCE):
            text_batch = texts.slice(start, _TEXTS_AT_ONCE).to_pylist()
            encodings = self._tokenizer.encode_batch_fast(
                text_batch, add_special_tokens=False
            )
            chunks.append(pa.array([encoding.ids for encoding in encodings], _IDS))
        return pa.concat_arrays(chunks)


def _supports_word_normalization(tokenizer: Tokenizer) -> bool:
    """Return whether :func:`_normalize_words` leaves the tokenizer's pre-tokenised output unchanged."""
    if tokenizer.normalizer is None or tokenizer.pre_tokenizer is None:
        return False
    if any(
        re.search("^[A-Za-z]|[.,]$", token.content)
        for token in tokenizer.get_added_tokens_decoder().values()
    ):
        return False
    pre_tokens = tokenizer.pre_tokenizer.pre_tokenize_str(
        tokenizer.normalizer.normalize_str("It, Is.")
    )
    return [pre_token for pre_token, _ in pre_tokens] == ["it", ",", "is", "."]


def _normalize_words(words: Words) -> Words:
    """Normalise ``Word.`` to ``word`` and ``.`` to reduce the number of distinct words. Applies to ASCII letters only."""
    data = words.data.copy()
    last_positions = words.ends - 1
    data[
        words.starts[
            _IS_LETTER[data[words.starts]] & _IS_LETTER[data[words.starts + 1]]
        ]
    ] |= ord("a") - ord("A")
    to_split = np.flatnonzero(
        np.isin(data[last_positions], list(b".,"))
        & _IS_LETTER[data[last_positions - 1]]
    )
    starts = np.insert(words.starts, to_split + 1, last_positions[to_split])
    ends = np.insert(words.ends, to_split, last_positions[to_split])
    return Words(
        data, words.offsets, starts, ends, np.searchsorted(starts, words.offsets)
    )


def _tokenize_batches(
    shared: Broadcast, capacity: int, end_id: int, batches: Batches
) -> Iterator[tuple]:
    # Each task has one core, so disable the tokenizer's own parallelism.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    # Workers reuse broadcast values across tasks, so storing the encoder there preserves its word cache.
    if "encoder" not in shared.value:
        shared.value["encoder"] = _Encoder(shared.value["definition"])
    encode = shared.value["encoder"]
    for batch in slice_text_batches(batches, _LOOKUP_BYTES):
        ids, bounds = encode(batch["text"])
        ids = np.insert(ids, bounds[1:], end_id)
        token_counts = np.diff(bounds) + 1
        doc_indices, piece_indices = expand_group_indices(-(-token_counts // capacity))
        lengths = np.minimum(
            token_counts[doc_indices] - piece_indices * capacity, capacity
        )
        buffers = [
            None,
            pa.py_buffer(counts_to_bounds(lengths) * ids.itemsize),
            pa.py_buffer(ids),
        ]
        piece_bytes = pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers)
        yield batch["doc_id"].take(
            doc_indices
        ), piece_indices, piece_indices * capacity, lengths, piece_bytes
