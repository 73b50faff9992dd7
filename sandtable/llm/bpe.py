"""Byte-level BPE encoding and decoding with a pretrained vocabulary."""

import base64
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sandtable.llm.arrays import look_up, counts_to_offsets, run_offsets, to_list_array
from sandtable.llm.corpus import annotate
from sandtable.llm.rank_queue import merge_tokens
from sandtable.llm.texts import from_utf8, iter_slices, to_utf8

# Pre-tokenization regex used by the common 50k byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_MERGE_BYTES = 8 << 20
_SPLIT_BYTES = 1 << 18
_DECODE_IDS = 1 << 18


@dataclass(frozen=True)
class Vocabulary:
    """A BPE vocabulary: the bytes of each token id and the merge table of token pairs."""

    tokens: pa.BinaryArray
    byte_ids: np.ndarray
    pairs: np.ndarray
    pair_ids: np.ndarray
    pattern: str

    @staticmethod
    def of(ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN) -> "Vocabulary":
        """Build a vocabulary with token ranks as ids. All 256 single bytes must be tokens."""
        missing = [value for value in range(256) if bytes([value]) not in ranks]
        if missing:
            raise ValueError(f"the vocabulary has no token for the bytes {missing}")
        id_to_token = {rank: token for token, rank in ranks.items()}
        vocab_size = max(id_to_token) + 1
        merges = sorted(
            (ranks[token[:split]] * (vocab_size + 1) + ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        )
        return Vocabulary(
            pa.array(
                [id_to_token.get(rank) for rank in range(vocab_size)], pa.binary()
            ),
            np.array([ranks[bytes([value])] for value in range(256)]),
            *np.array(merges, np.int64).reshape(-1, 2).T.copy(),
            pattern,
        )

    @staticmethod
    def read(path: str | Path, pattern: str = SPLIT_PATTERN) -> "Vocabulary":
        """Load a local rank file with one base64-encoded token and its rank per line."""
        lines = map(bytes.split, Path(path).read_bytes().strip().splitlines())
        return Vocabulary.of(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as token ids. Pre-tokens are deduplicated before merging."""
        pre_tokenize = regex.compile(self.pattern).findall
        counts, pieces = [], []
        for text_slice in iter_slices(texts, _SPLIT_BYTES):
            matches = [
                pre_tokenize(text, concurrent=False)
                for text in texts[text_slice].to_pylist()
            ]
            counts += map(len, matches)
            pieces.append(pa.array(list(chain.from_iterable(matches)), pa.binary()))
        pieces = pa.concat_arrays(pieces).dictionary_encode()
        ids = self._encode_pieces(pieces.dictionary).take(pieces.indices)
        return to_list_array(
            ids.offsets.to_numpy()[counts_to_offsets(np.array(counts))], ids.values
        )

    def _encode_pieces(self, pieces: pa.BinaryArray) -> pa.ListArray:
        offsets, data = to_utf8(pieces)
        tokens = self.byte_ids[data]
        # A pre-token in the vocabulary maps directly to its id, even if no merges would produce it.
        vocab_ids = pc.index_in(pieces, self.tokens).fill_null(-1).to_numpy()
        starts = offsets[:-1][vocab_ids >= 0]
        keep_mask = np.repeat(vocab_ids < 0, np.diff(offsets))
        tokens[starts], keep_mask[starts] = vocab_ids[vocab_ids >= 0], True
        offsets, tokens = merge_tokens(
            counts_to_offsets(keep_mask)[offsets],
            tokens[keep_mask],
            self._pair_id,
            len(self.tokens),
        )
        return to_list_array(offsets, tokens.astype(np.int32))

    def _pair_id(self, left: np.ndarray | int, right: np.ndarray | int) -> np.ndarray:
        sentinel = len(self.tokens)
        return look_up(
            self.pairs, self.pair_ids, left * (sentinel + 1) + right, sentinel
        )

    def decode(self, ids: pa.ListArray) -> pa.BinaryArray:
        """Decode each id list to bytes, or to null if it is null or has a null or unknown id."""
        starts = counts_to_offsets(ids.value_lengths().fill_null(0).to_numpy())[:-1]
        batch_bounds = pairwise([0, *run_offsets(starts // _DECODE_IDS).tolist()])
        return pa.concat_arrays(
            [self._decode(ids[start:end]) for start, end in batch_bounds]
        )

    def _decode(self, ids: pa.ListArray) -> pa.BinaryArray:
        flat_ids = ids.flatten()
        in_range = pc.and_(
            pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(self.tokens))
        )
        tokens = self.tokens.take(pc.if_else(in_range, flat_ids, None))
        offsets = counts_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        null_offsets = np.searchsorted(
            pc.indices_nonzero(tokens.is_null()).to_numpy(), offsets
        )
        token_offsets, data = to_utf8(tokens.fill_null(b""))
        decoded = from_utf8(token_offsets[offsets], data).view(pa.binary())
        return pc.if_else(
            pc.and_(ids.is_valid(), np.diff(null_offsets) == 0), decoded, None
        )


def encode(
    docs: DataFrame, vocabulary: Vocabulary, round_trip: bool = False
) -> DataFrame:
    """Tokenize ``text`` into ``token_ids``; with ``round_trip``, also add the ``decoded`` bytes.

    Special tokens are not supported. Null or empty text yields no ids, and ties between pairs are
    merged leftmost first. Only ``text`` is read, and duplicate rows get identical results.
    Long texts are not truncated, and empty input returns no rows. Input columns with the same name
    as an output column are replaced.
    """

    def tokenize(texts: pa.Array) -> list[pa.Array]:
        ids = vocabulary.encode(texts)
        return [ids, vocabulary.decode(ids)] if round_trip else [ids]

    schema = "token_ids array<int>" + (", decoded binary" if round_trip else "")
    return annotate(docs, tokenize, schema, _MERGE_BYTES)


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``token_ids`` into a ``decoded`` column, null for a null list or an unknown id."""

    @F.arrow_udf("binary")
    def decode_ids(ids: pa.Array) -> pa.Array:
        return vocabulary.decode(ids)

    return df.withColumn("decoded", decode_ids(F.col("token_ids").cast("array<long>")))
