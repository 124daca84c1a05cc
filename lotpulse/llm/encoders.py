"""Public tokenizers inside a task, fast enough for a corpus.

Most of a corpus is words seen before. A text is therefore cut wherever the tokenizer provably
starts afresh, and the tokenizer's library encodes only the fragments that are new to the process.
The ids are those that the library gives for the whole text.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2
from tokenizers import Tokenizer, decoders

from lotpulse.llm.arrays import (
    RaggedArray,
    dictionary_encode_lists,
    split_words,
    to_string_list,
)

CACHE_BYTES = 96 * 1024 * 1024

SPACE_MARK = "\u2581"

_WORDS_PER_CALL = 128
_SEPARATOR = "~"


class FragmentCache:
    """The ids of the fragments seen so far, in `max_bytes` of memory."""

    def __init__(
        self, encode: Callable[[list[str]], pa.ListArray], max_bytes: int = CACHE_BYTES
    ):
        self._encode = encode
        self._max_bytes = max_bytes
        self._fragments = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def ids(self, distinct: pa.Array, texts: RaggedArray) -> RaggedArray:
        """The ids of texts that are given as positions among `distinct` fragments."""
        distinct = distinct.cast(pa.string())
        wanted = np.asarray(pc.index_in(self._fragments, distinct).fill_null(-1))
        hits = np.flatnonzero(wanted >= 0)
        slots = np.full(len(distinct), -1)
        slots[wanted[hits]] = hits

        new = np.flatnonzero(slots < 0)
        slots[new] = len(self._fragments) + np.arange(len(new))
        fragments = pa.concat_arrays([self._fragments, distinct.take(new)])
        ids = pa.concat_arrays(
            [self._ids, self._encode(to_string_list(distinct.take(new)))]
        )

        # Frequent fragments turn up early, so a full cache keeps its older half.
        is_full = fragments.nbytes + ids.nbytes > self._max_bytes
        kept = len(self._fragments) // 2 if is_full else len(fragments)
        self._fragments, self._ids = fragments[:kept], ids[:kept]

        by_fragment = RaggedArray.of_arrow(ids.take(slots)).take(texts.values)
        return RaggedArray(by_fragment.values, by_fragment.offsets[texts.offsets])


class JsonEncoder:
    """A tokenizer of the `tokenizers` library, which adds no special tokens and cuts nothing."""

    def __init__(self, content: bytes):
        self._tokenizer = Tokenizer.from_buffer(content)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.size = max(self._tokenizer.get_vocab().values()) + 1
        self._cache = FragmentCache(self._encode_words)
        self._separator = self._ids(_SEPARATOR)
        self._goes_by_words = len(self._separator) == 1 and all(
            self._ids(f"{space}of{space}the{space * 2}.{space}.")
            == self._ids("of") + self._ids("the") + self._ids(".") * 2
            for space in " \t\n\v\f\r"
        )

    @cached_property
    def is_fallback(self) -> np.ndarray:
        """For each id, whether it stands for bytes that aren't whole characters."""
        decoder = self._tokenizer.decoder or decoders.ByteLevel()
        tokens = (
            self._tokenizer.id_to_token(number) or "" for number in range(self.size)
        )
        return np.array(["\ufffd" in decoder.decode([token]) for token in tokens])

    def encode(self, texts: pa.Array) -> RaggedArray:
        """The ids of each text; none for null. Only tokenizers that drop white space are cached."""
        if self._goes_by_words:
            return self._cache.ids(*split_words(texts))
        return RaggedArray.of_lists([self._ids(text) for text in to_string_list(texts)])

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids

    def _encode_words(self, words: list[str]) -> pa.ListArray:
        calls = (
            words[at : at + _WORDS_PER_CALL]
            for at in range(0, len(words), _WORDS_PER_CALL)
        )
        lists = [self._encode_together(call).to_arrow() for call in calls]
        return pa.chunked_array(lists, pa.list_(pa.int32())).combine_chunks()

    def _encode_together(self, words: list[str]) -> RaggedArray:
        """One call for many words costs far less than one each. A separator tells them apart."""
        ids = np.array(self._ids(f" {_SEPARATOR} ".join([*words, ""])), np.int32)
        is_end = ids == self._separator[0]
        if is_end.sum() != len(words):
            return RaggedArray.of_lists([self._ids(word) for word in words])
        return RaggedArray.of_lengths(
            ids[~is_end], np.diff(np.flatnonzero(is_end), prepend=-1) - 1
        )


class SentencePieceEncoder:
    """A SentencePiece model: BPE or unigram, with byte fallback and without symbols of its user.

    Texts called normalized have been through `normalized`, and have plain spaces for its marks.
    """

    def __init__(self, content: bytes):
        model = sentencepiece_model_pb2.ModelProto.FromString(content)
        trainer = model.trainer_spec
        kinds = model.SentencePiece
        if (
            trainer.model_type not in (trainer.BPE, trainer.UNIGRAM)
            or not trainer.byte_fallback
            or any(
                entry.type in (kinds.USER_DEFINED, kinds.UNUSED)
                for entry in model.pieces
            )
        ):
            raise ValueError("Expected a plain BPE or unigram model with byte fallback")
        self.is_bpe = trainer.model_type == trainer.BPE
        self.size = len(model.pieces)
        self.pieces = {
            entry.piece.replace(SPACE_MARK, " "): number
            for number, entry in enumerate(model.pieces)
            if entry.type == kinds.NORMAL
        }
        self.longest_piece = max(map(len, self.pieces))
        self.joined_pairs = {
            a + b for piece in self.pieces for a, b in zip(piece, piece[1:])
        }

        self._whole = SentencePieceProcessor(model_proto=content)
        normalizer = model.normalizer_spec
        normalizer.add_dummy_prefix = normalizer.remove_extra_whitespaces = False
        normalizer.precompiled_charsmap = b""
        self._bare = SentencePieceProcessor(model_proto=model.SerializeToString())
        self._byte_ids = np.array(
            [self._whole.piece_to_id(f"<0x{x:02X}>") for x in range(256)]
        )
        self._cache = FragmentCache(self._encode_fragments)

        # An unknown character scores 10 below the rarest piece; its first byte carries that.
        self.scores = np.array([entry.score for entry in model.pieces])
        is_inner_byte = np.arange(256) >> 6 == 2
        unknown = self.scores[list(self.pieces.values())].min() - 10
        self.scores[self._byte_ids] = np.where(is_inner_byte, 0, unknown)

        self._may_cut = np.tile(~is_inner_byte, (256, 1))
        for first, second in self.joined_pairs:
            self._may_cut[first.encode()[-1], second.encode()[0]] = False

    @cached_property
    def is_fallback(self) -> np.ndarray:
        """For each id, whether it stands for a raw byte. Line breaks and tabs don't count."""
        flags = np.zeros(self.size, bool)
        flags[np.delete(self._byte_ids, list(b"\t\n\v\f\r"))] = True
        return flags

    def normalized(self, text: str) -> str:
        """The text as the model sees it."""
        return self._whole.normalize(text).replace(SPACE_MARK, " ")

    def encode(self, texts: pa.Array) -> RaggedArray:
        """The ids of each text; none for null. Fragments end where no piece could span."""
        normalized = [self.normalized(text).encode() for text in to_string_list(texts)]
        lengths = np.fromiter(map(len, normalized), np.int64)
        text_bytes = RaggedArray.of_lengths(
            np.frombuffer(b"".join(normalized), np.uint8), lengths
        )
        values = text_bytes.values
        is_cut = np.ones(len(values) + 1, bool)
        is_cut[1:-1] = self._may_cut.take(
            values[:-1].astype(np.uint16) << 8 | values[1:]
        )
        is_cut[text_bytes.offsets] = True
        cuts = np.flatnonzero(is_cut).astype(np.int32)
        buffers = pa.py_buffer(cuts), pa.py_buffer(values)
        fragments = pa.StringArray.from_buffers(len(cuts) - 1, *buffers)
        first_fragments = np.searchsorted(cuts, text_bytes.offsets.astype(np.int32))
        return self._cache.ids(
            *dictionary_encode_lists(
                pa.ListArray.from_arrays(first_fragments, fragments)
            )
        )

    def encode_normalized(self, text: str) -> list[int]:
        """The ids of a stretch of normalized text, taken by itself."""
        return self._bare.encode(text)

    def spelled(self, piece: str) -> list[int]:
        """The id of a piece, or else those of its bytes."""
        if piece in self.pieces:
            return [self.pieces[piece]]
        return [int(self._byte_ids[byte]) for byte in piece.encode()]

    def decode(self, ids: RaggedArray) -> list[str | None]:
        """The text of each row; none if it holds an id that the model lacks."""
        n_invalid = ids.sums((ids.values < 0) | (ids.values >= self.size))
        return [
            None if n else self._whole.decode(row.tolist())
            for row, n in zip(ids, n_invalid)
        ]

    def _encode_fragments(self, fragments: list[str]) -> pa.ListArray:
        lists = self._bare.encode(fragments, num_threads=1) if fragments else []
        return RaggedArray.of_lists(lists).to_arrow()
