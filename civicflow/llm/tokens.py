"""Token ids by the ``tokenizers`` library, with each distinct piece of text encoded once."""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

TOKENIZER_FILE = "byte_bpe_50k.json"
CHARS_AT_ONCE = 16_000_000  # texts are encoded together up to this length, or one longer text alone
JOINED_PIECES = 5_000
SPACE = "Ġ"  # how byte-level vocabularies write a space


def default_tokenizer() -> str:
    """The tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


class Encoder:
    """Encodes texts to little-endian unsigned 32-bit ids, equal to encoding each text whole.

    Byte-level BPE with the usual word pattern never joins text across a space that stands
    between two characters that are not white space. Texts are therefore cut there, and each
    distinct piece is encoded once. The pieces are encoded as one text, which falls apart again at
    the ids that begin with a space. Texts with other runs of white space around a space, or with a
    special token written out, are encoded whole. Such a token gives its own id with
    ``special_tokens``, and otherwise counts as ordinary text.
    """

    def __init__(self, path: str, special_tokens: bool = True):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = not special_tokens
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self.after_space = np.zeros(max(vocabulary.values()) + 1, bool)
        self.after_space[[i for token, i in vocabulary.items() if token.startswith(SPACE)]] = True

    def encode(self, texts: pa.Array) -> pa.Array:
        """The ids of each text as bytes; null counts as empty."""
        texts = pc.fill_null(texts, "")
        before = np.cumsum(pc.utf8_length(texts).to_numpy(zero_copy_only=False))
        found, start = [], 0
        while start < len(texts):
            until = before[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(before, until + CHARS_AT_ONCE, "right")))
            found.append(self._encode(texts.slice(start, end - start)))
            start = end
        return pa.concat_arrays(found) if found else pa.array([], pa.binary())

    def _whole(self, texts: pa.Array) -> pa.Array:
        encoded = self.tokenizer.encode_batch_fast(texts.to_pylist(), add_special_tokens=False)
        return pa.array([np.array(e.ids, "<u4").tobytes() for e in encoded], pa.binary())

    def _after_space(self, pieces: pa.Array) -> pa.Array:
        """The ids of each piece after a space; pieces have no space, nor white space at an edge."""
        starts = pa.array([*range(0, len(pieces), JOINED_PIECES), len(pieces)], pa.int32())
        joined = pc.binary_join(pa.ListArray.from_arrays(starts, pieces), " ").to_pylist()
        encoded = self.tokenizer.encode_batch_fast([f" {text}" for text in joined], add_special_tokens=False)
        ids = np.concatenate([np.array(e.ids, "<u4") for e in encoded])
        edges = np.append(np.nonzero(self.after_space[ids])[0], len(ids)).astype(np.int32) * 4
        if len(edges) != len(pieces) + 1:
            raise ValueError("the tokenizer does not start each word with a space of its own")
        return pa.Array.from_buffers(pa.binary(), len(pieces), [None, pa.py_buffer(edges), pa.py_buffer(ids)])

    def _encode(self, texts: pa.Array) -> pa.Array:
        cut = pc.split_pattern(texts, " ")
        offsets = cut.offsets.to_numpy()
        coded = cut.flatten().dictionary_encode()
        pieces, places = coded.dictionary, coded.indices.to_numpy().copy()
        offsets = offsets - offsets[0]
        edged = pc.or_(pc.equal(pieces, ""), pc.not_equal(pc.utf8_trim_whitespace(pieces), pieces)).to_numpy(zero_copy_only=False)
        # A piece with white space at an edge, or an empty one, stands beside a run of white space. Only
        # the first piece of a text may be empty.
        doubtful = edged[places]
        firsts = offsets[:-1]
        first = pieces.take(pa.array(places[firsts]))
        doubtful[firsts] &= pc.not_equal(first, "").to_numpy(zero_copy_only=False)
        whole = np.logical_or.reduceat(doubtful, firsts)
        for token in self.special:
            whole |= pc.match_substring(texts, token).to_numpy(zero_copy_only=False)
        # Pieces that only such texts have are not encoded; any other piece may stand in for them.
        used = np.zeros(len(pieces), bool)
        used[places[~np.repeat(whole, np.diff(offsets))]] = True
        used &= ~edged
        at = np.cumsum(used) - 1
        parts = [self._after_space(pieces.filter(pa.array(used)))] if used.any() else []
        known = int(used.sum())
        places = np.maximum(at[places], 0)
        places[firsts] = known + np.arange(len(texts))
        parts.append(self._whole(pc.if_else(pa.array(whole), texts, first)))
        lengths = np.where(whole, 1, np.diff(offsets))
        kept = np.ones(len(places), bool)
        kept[np.repeat(whole, np.diff(offsets))] = False
        kept[firsts] = True
        ids = pa.concat_arrays(parts).take(pa.array(places[kept]))
        ends = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
        return pc.binary_join(pa.ListArray.from_arrays(pa.array(ends), ids), pa.scalar(b"", pa.binary()))


@lru_cache(maxsize=2)
def encoder(path: str, special_tokens: bool = True) -> Encoder:
    """One encoder for each Python worker and tokenizer file."""
    return Encoder(path, special_tokens)


def token_ids(text: Column, tokenizer: str | None = None, end: int | None = None, special_tokens: bool = True) -> Column:
    """BINARY column with the text's ids (little-endian 32-bit), then the id ``end`` if given.

    Null text counts as empty. A special token written out in a text gives its own id, unless
    ``special_tokens`` is false.
    """
    path = tokenizer or default_tokenizer()
    last = pa.scalar(b"" if end is None else np.array([end], "<u4").tobytes(), pa.binary())
    nothing = pa.scalar(b"", pa.binary())

    def encode(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in columns:
            yield pc.binary_join_element_wise(encoder(path, special_tokens).encode(texts), last, nothing)

    return F.arrow_udf(encode, "binary")(text)
