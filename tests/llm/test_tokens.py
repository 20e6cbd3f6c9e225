"""Token ids of odd texts against encoding each text whole."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from civicflow.llm import tokens

ODD = [
    "", " ", "  ", "\n", " lead", "trail ", "a  b", "a \n b", "x\ty \t z", "\t tab", "x\x1c y", "é\u00a0 x y\u00a0", "it's o'clock 's", "a.\nB c,d",
    "a<|endoftext|>b <|endoftext|> c", "<|endoftext|>", "q <|endoftext|>\n", "日本 語 🙂 x🙂", "1234 5.6 %%% &&", "word " * 20_000, "w" * 30_000,
]


@pytest.mark.parametrize("special_tokens", [True, False])
@pytest.mark.parametrize("at_once", [16_000_000, 50])
def test_ids_equal_those_of_whole_texts(monkeypatch, special_tokens, at_once):
    monkeypatch.setattr(tokens, "CHARS_AT_ONCE", at_once)
    plain = Tokenizer.from_file(tokens.default_tokenizer())
    plain.encode_special_tokens = not special_tokens
    texts = [*ODD, *(a + " " + b for a in ODD[:19] for b in ODD[:19])]
    found = tokens.Encoder(tokens.default_tokenizer(), special_tokens).encode(pa.array([None, *texts]))
    expected = [np.array(plain.encode(t, add_special_tokens=False).ids, "<u4").tobytes() for t in ["", *texts]]
    assert found.to_pylist() == expected
