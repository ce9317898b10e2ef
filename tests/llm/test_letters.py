"""Every letter in front of punctuation, against the tokenizer itself."""

from __future__ import annotations

import os
import sys

import pytest

from fuelflow.llm.encoding import Encoder


@pytest.mark.parametrize("mark", [",", ".", "'s", ")!"])
def test_every_letter_before_punctuation(mark):
    letters = [chr(c) for c in range(sys.maxunicode + 1) if chr(c).isalpha()]
    tool = Encoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    words = [f"ab{x}{mark}".encode() for x in letters]
    assert tool.encode(words) == tool.encode_whole(words)
