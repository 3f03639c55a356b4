"""Token ids of texts encoded word by word, against the tokenizer's own library."""

from __future__ import annotations

import os
import random
import unicodedata

import numpy as np
import tiktoken
from tokenizers import Tokenizer

from loadsmith.llm.bpe import Encoder, read_ranks
from loadsmith.llm.packing import WordEncoder

from .test_text import PATTERN


def test_words_encode_like_whole_texts():
    folder = os.environ["TOKENIZER_DIR"]
    rng = random.Random(1)
    texts = ["", " ", "  a  b ", "it's 'll 's", "\n \n x\n", "a  b"]
    texts += ["".join(rng.choices(" \n\t'sltvear1.\x1c　é", k=12)) for _ in range(3000)]
    whole = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    encoder = WordEncoder(read_ranks(f"{folder}/byte_bpe_50k.tiktoken"))
    for text in texts:
        assert np.frombuffer(encoder.encode(text), "<u2").tolist() == whole.encode(text, add_special_tokens=False).ids, repr(text)


def test_every_code_point_has_the_class_that_the_tokenizer_gives_it():
    """Each one between a letter, a number and a space, also those that Python's own tables don't know yet."""
    ranks = read_ranks(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_multi_50k.tiktoken")
    library = tiktoken.Encoding("whole", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    points = [c for c in range(0x110000) if not 0xD800 <= c < 0xE000 and (c < 0x3000 or c % 7 == 0 or unicodedata.category(chr(c)) == "Cn")]
    texts = [" ".join(f"a{chr(c)}b1{chr(c)} {chr(c)}" for c in points[at:at + 5000]) for at in range(0, len(points), 5000)]
    for text, ids in zip(texts, Encoder(ranks).encode(texts)):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode_ordinary(text)
