"""What the shared dictionary learns from long texts, made up for the test."""

from __future__ import annotations

import os
import random

import pytest
from tokenizers import Tokenizer, pre_tokenizers

from wirescreen.llm.token_store import train_dictionary
from wirescreen.llm.tokens import BYTE_SYMBOLS, Encoder, encoder, read_tokenizer


def test_the_dictionary_knows_later_parts_of_long_texts(spark):
    draw = random.Random(1)
    own = lambda n: "".join(draw.choice("abcdefghijklmnopqrstuvwxyz ") for _ in range(n))
    refrain = " The harbour master signs the list of all goods before any ship may leave the bay."
    texts = [(i, own(9_000) + "".join(refrain + " " + own(60) for _ in range(200))) for i in range(200)]
    content = read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    dictionary = train_dictionary(spark.createDataFrame(texts, "doc_id long, text string"), content, "doc_id", "text")
    assert encoder(content).encode(refrain)[8:40] in dictionary


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_texts_with_added_tokens_are_encoded_as_the_tokenizer_does(name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    plain, ours = Tokenizer.from_file(path), encoder(read_tokenizer(path))
    for text in ["one <|endoftext|> two", "x<|endoftext|><|endoftext|>", "<|ENDOFTEXT|> <|endof text|>", "<|startoftext|>a  b"]:
        ids = plain.encode(text, add_special_tokens=False).ids
        assert ours.encode(text) == b"".join(i.to_bytes(4, "little") for i in ids)


def test_plain_texts_are_cut_at_once_where_white_space_is_dropped():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    plain, ours = Tokenizer.from_file(path), Encoder(read_tokenizer(path))
    for text in ["", " ", "It's  the end.\nThen,\n\nwe'll see 12 (or 3)... ", "Élan ÀÉ ß÷× x_y THE'S", "a\n b ' s"]:
        ids = plain.encode(text, add_special_tokens=False).ids
        assert ours.encode(text) == b"".join(i.to_bytes(4, "little") for i in ids)
    assert len(ours) == 0  # no piece is kept, only the parts that recur


def test_bytes_are_written_in_the_alphabet_of_byte_level_models():
    level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
    for text in map(chr, [*range(1, 0x800), 0x4E00, 0x1F600]):
        assert text.encode().decode("latin-1").translate(BYTE_SYMBOLS) == level.pre_tokenize_str(text)[0][0]
