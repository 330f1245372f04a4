"""Encoding text with a stored tokenizer, many times faster than text by text."""

from __future__ import annotations

import json
import re
import struct
from functools import lru_cache

from tokenizers import Tokenizer

# How byte-level tokenizers cut text where their file names no pattern.
BYTE_LEVEL_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# Text in these characters is cut alike by every Unicode version and never recomposed;
# in it, the letters and digits that patterns mean are the ones below.
PLAIN = re.compile(r" ?[\n\x21-\x7e\xc0-\xff]*")
PLAIN_TEXT = re.compile(r"[\n\x20-\x7e\xc0-\xff]*")
LETTERS, DIGITS = r"A-Za-z\xc0-\xd6\xd8-\xf6\xf8-\xff", "0-9"
CACHE = 250_000
# Byte-level models write each byte as a visible character: itself, or one of those from \u0100 on.
VISIBLE = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
BYTE_SYMBOLS = {b: 0x100 + i for i, b in enumerate(b for b in range(256) if b not in VISIBLE)}
PACK = [struct.Struct(f"<{n}I").pack for n in range(16)]


def read_tokenizer(path: str) -> str:
    """The tokenizer file's content, to send to the tasks that encode."""
    with open(path, encoding="utf-8") as f:
        return f.read()


@lru_cache(maxsize=1)
def encoder(content: str) -> Encoder:
    """This process's encoder for a tokenizer; a worker's later tasks find its words known."""
    return Encoder(content)


class Encoder(dict):
    """Text to token ids, as bytes of little-endian unsigned 32-bit integers.

    Words recur, so text is cut at single spaces and each piece is encoded once;
    this mapping keeps the pieces seen.  Where white space is dropped, a text of plain characters
    only is cut by the tokenizer's pattern at once, since its parts recur more than its pieces do.  At ``CACHE`` of them they become the old ones,
    from which those in use return, and older ones are forgotten.  A new piece is cut
    by the tokenizer's own pattern and only its parts unseen so far go through the
    model.  Both cuts are places where the tokenizer itself always cuts, so the ids
    equal those of ``Tokenizer.encode(text, add_special_tokens=False)``.  Where that
    isn't certain (runs of white space, rare characters, other kinds of tokenizer)
    the tokenizer encodes the piece, or the whole text; so it does where a text holds one of
    the tokenizer's added tokens, such as an end mark, which then is that token.
    """

    def __init__(self, content: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(content)
        spec = json.loads(content)
        added = [t["content"] for t in spec.get("added_tokens") or []]
        self.added = re.compile("|".join(map(re.escape, added)) or r"(?!)", re.IGNORECASE).search
        steps = (spec["pre_tokenizer"] or {}).get("pretokenizers", [spec["pre_tokenizer"] or {}])
        kinds = [s.get("type") for s in steps]
        # White space is either dropped, or belongs to the word after it.
        self.drops_space = kinds == ["Split", "ByteLevel"] and steps[0]["behavior"] == "Removed" and steps[0]["invert"]
        whole = kinds == ["ByteLevel"] and steps[0]["use_regex"] and not steps[0]["add_prefix_space"]
        plain_model = spec["model"]["type"] == "BPE" and not spec.get("post_processor")
        norms = json.dumps(spec["normalizer"] or {})
        self.lower = "Lowercase" in norms
        self.by_piece = plain_model and (self.drops_space or whole and not spec["normalizer"])
        pattern = steps[0]["pattern"]["Regex"] if self.drops_space else BYTE_LEVEL_PATTERN
        for name, group in ((r"\p{L}", LETTERS), (r"\p{N}", DIGITS)):
            pattern = pattern.replace(f"[{name}]", f"[{group}]").replace(f"{name}+", f"[{group}]+").replace(name, group)
        self.cut = re.compile(pattern).findall
        self.parts: dict[str, bytes] = {}
        self.old: dict[str, bytes] = {}
        self.old_parts: dict[str, bytes] = {}
        self.unsure = False

    def encode(self, text: str) -> bytes:
        if not self.by_piece or self.added(text):
            return self._whole(text)
        if self.drops_space and PLAIN_TEXT.fullmatch(text):
            return self._parts(text)
        if len(self) > CACHE:
            self.old = dict(self)
            self.clear()
        first, *rest = text.split(" ")
        if self.drops_space:
            return self[first] + b"".join(map(self.__getitem__, rest))
        self.unsure = False
        ids = self._piece(first) + b"".join(map(self.__getitem__, rest))
        return self._whole(text) if self.unsure else ids

    def __missing__(self, piece: str) -> bytes:
        if piece in self.old:
            found = self.old[piece]
        elif not self.drops_space:
            if not piece or piece[0].isspace():  # a run of white space: its cuts depend on what is around
                self.unsure = True
                return b""
            found = self._piece(" " + piece)
        else:
            found = self._piece(piece)
        self[piece] = found
        return found

    def _piece(self, piece: str) -> bytes:
        if piece.isascii() and piece.isalpha():  # one part; most pieces are
            part = piece.lower() if self.lower else piece
            return self.parts.get(part) or self._part(part)
        if not (piece.isascii() and piece.isprintable() or PLAIN.fullmatch(piece)):
            return self._whole(piece)
        return self._parts(piece)

    def _parts(self, plain: str) -> bytes:
        known = self.parts.get
        return b"".join([known(p) or self._part(p) for p in self.cut(plain.lower() if self.lower else plain)])

    def _part(self, part: str) -> bytes:
        if len(self.parts) > CACHE:
            self.old_parts, self.parts = self.parts, {}
        if part in self.old_parts:
            self.parts[part] = self.old_parts[part]
            return self.parts[part]
        word = part.removeprefix(" ")
        if word.isascii() and word.isalpha():  # stands for itself; the byte alphabet writes a space as \u0120
            symbols = part.replace(" ", "\u0120")
        else:
            symbols = part.encode().decode("latin-1").translate(BYTE_SYMBOLS)
        found = _packed([t.id for t in self.tokenizer.model.tokenize(symbols)])
        self.parts[part] = found
        return found

    def _whole(self, text: str) -> bytes:
        return _packed(self.tokenizer.encode(text, add_special_tokens=False).ids)


def _packed(ids: list[int]) -> bytes:
    return PACK[len(ids)](*ids) if len(ids) < len(PACK) else struct.pack(f"<{len(ids)}I", *ids)
