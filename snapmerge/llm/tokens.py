"""Token ids of whole texts, exactly as a tokenizer file gives them.

Byte-level BPE never merges across the space in front of a word, and vocabularies of whole words drop
white space, so a text splits there into units whose ids simply follow one another. Most units repeat, so a worker encodes each distinct one once and
keeps its ids in a bounded cache. Other kinds of tokenizer files encode each text whole.
"""

from __future__ import annotations

import json
import re
from collections import Counter
from functools import lru_cache
from struct import pack

import numpy as np

CACHED_UNITS = 600_000
LONG_UNIT = 300
_SPACE_THEN_SPACE = re.compile(r" \s")
_BEFORE_WORD = re.compile(r" (?=\S)")

# How byte-level vocabularies write bytes: printable ones as themselves, the others from U+0100 on.
_PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]

# The pieces of vocabularies that drop white space: none holds any, so a space always parts two pieces.
_SPACELESS_PIECES = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"


def _drops_spaces(spec: dict) -> bool:
    """Whether only ``_SPACELESS_PIECES`` of a text are encoded, after changes that never reach across a space."""
    normal, split = spec.get("normalizer") or {}, spec.get("pre_tokenizer") or {}
    changes = [(n["type"], n.get("content")) for n in normal.get("normalizers", [])]
    steps = split.get("pretokenizers", [])
    return (
        set(changes) <= {("NFC", None), ("Replace", " "), ("Lowercase", None)}
        and bool(steps)
        and steps[0].get("pattern") == {"Regex": _SPACELESS_PIECES}
        and (steps[0]["behavior"], steps[0]["invert"]) == ("Removed", True)
        and [(s["type"], s.get("add_prefix_space")) for s in steps[1:]] == [("ByteLevel", False)]
    )


def _byte_of_char() -> dict[str, int]:
    hidden = [b for b in range(256) if b not in _PRINTABLE]
    return {chr(b): b for b in _PRINTABLE} | {chr(256 + i): b for i, b in enumerate(hidden)}


class _UnitIds(dict):
    """Ids of a unit with its leading space, as little-endian unsigned 32-bit integers."""

    def __init__(self, encode):
        super().__init__()
        self.encode = encode

    def __missing__(self, unit: str) -> bytes:
        ids = self.encode(" " + unit)
        ids = pack(f"<{len(ids)}I", *ids)
        if len(unit) <= LONG_UNIT:
            self[unit] = ids
        return ids


class TextTokenizer:
    """``ids(text)`` and ``count(text)`` for a ``tokenizers`` JSON file or a ``sentencepiece`` model.

    No begin, end or padding tokens are added and nothing is truncated; special strings inside a text
    are read as the library reads them by default.
    """

    def __init__(self, path: str):
        self.units = None
        self.spaceless = False
        if path.endswith(".model"):
            import sentencepiece

            pieces = sentencepiece.SentencePieceProcessor(model_file=path)
            self.encode, self.size = pieces.encode, pieces.get_piece_size()
            return
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        whole = Tokenizer.from_file(path)
        whole.no_truncation()
        whole.no_padding()
        self.size = whole.get_vocab_size()
        self.encode = lambda text: whole.encode(text, add_special_tokens=False).ids
        split = spec.get("pre_tokenizer") or {}
        added = spec.get("added_tokens") or []
        self.counts: dict[str, int] = {}
        if _drops_spaces(spec) and not any(t["lstrip"] or t["rstrip"] or t["single_word"] or re.search(r"\s", t["content"]) for t in added):
            self.units, self.spaceless = _UnitIds(_plain_word_encoder(whole.model, self.encode)), True
        elif (
            split.get("type") == "ByteLevel"
            and split.get("use_regex", True)
            and not split.get("add_prefix_space")
            and not spec.get("normalizer")
            and not any(t["lstrip"] or t["rstrip"] or t["single_word"] or re.search(r"\s", t["content"]) for t in added)
        ):
            self.units = _UnitIds(_short_text_encoder(spec, self.encode))

    def ids(self, text: str) -> np.ndarray:
        if self.units is None or not text:
            return np.asarray(self.encode(text) if text else [], "<u4")
        first, words = self._split(text)
        head = np.asarray(self.units.encode(first) if first else [], "<u4").tobytes()
        return np.frombuffer(head + b"".join(map(self.units.__getitem__, words)), "<u4")

    def count(self, text: str) -> int:
        """Pieces of a text: pieces per distinct unit times how often the unit occurs."""
        if self.units is None or not text:
            return len(self.encode(text)) if text else 0
        first, words = self._split(text)
        total = len(self.units.encode(first)) if first else 0
        pieces = self.counts
        if len(pieces) > 4 * CACHED_UNITS:
            pieces.clear()
        for unit, times in Counter(words).items():
            n = pieces.get(unit)
            if n is None:
                n = len(self.units.encode(" " + unit))
                if len(unit) <= LONG_UNIT:
                    pieces[unit] = n
            total += n * times
        return total

    def _split(self, text: str) -> tuple[str, list[str]]:
        if len(self.units) > CACHED_UNITS:
            self.units.clear()
        if self.spaceless:
            return "", text.split(" ")
        words = _BEFORE_WORD.split(text) if _SPACE_THEN_SPACE.search(text) or text[-1] == " " else text.split(" ")
        if text[0] == " " and words[0] == "" and len(words) > 1:
            return "", words[1:]
        return words[0], words[1:]


def _plain_word_encoder(model, exact):
    """An encoder for vocabularies that drop white space, which spares words of plain Latin letters the library's text handling.

    Those have one composed form and one lower-case letter each; all other strings are encoded by ``exact``.
    """
    char_of = {b: c for c, b in _byte_of_char().items()}
    as_bytes = {k: "".join(char_of[b] for b in chr(k).encode()) for k in range(0xDF, 0x100)}
    plain = re.compile(r" ([!-;=-~À-ÖØ-öø-ÿ]+)").fullmatch  # without the "<" of special tokens
    pieces = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^a-z0-9ß-öø-ÿ]+").findall

    def encode(text: str) -> list[int]:
        word = plain(text)
        if not word or len(text) > LONG_UNIT:
            return exact(text)
        return [token.id for piece in pieces(word[1].lower()) for token in model.tokenize(piece.translate(as_bytes))]

    return encode


def _short_text_encoder(spec: dict, exact):
    """The quickest encoder that gives the file's own ids, for short strings.

    ``tiktoken`` merges by token id; that equals merging by the file's merge list when each merge makes
    the next id. Strings with an added token, and very long ones, go to the file's own library.
    """
    import tiktoken

    of_char = _byte_of_char()
    added = [t["content"] for t in spec.get("added_tokens") or []]
    vocab = {k: v for k, v in spec["model"]["vocab"].items() if k not in added}
    merges = [m if isinstance(m, str) else " ".join(m) for m in spec["model"]["merges"]]
    made = [vocab.get(m.replace(" ", "")) for m in merges]
    if None in made or any(a >= b for a, b in zip(made, made[1:])) or any(c not in of_char for k in vocab for c in k):
        return exact
    ranks = {bytes(of_char[c] for c in k): v for k, v in vocab.items()}
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    quick = tiktoken.Encoding("byte-level", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}).encode_ordinary

    def encode(text: str) -> list[int]:
        if len(text) > LONG_UNIT or any(a in text for a in added):
            return exact(text)
        return quick(text)

    return encode


@lru_cache(maxsize=2)
def load_tokenizer(path: str) -> TextTokenizer:
    """One tokenizer per Python worker and path."""
    return TextTokenizer(path)
