"""Token ids of vocabularies with word ends: texts in lower case, white space dropped.

The last letter of a word counts as another symbol than the same letter inside it. Here a NUL byte ends
each word and is merged with the letter before it first of all, so that the compiled merging of tiktoken
gives the same tokens as the tokenizers library. No token spans white space, so each run of other
characters is encoded once and remembered.
"""

from __future__ import annotations

import json
import re
from unicodedata import normalize

import regex
import tiktoken
from tokenizers import Tokenizer

from fareway.llm.byte_pairs import Remembered, byte_alphabet

END = "</w>"
#: Control characters that str.split takes for white space though the vocabulary doesn't, and NUL.
_CONTROL = re.compile("[\x00\x1c-\x1f]")


class LowerWordEncoder:
    """Encodes texts as the tokenizers library does with the given JSON file, special tokens included."""

    def __init__(self, content: bytes, remembered: int = 300_000) -> None:
        stored = json.loads(content)
        self.tokenizer = Tokenizer.from_str(content.decode())
        self.special = [token["content"] for token in stored["added_tokens"]]
        split = next(step["pattern"]["Regex"] for step in stored["pre_tokenizer"]["pretokenizers"] if step["type"] == "Split")
        self.words = regex.compile(split).findall
        byte_of, ids = byte_alphabet(), stored["model"]["vocab"]

        def token_bytes(token: str) -> bytes:
            return bytes(map(byte_of.__getitem__, token.removesuffix(END))) + b"\0" * token.endswith(END)

        letters = [letter for letter in byte_of if letter + END in ids]
        merged = ["".join(pair if isinstance(pair, list) else pair.split(" ")) for pair in stored["model"]["merges"]]
        # tiktoken merges by the order of the joined tokens: single bytes, ends of words, merges as listed
        order = [*letters, *(letter + END for letter in letters), *merged]
        ranks = {token_bytes(token): rank for rank, token in enumerate(order)}
        self.packed = [ids[token].to_bytes(4, "little") for token in order]
        self.merger = tiktoken.Encoding("lower words", pat_str="[^\\x00]+\\x00", mergeable_ranks=ranks, special_tokens={})
        self.runs = Remembered(self._encode_run, "", remembered)

    def _encode_run(self, run: str) -> bytes:
        if run.isalpha():
            word = normalize("NFC", run).replace("Σ", "σ").lower()  # a sigma has one small letter, at the end too
            if word.isalpha():
                return self._encode_words([word])
        elif not run.isprintable():  # perhaps characters too new for Python's tables
            return self._encode_rarely(run)
        words = self.words(normalize("NFC", run).replace("Σ", "σ").lower())
        return b"".join(map(self.runs.__getitem__, words)) if len(words) > 1 else self._encode_words(words)

    def _encode_words(self, words: list[str]) -> bytes:
        return b"".join(map(self.packed.__getitem__, self.merger.encode_ordinary("\0".join([*words, ""]))))

    def _encode_rarely(self, text: str) -> bytes:
        return b"".join(i.to_bytes(4, "little") for i in self.tokenizer.encode(text, add_special_tokens=False).ids)

    def encode(self, text: str | None) -> bytes:
        """Ids of the whole text as little-endian unsigned 32-bit integers; none for a null or empty text."""
        if not text:
            return b""
        if _CONTROL.search(text) or any(token in text for token in self.special):
            return self._encode_rarely(text)
        return b"".join(map(self.runs.__getitem__, text.split()))
