"""Token ids of whole texts by a byte-level BPE tokenizer file.

``tiktoken`` does the work, with the vocabulary of the tokenizer file: its ids
are those of the ``tokenizers`` library, at a fraction of the time.
"""

from __future__ import annotations

import json
import re
from array import array
from functools import lru_cache

import tiktoken

# The word pattern of byte-level BPE tokenizers.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# ``tiktoken`` panics where this pattern meets about a million white-space
# characters in a row, so runs from this length on are encoded apart.
LONG_RUN = 100_000
SPACE = r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"  # what \s is to tiktoken, not to re
LONG_SPACE = re.compile(f"(?<!{SPACE}){SPACE}{{{LONG_RUN},}}")


def byte_symbols() -> dict[str, int]:
    """The character that stands for each byte in byte-level vocabularies:
    printable Latin-1 characters for themselves, others from U+0100 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [x for x in range(256) if x not in plain]
    return {chr(x): x for x in plain} | {chr(256 + i): x for i, x in enumerate(others)}


class ByteBpe:
    def __init__(self, definition: str):
        """``definition``: the text of a tokenizer's JSON file."""
        spec = json.loads(definition)
        model, words = spec["model"], spec["pre_tokenizer"]
        if model["type"] != "BPE" or words["type"] != "ByteLevel" or words["add_prefix_space"] or spec["normalizer"]:
            raise ValueError("only byte-level BPE tokenizers that leave the text as it is are supported")
        if any(x["single_word"] or x["lstrip"] or x["rstrip"] for x in spec["added_tokens"]):
            raise ValueError("added tokens that depend on the text around them are not supported")
        self.added = {x["content"]: x["id"] for x in spec["added_tokens"]}
        longest_first = sorted(self.added, key=len, reverse=True)
        self.find_added = re.compile(f"({'|'.join(map(re.escape, longest_first))})") if self.added else None
        symbols = byte_symbols()
        ranks = {bytes(map(symbols.__getitem__, k)): v for k, v in model["vocab"].items() if k not in self.added}
        self.encode_words, self.encode_space = (
            tiktoken.Encoding("words", pat_str=x, mergeable_ranks=ranks, special_tokens={}).encode_ordinary for x in (PATTERN, r"\s+")
        )
        self.id_type = "<u2" if max([*model["vocab"].values(), *self.added.values()]) < 1 << 16 else "<u4"

    def encode(self, text: str) -> list[int]:
        """The text's ids; an added token that stands in it has its own id."""
        if not self.find_added or not self.find_added.search(text):
            return self.encode_plain(text)
        ids = []
        for i, part in enumerate(self.find_added.split(text)):
            ids += [self.added[part]] if i % 2 else self.encode_plain(part)
        return ids

    def encode_plain(self, text: str) -> list[int]:
        if len(text) < LONG_RUN:
            return self.encode_words(text)
        ids, at = [], 0
        for run in LONG_SPACE.finditer(text):
            # A run is one word, but for its last character where text follows.
            end = run.end() - (run.end() < len(text))
            ids += self.encode_words(text[at : run.start()])
            ids += self.encode_space(text[run.start() : end])
            at = end
        return ids + self.encode_words(text[at:])

    def ids(self, text: str) -> bytes:
        """The text's ids as little-endian 4-byte integers."""
        return array("I", self.encode(text)).tobytes()


@lru_cache(maxsize=2)
def shared_bpe(definition: str) -> ByteBpe:
    """This process's tokenizer for the definition."""
    return ByteBpe(definition)
