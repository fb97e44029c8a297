"""A byte-level BPE vocabulary loaded from a ``tokenizers`` JSON file."""

import json
import os
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import regex
import tiktoken
from tokenizers import Tokenizer

DEFAULT_FILE = "byte_bpe_50k.json"
# Token ids are passed between operators as binary values packed with this dtype.
TOKEN_DTYPE = np.dtype("<u4")

# Byte-level BPE pre-tokens: contractions, letters, numbers, other symbols and whitespace.
_PRE_TOKENIZER_PATTERN = (
    r"'(?:s|t|re|ve|m|ll|d)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"
)
# The pattern's lookahead uses one slot of a bounded backtracking stack per whitespace character.
_MAX_WHITESPACE_RUN = 100_000


@dataclass(frozen=True)
class Vocabulary:
    """Produces the same ids as ``tokenizers`` without added special tokens, truncation or padding.

    Merging uses ``tiktoken``, which is about five times as fast. It merges any adjacent pair that
    forms a token, lowest id first. This is equivalent to applying the file's merge list if ids
    follow the merge order and every token encodes to itself; :meth:`load` validates both.
    """

    tokens: tuple[bytes, ...]
    special: dict[str, int]

    @classmethod
    def load(cls, path: str | None = None) -> "Vocabulary":
        """Load a tokenizer file, by default from the ``TOKENIZER_DIR`` directory.

        Only the calling process needs the file. Unsupported tokenizers raise ``ValueError``.
        """
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
        spec_json = Path(path).read_text(encoding="utf-8")
        spec = json.loads(spec_json)
        special = {token["content"]: token["id"] for token in spec["added_tokens"]}
        if not (_is_byte_level(spec) and _merges_follow_ids(spec, spec_json, special)):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        # The file encodes non-printable bytes as characters starting at U+0100.
        unprintable = [
            byte
            for byte in range(256)
            if chr(byte) == " " or not chr(byte).isprintable()
        ]
        byte_decoder = dict(enumerate(unprintable, 0x100))
        by_id = {token_id: token.encode() for token, token_id in special.items()}
        for token, token_id in spec["model"]["vocab"].items():
            if token_id not in by_id:
                by_id[token_id] = token.translate(byte_decoder).encode("latin-1")
        return cls(tuple(by_id[token_id] for token_id in range(len(by_id))), special)

    def encode(self, text: str) -> np.ndarray:
        """Encode text as token ids. Special token strings in the text map to their own ids."""
        parts = (
            self._without_long_blanks(text)
            if len(text) > _MAX_WHITESPACE_RUN
            else [text]
        )
        ids = [
            self._encoding.encode_to_numpy(part, allowed_special="all")
            for part in parts
        ]
        return np.concatenate(ids, dtype=TOKEN_DTYPE)

    def decode(self, ids: np.ndarray) -> str:
        """Decode token ids to text, including special tokens. Invalid UTF-8 becomes U+FFFD."""
        return b"".join([self.tokens[token] for token in ids.tolist()]).decode(
            errors="replace"
        )

    def starts_character(self, token_id: int) -> bool:
        """Return whether the token starts on a UTF-8 character boundary."""
        return self.tokens[token_id][0] & 0xC0 != 0x80

    @cached_property
    def _encoding(self) -> tiktoken.Encoding:
        special_ids = set(self.special.values())
        ranks = {
            token: rank
            for rank, token in enumerate(self.tokens)
            if rank not in special_ids
        }
        return tiktoken.Encoding(
            "byte-level",
            pat_str=_PRE_TOKENIZER_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=self.special,
        )

    def _without_long_blanks(self, text: str) -> list[str]:
        """Split the text at the pre-token boundary that ends each oversized whitespace run."""
        offsets = [0]
        for match in regex.finditer(r"\s{64,}+", text):
            if len(match[0]) > _MAX_WHITESPACE_RUN and match.end() < len(text):
                # The run's last character starts the next part, unless a special token follows.
                before_special = text.startswith(tuple(self.special), match.end())
                offsets.append(match.end() - (not before_special))
        return [text[start:end] for start, end in zip(offsets, [*offsets[1:], None])]


def _is_byte_level(spec: dict) -> bool:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    model_options = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    token_options = ("lstrip", "rstrip", "single_word")
    return (
        (model["type"], pre_tokenizer.get("type"), spec["normalizer"])
        == ("BPE", "ByteLevel", None)
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(model.get(option) for option in model_options)
        and not any(
            token[option] for token in spec["added_tokens"] for option in token_options
        )
    )


def _merges_follow_ids(spec: dict, spec_json: str, special: dict[str, int]) -> bool:
    vocab = spec["model"]["vocab"]
    model = Tokenizer.from_str(spec_json).model
    merged_ids = [
        vocab["".join(pair).replace(" ", "")] for pair in spec["model"]["merges"]
    ]
    round_trips = all(
        len(model.tokenize(token)) == 1 for token in vocab if token not in special
    )
    return round_trips and merged_ids == sorted(merged_ids)
