"""Chat template that formats each turn as `<|im_start|>role`, a newline, the text, `<|im_end|>` and a newline.

The two delimiters are special tokens with ids just past the tokenizer's vocabulary. To prevent text from injecting
them or any other control string, every `<|` is escaped with a backslash between its two characters. If backslashes
are already there, one more is added, which keeps the escaping reversible. Roles are percent-encoded.
"""

import re
from collections.abc import Sequence
from typing import NamedTuple
from urllib.parse import quote, unquote

import numpy as np

from brimwatch.llm.tokenization import Encoder

START, END = "<|im_start|>", "<|im_end|>"

_TURN = re.compile(f"{re.escape(START)}([^\n]*)\n(.*?){re.escape(END)}\n", re.DOTALL)


class Turn(NamedTuple):
    role: str
    text: str


def escape(text: str) -> str:
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def parse_turns(formatted: str) -> list[Turn]:
    """Parse a formatted conversation back into its exact original turns."""
    return [
        Turn(unquote(role), unescape(text)) for role, text in _TURN.findall(formatted)
    ]


class ChatTemplate:
    """Encodes turns as token ids and decodes them. Lossless if the tokenizer is, as byte-level tokenizers are."""

    def __init__(self, encoder: Encoder) -> None:
        self._encoder = encoder
        self.start_id = encoder.tokenizer.get_vocab_size()
        self.end_id = self.start_id + 1

    def encode(
        self, turns: Sequence[Turn], loss_on_end: bool
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return each turn's ids and loss mask, which covers assistant text and, with `loss_on_end`, its end token."""
        (newline_ids,) = self._encoder.encode([b"\n"])
        headers = self._encoder.encode(
            [f"{quote(turn.role)}\n".encode() for turn in turns]
        )
        bodies = self._encoder.encode([escape(turn.text).encode() for turn in turns])
        encoded = []
        for turn, header, body in zip(turns, headers, bodies):
            ids = np.concatenate(
                [[self.start_id], header, body, [self.end_id], newline_ids],
                dtype=np.int32,
            )
            mask = np.zeros(len(ids), bool)
            body_start = 1 + len(header)
            mask[body_start : body_start + len(body) + loss_on_end] = (
                turn.role == "assistant"
            )
            encoded.append((ids, mask))
        return encoded

    def decode(self, ids: np.ndarray) -> str:
        parts, start = [], 0
        for index in np.flatnonzero(ids >= self.start_id):
            parts += [
                self._encoder.decode(ids[start:index]),
                START if ids[index] == self.start_id else END,
            ]
            start = index + 1
        return "".join(parts) + self._encoder.decode(ids[start:])
