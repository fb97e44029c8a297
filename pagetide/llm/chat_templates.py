"""Chat templates. A template is any function from a list of turns to text."""

import re
from collections.abc import Callable, Sequence
from typing import NamedTuple

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"

_MARKED_TURN_PATTERN = re.compile(
    f"(?s){re.escape(TURN_START)}([^\n]*)\n(.*?){re.escape(TURN_END)}\n"
)
_ESCAPE_PATTERN = re.compile(r"\\(.)")


class Turn(NamedTuple):
    role: str
    text: str


Template = Callable[[Sequence[Turn]], str]


def marked_turns(turns: Sequence[Turn]) -> str:
    """Render the default template: each turn in ChatML markers, with its role on the first line."""
    return "".join(
        f"{TURN_START}{_escape_role(role)}\n{escape(text)}{TURN_END}\n"
        for role, text in turns
    )


def parse_marked_turns(formatted: str) -> list[Turn]:
    """Parse the output of :func:`marked_turns` back into turns."""
    return [
        Turn(unescape(role), unescape(text))
        for role, text in _MARKED_TURN_PATTERN.findall(formatted)
    ]


def escape(text: str) -> str:
    """Escape backslashes and ``<|`` so that text cannot be mistaken for a special token."""
    return text.replace("\\", "\\\\").replace("<|", "<\\|")


def unescape(text: str) -> str:
    """Reverse :func:`escape`, for both texts and roles."""
    return _ESCAPE_PATTERN.sub(
        lambda match: "\n" if match[1] == "n" else match[1], text
    )


def _escape_role(role: str) -> str:
    return escape(role).replace("\n", "\\n")
