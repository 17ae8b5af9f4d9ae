"""Render chat turns as training text and parse that text back into turns."""

import re
from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property

Turn = tuple[str, str]

_ESCAPE = re.compile(r"\\(?:\\|u([0-9a-f]{4}))")


@dataclass(frozen=True)
class ChatTemplate:
    """Formats each turn as ``turn_start + role + role_end + text + turn_end + separator``.

    Roles and texts are escaped to prevent turn injection. Backslashes are doubled, and the first
    character of a delimiter is escaped as in JSON: a backslash, ``u`` and four hex digits.
    """

    turn_start: str = "<turn>"
    role_end: str = "\n"
    turn_end: str = "</turn>"
    separator: str = "\n"
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self):
        for delimiter in (self.turn_start, self.role_end, self.turn_end):
            overlaps_itself = any(
                delimiter.startswith(delimiter[i:]) for i in range(1, len(delimiter))
            )
            if (
                not delimiter
                or delimiter[0].isalnum()
                or "\\" in delimiter
                or overlaps_itself
            ):
                raise ValueError(
                    f"{delimiter!r} could not be told from the text around it."
                )
            if not delimiter[0].isascii():
                raise ValueError(f"{delimiter!r} must begin with an ASCII character.")

    @cached_property
    def _in_text(self) -> re.Pattern:
        return _compile_escape_pattern(self.turn_start, self.turn_end)

    @cached_property
    def _in_role(self) -> re.Pattern:
        return _compile_escape_pattern(self.turn_start, self.turn_end, self.role_end)

    @cached_property
    def _turn(self) -> re.Pattern:
        delimiters = self.turn_start, self.role_end, self.turn_end + self.separator
        return re.compile("(.*?)".join(map(re.escape, delimiters)), re.DOTALL)

    def render(self, turns: Iterable[Turn]) -> tuple[str, list[tuple[int, int]]]:
        """Return the formatted text and ``(start, end)`` loss spans for ``trained_roles`` text."""
        rendered, loss_spans, offset = [], [], 0
        for role, text in turns:
            header = (
                self.turn_start
                + self._in_role.sub(_escape_character, role)
                + self.role_end
            )
            body = self._in_text.sub(_escape_character, text)
            if role in self.trained_roles:
                loss_spans.append(
                    (offset + len(header), offset + len(header) + len(body))
                )
            rendered.append(header + body + self.turn_end + self.separator)
            offset += len(rendered[-1])
        return "".join(rendered), loss_spans

    def parse(self, formatted: str) -> list[Turn]:
        """Parse text produced by ``render`` back into the original turns."""
        turns, offset = [], 0
        while offset < len(formatted):
            if not (match := self._turn.match(formatted, offset)):
                raise ValueError(f"No turn begins at character {offset}.")
            turns.append((unescape(match[1]), unescape(match[2])))
            offset = match.end()
        return turns


def _compile_escape_pattern(*delimiters: str) -> re.Pattern:
    patterns = [
        f"{re.escape(delim[0])}(?={re.escape(delim[1:])})" for delim in delimiters
    ]
    return re.compile("|".join([r"\\", *patterns]))


def _escape_character(character: re.Match) -> str:
    return "\\\\" if character[0] == "\\" else f"\\u{ord(character[0]):04x}"


def unescape(escaped: str) -> str:
    """Reverse the escaping applied to a role or text during rendering."""
    return _ESCAPE.sub(lambda m: chr(int(m[1], 16)) if m[1] else "\\", escaped)
