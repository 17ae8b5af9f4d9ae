"""Detect CSV record boundaries across file splits that are read by separate tasks.

The parsing rules do not depend on where a file is split:

- A quote opens a quoted field only at the start of the field. Inside one, a doubled quote is an
  escaped quote, and commas and line breaks are literal. Elsewhere a quote is an ordinary character.
- A field may span lines only if its closing quote is followed by a comma or the end of a line.
  Otherwise its opening quote is treated as stray: that line is malformed, and each line up to the
  next unescaped quote is parsed separately, so that no valid record is lost.
- Lines end in LF or CRLF. Blank lines between records are skipped.

A task cannot know whether its split begins inside a quoted field. Each split is therefore first
summarized for both cases, and chaining these small summaries gives each task its starting state.
"""

import math
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

_QUOTED_TEXT_PATTERN = r'(?:[^"]++|"")*+'
_FIELD_PATTERN = re.compile(rf'(?:"({_QUOTED_TEXT_PATTERN})")?([^,]*+),')
_UNCLOSED_QUOTE_PATTERN = re.compile(
    rf'(?:(?:"{_QUOTED_TEXT_PATTERN}"|(?!"))[^,]*+,)*+"{_QUOTED_TEXT_PATTERN}'
)
_CONTINUATION_PATTERN = re.compile(rf'{_QUOTED_TEXT_PATTERN}(?:\Z|",|"\r?\Z)')
_BLANK_LINES = ("", "\r")


def _has_unclosed_quote(text: str) -> bool:
    return '"' in text and _UNCLOSED_QUOTE_PATTERN.fullmatch(text) is not None


def split_fields(record: str) -> list[str]:
    """Split a record into unquoted fields, or return an empty list if a quote is unclosed."""
    record = record.removesuffix("\r")
    if '"' not in record:
        return record.split(",")
    if _has_unclosed_quote(record):
        return []
    return [
        quoted.replace('""', '"') + unquoted
        for quoted, unquoted in _FIELD_PATTERN.findall(record + ",")
    ]


@dataclass
class SplitParseState:
    """Parser state for a split, given one starting state. Non-blank lines are numbered from 1.

    ``opened`` is the line where the pending record began, or 0 if it carries over from an earlier
    split. ``closes_at`` is the line that validly ends the carried-over record, and ``absorbed`` is
    the number of continuation lines in records that both begin and end in this split.
    """

    opened: int | None
    closes_at: int = 0
    absorbed: int = 0

    def follow(self, line_no: int, line: str) -> None:
        """Update the state for a line that contains a quote."""
        if self.opened is None or not _CONTINUATION_PATTERN.match(line):
            self.opened = line_no if _has_unclosed_quote(line) else None
        elif not _has_unclosed_quote('"' + line):
            if self.opened:
                self.absorbed += line_no - self.opened
            else:
                self.closes_at = line_no
            self.opened = None


@dataclass
class Outline:
    """A split summary: non-blank line count, first non-blank line and both possible end states."""

    lines: int
    first_line: str
    from_outside: SplitParseState
    from_inside: SplitParseState

    @classmethod
    def of(cls, lines: Iterable[str]) -> "Outline":
        """Summarize a split without holding its lines in memory."""
        line_no = 0
        first_line = ""
        states = (SplitParseState(None), SplitParseState(0))
        for line in lines:
            if line not in _BLANK_LINES:
                line_no = line_no + 1
                first_line = first_line or line
                if '"' in line:
                    for state in states:
                        state.follow(line_no, line)
        return cls(line_no, first_line, *states)


@dataclass
class SplitPlan:
    """The read plan for a split with ``count`` records, numbered from ``before + 1``.

    Lines up to ``head`` belong to a record that began in an earlier split, and lines from ``tail``
    onward begin a record that ends in a later split.
    """

    starts_inside: bool
    has_header: bool
    count: int
    before: int = 0
    head: float = 0
    tail: float = math.inf

    @property
    def has_fragments(self) -> bool:
        return self.head > 0 or self.tail < math.inf

    def sorted_out(self, lines: Iterable[str]) -> Iterator[tuple[int | None, str]]:
        """Tag each line with its record number if the record spans splits, otherwise with None."""
        line_no = 0
        for line in lines:
            in_head = line_no < self.head
            line_no += line not in _BLANK_LINES
            if in_head:
                yield self.before, line
            else:
                yield (self.before + self.count if line_no >= self.tail else None), line

    def whole_records(self, lines: Iterable[str]) -> Iterator[str]:
        """Yield the records fully contained in the split, including the header."""
        pending_lines = [] if self.starts_inside and not self.head else None
        for cross_split_record_no, line in self.sorted_out(lines):
            if cross_split_record_no is not None:
                continue
            if pending_lines is not None and not _CONTINUATION_PATTERN.match(line):
                yield from (
                    pending for pending in pending_lines if pending not in _BLANK_LINES
                )
                pending_lines = None
            if pending_lines is not None:
                pending_lines.append(line)
                if not _has_unclosed_quote('"' + line):
                    yield "\n".join(pending_lines)
                    pending_lines = None
            elif _has_unclosed_quote(line):
                pending_lines = [line]
            elif line not in _BLANK_LINES:
                yield line
        yield from (
            pending for pending in pending_lines or () if pending not in _BLANK_LINES
        )


def plan_splits(summaries: Iterable[Outline], record_offset: int) -> list[SplitPlan]:
    """Plan one file's splits in order, given ``record_offset`` records in earlier files."""
    plans, pending_splits, total_lines = [], [], 0
    for summary in summaries:
        state = summary.from_inside if pending_splits else summary.from_outside
        has_header = total_lines == 0 < summary.lines
        record_count = summary.lines - state.absorbed - state.closes_at - has_header
        plans.append(
            SplitPlan(
                bool(pending_splits), has_header, record_count, head=state.closes_at
            )
        )
        total_lines += summary.lines
        for plan, opened_at, line_count in pending_splits if state.closes_at else ():
            plan.count -= line_count - opened_at
            if opened_at:
                plan.tail = opened_at
            else:
                plan.head = math.inf
        if state.opened != 0:
            pending_splits = []
        if state.opened is not None:
            pending_splits.append((plans[-1], state.opened, summary.lines))
    for plan in plans:
        plan.before, record_offset = record_offset, record_offset + plan.count
    return plans
