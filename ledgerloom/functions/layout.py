"""Positional record layouts.

A :class:`Layout` names fields by 1-based character position and width.  It
parses a line column into named columns and renders named columns back into
a line, either at exact positions (values cut or padded to their width) or
end to end at minimum widths (values never cut).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerloom.functions.text import as_col, blank_if_null, dot_as_blank, fit, pad_right, spaces


@dataclass(frozen=True)
class Field:
    name: str
    start: int
    width: int

    @property
    def end(self) -> int:
        return self.start + self.width - 1


@dataclass(frozen=True)
class Layout:
    fields: tuple[Field, ...]
    length: int | None = None

    def __post_init__(self) -> None:
        ordered = sorted(self.fields, key=lambda f: f.start)
        for a, b in zip(ordered, ordered[1:]):
            if b.start <= a.end:
                raise ValueError(f"fields {a.name} and {b.name} overlap")
        if self.length is not None and ordered and ordered[-1].end > self.length:
            raise ValueError("a field ends past the record length")

    @property
    def names(self) -> list[str]:
        return [f.name for f in self.fields]

    def parse(self, line: Column | str, dot_blank: bool = True) -> list[Column]:
        """One column per field: the characters at its positions, surrounding
        spaces removed.  A line that ends early yields shorter or empty fields,
        never NULL."""
        line = F.coalesce(as_col(line), F.lit(""))
        out = []
        for f in self.fields:
            v = F.trim(F.substring(line, f.start, f.width))
            if dot_blank:
                v = dot_as_blank(v)
            out.append(v.alias(f.name))
        return out

    def render(self, values: Mapping[str, Column | str]) -> Column:
        """Place each value at its field's positions, cut or padded to the width;
        NULL prints as spaces and every other position is a space."""
        pieces: list[Column] = []
        pos = 1
        for f in sorted(self.fields, key=lambda f: f.start):
            if f.start > pos:
                pieces.append(spaces(f.start - pos))
            pieces.append(fit(blank_if_null(values[f.name]), f.width))
            pos = f.start + f.width
        line = F.concat(*pieces)
        if self.length is not None:
            line = F.rpad(line, self.length, " ")
        return line


def render_padded(values: Sequence[tuple[Column | str, int]]) -> Column:
    """Write values end to end, each left-aligned in at least its width.  Nothing
    is cut, so a long value pushes later fields right; NULL prints as spaces."""
    return F.concat(*[pad_right(blank_if_null(v), w) for v, w in values])
