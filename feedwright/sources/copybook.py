"""Parse COBOL copybooks into record layouts, which define the schema of a binary file.

Supports groups, ``PIC`` with ``X``, ``A``, ``9``, ``S`` and ``V``, display, packed and binary usage, ``FILLER``,
fixed ``OCCURS`` and ``REDEFINES``. Any other clause that would affect the layout raises ``CopybookError``.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

from feedwright.functions.ebcdic import Encoding, Picture

_USAGES = {
    "DISPLAY": Encoding.ZONED,
    "COMP-3": Encoding.PACKED,
    "PACKED-DECIMAL": Encoding.PACKED,
    "COMP": Encoding.BINARY,
    "COMP-4": Encoding.BINARY,
    "COMP-5": Encoding.BINARY,
    "BINARY": Encoding.BINARY,
}
_CLAUSES = {"PIC", "PICTURE", "OCCURS", "REDEFINES", "VALUE", "INDEXED", *_USAGES}
_OPTIONAL_WORDS = {"IS", "USAGE", "TIMES", "BY", "ALL"}
_CONDITION_LEVEL = "88"
_TOKEN_PATTERN = re.compile(r"""X?'[^']*'|X?"[^"]*"|\S+?(?=\.?(?:\s|$))""")


class CopybookError(ValueError):
    """Raised when a copybook is invalid or uses an unsupported clause."""


@dataclass(frozen=True)
class LeafField:
    """An elementary item with its column name, zero-based byte offset in the record and storage format."""

    name: str
    offset: int
    picture: Picture
    redefines: bool = False

    def bytes_sql(self, record: str) -> str:
        return f"substr({record}, {self.offset + 1}, {self.picture.size})"


@dataclass(frozen=True)
class Layout:
    """The leaf fields of a fixed-length record, in copybook order."""

    leaves: tuple[LeafField, ...]

    @classmethod
    def from_copybook(cls, text: str) -> Layout:
        """Parse a copybook into a flat layout.

        Names are converted to snake_case. Duplicates get a numeric suffix (``x``, ``x1``, ``x2``), and fillers
        are suffixed with their zero-based line number in the copybook.
        """
        leaf_fields: list[LeafField] = []
        _assign_offsets(_parse_item_tree(text), 0, None, False, leaf_fields)
        if not leaf_fields:
            raise CopybookError("The copybook has no item with a picture.")
        duplicate_counts: Counter[str] = Counter()
        fields_by_name: dict[str, LeafField] = {}
        for leaf in leaf_fields:
            name = leaf.name
            while name in fields_by_name:
                duplicate_counts[leaf.name] += 1
                name = f"{leaf.name}{duplicate_counts[leaf.name]}"
            fields_by_name[name] = LeafField(
                name, leaf.offset, leaf.picture, leaf.redefines
            )
        return cls(tuple(fields_by_name.values()))

    @property
    def record_length(self) -> int:
        return max(leaf.offset + leaf.picture.size for leaf in self.leaves)


@dataclass
class _Item:
    level: int
    name: str
    picture: str | None = None
    usage: Encoding | None = None
    occurs: int = 1
    redefines: str | None = None
    children: list[_Item] = field(default_factory=list)


def _tokenize_entries(text: str) -> Iterator[tuple[int, list[str]]]:
    """Yield the starting line number and tokens of each period-terminated entry."""
    tokens: list[str] = []
    start_line = 0
    for line_number, line in enumerate(text.upper().splitlines()):
        if line[:6].isdigit():
            line = line[6:72]
        if line.lstrip().startswith(("*", "/")):
            continue
        for token in _TOKEN_PATTERN.findall(line):
            if not tokens:
                start_line = line_number
            if token == "." and tokens:
                yield start_line, tokens
                tokens = []
            elif token != "." and token not in _OPTIONAL_WORDS:
                tokens.append(
                    token.replace("COMPUTATIONAL", "COMP")
                    if token.startswith("COMPUTATIONAL")
                    else token
                )
    if tokens:
        yield start_line, tokens


def _parse_item(line_number: int, tokens: list[str]) -> _Item:
    level, *remaining = tokens
    name = remaining.pop(0) if remaining and remaining[0] not in _CLAUSES else "FILLER"
    try:
        item = _Item(int(level), f"FILLER{line_number}" if name == "FILLER" else name)
        while remaining:
            clause = remaining.pop(0)
            if clause in _USAGES:
                item.usage = _USAGES[clause]
            elif clause in ("PIC", "PICTURE"):
                item.picture = remaining.pop(0)
            elif clause == "OCCURS":
                item.occurs = int(remaining.pop(0))
            elif clause == "REDEFINES":
                item.redefines = remaining.pop(0)
            elif clause in ("VALUE", "INDEXED"):
                remaining.pop(0)
            else:
                raise ValueError(f"{clause} is not supported")
    except (ValueError, IndexError) as error:
        raise CopybookError(
            f"Line {line_number + 1}: cannot read '{' '.join(tokens)}': {error}"
        ) from error
    return item


def _parse_item_tree(text: str) -> _Item:
    group_stack = [_Item(0, "RECORD")]
    for line_number, tokens in _tokenize_entries(text):
        if tokens[0] == _CONDITION_LEVEL:
            continue
        item = _parse_item(line_number, tokens)
        while len(group_stack) > 1 and group_stack[-1].level >= item.level:
            group_stack.pop()
        if group_stack[-1].picture:
            raise CopybookError(
                f"Line {line_number + 1}: {group_stack[-1].name} has both a picture and sub-items."
            )
        group_stack[-1].children.append(item)
        group_stack.append(item)
    return group_stack[0]


def _assign_offsets(
    item: _Item,
    offset: int,
    usage: Encoding | None,
    redefines: bool,
    fields: list[LeafField],
) -> int:
    """Append the item's leaf fields to ``fields``, starting at ``offset``, and return the item's end offset."""
    usage = item.usage or usage
    for _ in range(item.occurs):
        if item.picture:
            picture = _parse_picture(item.picture, usage or Encoding.ZONED)
            fields.append(
                LeafField(
                    item.name.lower().replace("-", "_"), offset, picture, redefines
                )
            )
            offset += picture.size
        child_offsets: dict[str, int] = {}
        for child in item.children:
            if child.redefines and child.redefines not in child_offsets:
                raise CopybookError(
                    f"{child.name} redefines {child.redefines}, which does not precede it."
                )
            child_offsets[child.name] = (
                child_offsets[child.redefines] if child.redefines else offset
            )
            end = _assign_offsets(
                child,
                child_offsets[child.name],
                usage,
                redefines or bool(child.redefines),
                fields,
            )
            offset = max(offset, end)
    return offset


def _parse_picture(text: str, usage: Encoding) -> Picture:
    symbols = re.sub(r"(.)\(([0-9]+)\)", lambda match: match[1] * int(match[2]), text)
    if numeric_match := re.fullmatch(r"(S?)(9*)(?:V(9*))?", symbols):
        picture = Picture(
            usage,
            symbols.count("9"),
            len(numeric_match[3] or ""),
            bool(numeric_match[1]),
        )
        if 1 <= picture.digits <= (18 if usage is Encoding.BINARY else 37):
            return picture
    elif re.fullmatch("[XA9]+", symbols):
        return Picture(Encoding.TEXT, len(symbols))
    raise CopybookError(f"The picture {text} is not supported.")
