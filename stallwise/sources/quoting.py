"""Profile the quoting and line endings of a delimited text chunk from anywhere in a file.

Whether a chunk starts inside a quoted cell depends on the preceding chunks, so both cases are
profiled. This module is pickled by value, so executors do not need the package installed.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Rows with more cells are not passed to the CSV reader, which would fail the whole scan.
MAX_CELLS = 16_384

# Bit flags for a chunk: the line endings it uses, a multiline or whitespace-only row, a row with
# too many cells, and a quote that is still open at the end of the chunk.
LF, CRLF, CR, NOT_LINES, TOO_WIDE, OPEN = (1 << bit for bit in range(6))

_QUOTE_STATES = ("from_outside", "from_inside", "unquoted")
_FEED, _RETURN, _SPACE, _QUOTE = b'\n\r "'


def profile_chunk(text: Column, separator: Column) -> Column:
    """Return a struct of bit flags per quote state: ``from_outside``, ``from_inside``, ``unquoted``.

    Each of the first two is null if the quoting is malformed for that initial state.
    """

    def profile_batch(texts: pa.Array, separators: pa.Array) -> pa.Array:
        chunks = zip(texts.cast(pa.large_binary()), separators.to_pylist(), strict=True)
        profiles = [
            _profile_quote_states(chunk.as_py(), ord(sep)) if chunk.is_valid else None
            for chunk, sep in chunks
        ]
        return pa.array(profiles, pa.struct(dict.fromkeys(_QUOTE_STATES, pa.int32())))

    return F.arrow_udf(
        profile_batch, ", ".join(f"{state} int" for state in _QUOTE_STATES)
    )(text, separator)


def _profile_quote_states(text: bytes, separator: int) -> dict[str, int | None]:
    data = np.frombuffer(b"\n" + text + b"\n", np.uint8)
    line_breaks = np.flatnonzero((data == _FEED) | (data == _RETURN))[1:-1]
    quotes = np.flatnonzero(data == _QUOTE)
    run_starts = quotes[data[quotes - 1] != _QUOTE]
    run_ends = quotes[data[quotes + 1] != _QUOTE]
    starts_cell = np.isin(data[run_starts - 1], [separator, _FEED, _RETURN])
    ends_cell = np.isin(data[run_ends + 1], [separator, _FEED, _RETURN])

    # An even-length run of quotes preserves the state. An odd one toggles it where a cell may
    # start; elsewhere it closes a cell or is literal text, so the state resets to outside quotes.
    is_odd = (run_ends - run_starts) % 2 == 0
    profile = {
        "unquoted": _compute_traits(
            data, line_breaks, separator, run_starts[:0], np.array([False])
        )
    }
    for state, starts_in_quotes in (("from_outside", False), ("from_inside", True)):
        toggles = np.cumsum(is_odd & starts_cell) + starts_in_quotes
        toggles_at_reset = np.maximum.accumulate(
            np.where(is_odd & ~starts_cell, toggles, 0)
        )
        in_quotes = np.append(starts_in_quotes, (toggles - toggles_at_reset) % 2 == 1)
        closes_quote = (in_quotes[:-1] | starts_cell) & ~in_quotes[1:]
        is_valid = ends_cell[closes_quote].all()
        profile[state] = (
            _compute_traits(data, line_breaks, separator, run_starts, in_quotes)
            if is_valid
            else None
        )
    return profile


def _compute_traits(
    data: np.ndarray,
    line_breaks: np.ndarray,
    separator: int,
    run_starts: np.ndarray,
    in_quotes: np.ndarray,
) -> int:
    """Compute the bit flags. ``in_quotes`` is the state before each quote run and at the end."""

    def filter_unquoted(positions: np.ndarray) -> np.ndarray:
        return positions[~in_quotes[np.searchsorted(run_starts, positions)]]

    row_ends = filter_unquoted(line_breaks)
    lf_positions = row_ends[data[row_ends] == _FEED]
    cr_positions = row_ends[data[row_ends] == _RETURN]
    crlf_count = np.count_nonzero(data[lf_positions - 1] == _RETURN)
    row_bounds = np.column_stack(
        [np.append(0, row_ends) + 1, np.append(row_ends, len(data) - 1)]
    )
    lengths = row_bounds[:, 1] - row_bounds[:, 0]
    # A line-by-line read would treat a whitespace-only row as blank.
    whitespace_rows = row_bounds[
        (lengths > 0) & (np.maximum.reduceat(data, row_bounds[:, 0]) <= _SPACE)
    ]
    flags = {
        LF: len(lf_positions) > crlf_count,
        CRLF: crlf_count > 0,
        CR: len(cr_positions) > crlf_count,
        NOT_LINES: len(row_ends) < len(line_breaks)
        or any((data[start:end] != separator).any() for start, end in whitespace_rows),
        TOO_WIDE: any(
            len(filter_unquoted(start + np.flatnonzero(data[start:end] == separator)))
            >= MAX_CELLS
            for start, end in row_bounds[lengths >= MAX_CELLS]
        ),
        OPEN: in_quotes[-1],
    }
    return sum(flag for flag, is_set in flags.items() if is_set)
