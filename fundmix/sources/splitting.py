"""Parse delimited text into fields, a few megabytes at a time.

Separators and line breaks are located with vectorized operations, and only the requested fields are copied.
This requires well-formed quoting: any field containing a quote must itself be quoted. From the first chunk
with malformed quoting onward, parsing falls back to Python's lenient CSV reader.
"""

import csv
import io
import sys
from collections.abc import Iterator, Sequence
from itertools import chain, islice
from typing import BinaryIO, NamedTuple, TextIO

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

CHUNK_CHARACTERS = 2**20

_LENIENT_RECORDS = 4096
_QUOTE = ord('"')

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class _Lines(NamedTuple):
    """Parsed lines. The fields of line ``i`` are at indices ``places[bounds[i]:bounds[i + 1]]`` of ``texts``."""

    texts: pa.Array
    places: np.ndarray
    bounds: np.ndarray
    has_doubled_quotes: bool = False

    def fields(
        self, indices: np.ndarray, null_mask: np.ndarray | None = None
    ) -> pa.Array:
        values = self.texts.take(
            pa.array(self.places.take(indices, mode="clip"), mask=null_mask)
        )
        return (
            pc.replace_substring(values, '""', '"')
            if self.has_doubled_quotes
            else values
        )


def split_csv(
    stream: BinaryIO,
    charset: str,
    separator: str,
    columns: Sequence[str] | None = None,
    headers_only: bool = False,
    lenient: bool = True,
    piece_characters: int = CHUNK_CHARACTERS,
) -> Iterator[dict]:
    """Parse a CSV file into chunks, yielding at least one so that a file without records still reports its header.

    A chunk's ``fields`` is a flat array, with ``widths`` giving the length of each record. Records hold ``columns``
    in the given order, or all their fields by default. Malformed quoting raises an error unless ``lenient`` is set.
    """
    header, record_no = None, 1
    with io.TextIOWrapper(stream, charset, newline="") as text_stream:
        for lines in _pieces(text_stream, separator, lenient, piece_characters):
            bounds = lines.bounds
            if header is None and len(bounds) > 1:
                header, bounds = (
                    lines.fields(np.arange(bounds[1])).to_pylist(),
                    bounds[1:],
                )
                if headers_only:
                    break
            if len(bounds) > 1:
                yield {
                    "header": header,
                    "first_record_no": record_no,
                    **_build_records(lines, bounds, header, columns),
                }
                record_no += len(bounds) - 1
    if record_no == 1:
        yield {"header": header or [], "first_record_no": 1}


def _build_records(
    lines: _Lines, bounds: np.ndarray, header: list[str], columns: Sequence[str] | None
) -> dict:
    field_counts = bounds[1:] - bounds[:-1]
    if columns is None:
        columns, fields, widths = (
            header,
            lines.fields(np.arange(bounds[0], bounds[-1])),
            field_counts,
        )
    else:
        col_indices = np.array(
            [
                header.index(name) if name in header else sys.maxsize // 2
                for name in columns
            ],
            np.int64,
        )
        fields = lines.fields(
            (bounds[:-1, None] + col_indices).ravel(),
            (col_indices >= field_counts[:, None]).ravel(),
        )
        widths = np.full(len(field_counts), len(columns))
    return {
        "columns": columns,
        "field_counts": field_counts,
        "fields": fields,
        "widths": widths,
    }


def _pieces(
    text_stream: TextIO, separator: str, lenient: bool, piece_characters: int
) -> Iterator[_Lines]:
    remainder = b""
    while (
        text := text_stream.read(read_size := max(piece_characters, len(remainder)))
    ) or remainder:
        content = remainder + text.encode()
        is_last = len(text) < read_size
        lines, bytes_consumed = (
            _parse_lines_strict(content + b"\n" * is_last, separator)
            if separator.isascii()
            else (None, 0)
        )
        if lines is None or is_last and bytes_consumed <= len(content):
            if not lenient:
                raise csv.Error(
                    "a quote stands inside an unquoted field, or is never closed"
                )
            remaining_lines = chain(
                io.StringIO(content.decode() + text_stream.readline(), newline=""),
                text_stream,
            )
            yield from _parse_lines_lenient(remaining_lines, separator)
            return
        yield lines
        remainder = content[bytes_consumed:]


def _parse_lines_strict(content: bytes, separator: str) -> tuple[_Lines | None, int]:
    """Return the complete, non-empty UTF-8 lines and the bytes consumed, or ``(None, 0)`` if quoting is malformed."""
    special_lookup = bytearray(256)
    for byte in f'"\r\n{separator}'.encode():
        special_lookup[byte] = 1
    is_special = np.frombuffer(content.translate(special_lookup) + b"\1", bool)
    special_offsets = is_special[:-1].nonzero()[0]
    special_bytes = np.frombuffer(content, np.uint8)[special_offsets]
    is_quote = special_bytes == _QUOTE
    quote_offsets = special_offsets[is_quote]
    # An opening quote must follow a special byte, and a closing quote must precede one.
    # The trailing sentinel also covers the start of the content, via index -1.
    if not (
        is_special[quote_offsets[::2] - 1].all()
        and is_special[quote_offsets[1::2] + 1].all()
    ):
        return None, 0
    is_field_end = ~(is_quote | np.logical_xor.accumulate(is_quote))
    field_ends = special_offsets[is_field_end]
    is_line_end = special_bytes[is_field_end] != ord(separator)
    if not is_line_end.any():
        return (
            _Lines(pa.array([], pa.string()), field_ends[:0], np.zeros(1, np.int64)),
            0,
        )
    num_fields = is_line_end.nonzero()[0][-1] + 1
    field_ends = field_ends[:num_fields]
    is_line_end = is_line_end[:num_fields]

    # Build one zero-copy array in which fields (without their outer quotes) alternate with the gaps between them.
    field_spans = np.zeros((num_fields, 2), np.int32)
    field_spans[1:, 0], field_spans[:, 1] = field_ends[:-1] + 1, field_ends
    is_blank = (
        is_line_end
        & np.concatenate([[True], is_line_end[:-1]])
        & (field_spans[:, 0] == field_ends)
    )
    field_spans[np.frombuffer(content, np.uint8)[field_spans[:, 0]] == _QUOTE] += (
        1,
        -1,
    )
    texts = pa.StringArray.from_buffers(
        2 * num_fields - 1, pa.py_buffer(field_spans), pa.py_buffer(content)
    )
    field_indices = (~is_blank).nonzero()[0]
    bounds = np.concatenate([[0], is_line_end[field_indices].nonzero()[0] + 1])
    return (
        _Lines(
            texts,
            2 * field_indices,
            bounds,
            bool((quote_offsets[2::2] - quote_offsets[1:-1:2] == 1).any()),
        ),
        int(field_ends[-1]) + 1,
    )


def _parse_lines_lenient(text_lines: Iterator[str], separator: str) -> Iterator[_Lines]:
    csv.field_size_limit(2**31 - 1)
    reader = filter(None, csv.reader(text_lines, delimiter=separator))
    while len(
        lines := pa.array(islice(reader, _LENIENT_RECORDS), pa.list_(pa.string()))
    ):
        yield _Lines(
            lines.values, np.arange(len(lines.values)), lines.offsets.to_numpy()
        )
