"""Two ``mapInArrow`` stages for reading zipped CSV, which has no built-in Spark data source.

A deflated member is not splittable, so the task that decompresses it only splits the text into
blocks of complete records. Spark shuffles the blocks and other tasks parse them into fields, so
even a single large archive is parsed in parallel across the cluster.
"""

import codecs
import io
import lzma
import re
import struct
import sys
import zipfile
import zlib
from collections.abc import Iterable, Iterator, Sequence
from typing import IO
from urllib.parse import quote

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.csv as arrow_csv
from pyarrow.fs import FileSystem
from pyspark import cloudpickle

# Pickle these functions by value, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

UNREADABLE, NO_CSV = "unreadable", "no_csv"

# A quote opens a quoted field only at the start of a field; elsewhere it is a literal character.
_FIELDS = rb'(?:[^"\r\n]++|(?<![^,\r\n])(?:"[^"]*+")++(?!")|(?<=[^,\r\n])")*+'
# In an incomplete record, this matches up to the unclosed quote, if any.
_CLOSED_FIELDS = re.compile(_FIELDS)
_WHOLE_RECORDS = re.compile(rb"(?:%b[\r\n])*+" % _FIELDS)
# The text after a match is outside any quoted field, regardless of what precedes it.
_NON_OPENING_QUOTE = re.compile(rb'[^,"\r\n]"(?=[^"])')
_TAIL_SCAN_DIVISOR = 32
# Before buffering more than this many blocks of one record, check that its open quote is closed.
_MAX_BUFFERED_BLOCKS = 16

# Errors the standard library raises for truncated, corrupt, encrypted or undecodable archives.
_CORRUPT_ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)

_BLOCK_SCHEMA = pa.schema(
    {
        "error_kind": pa.string(),
        "headers": pa.list_(pa.string()),
        "block": pa.binary(),
        "block_number": pa.int64(),
    }
)
_BLOCKS_PER_BATCH = 16
# Even a tiny block allocates its own buffers, so limit batches by row count as well as by size.
_ROWS_PER_BATCH = 128
_PARSE_CHUNK_BYTES = 1 << 20

Block = tuple[str | None, list[str] | None, bytes | None]


def cut_into_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int, headers_only: bool
) -> Iterator[pa.RecordBatch]:
    """Expand each ``(archive, content)`` row into one or more rows of ``archive`` and a CSV block.

    ``content`` is the ZIP file's bytes or its URI. Corruption may only be detected at the end of a
    member, so an error row can follow blocks from the same archive, and invalidates them.
    """
    for batch in batches:
        archive_indexes, rows, batch_bytes = [], [], 0
        for index, content in enumerate(batch["content"]):
            for block_number, block in enumerate(
                _extract_csv_blocks(content.as_py(), block_bytes, headers_only)
            ):
                archive_indexes.append(index)
                rows.append((*block, block_number))
                batch_bytes += len(block[2] or b"")
                if (
                    batch_bytes >= block_bytes * _BLOCKS_PER_BATCH
                    or len(rows) == _ROWS_PER_BATCH
                ):
                    yield _build_block_batch(
                        batch["archive"].take(archive_indexes), rows
                    )
                    archive_indexes, rows, batch_bytes = [], [], 0
        if rows:
            yield _build_block_batch(batch["archive"].take(archive_indexes), rows)


def split_into_fields(
    batches: Iterable[pa.RecordBatch], names: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Replace ``block``, ``width`` and ``positions`` with ``records_read`` and parsed ``records``.

    ``positions`` gives the index of each of ``names`` among the ``width`` fields. Records with a
    different field count are counted but dropped. Values remain strings.
    """
    input_cols = ["block", "width", "positions"]
    record_type = pa.struct([(name, pa.string()) for name in names])
    for batch in _split_batches(batches):
        counts = []
        offsets = [0]
        chunks = [pa.array([], record_type)]
        for block, width, positions in zip(
            *batch.select(input_cols).to_pydict().values()
        ):
            table, malformed_count = (
                _parse_block(block, width, positions) if block else (pa.table({}), 0)
            )
            counts.append(len(table) + malformed_count)
            offsets.append(offsets[-1] + len(table))
            chunks += [
                pa.StructArray.from_arrays(b.columns, names) for b in table.to_batches()
            ]
        yield (
            batch.drop_columns(input_cols)
            .append_column("records_read", pa.array(counts, pa.int64()))
            .append_column(
                "records", pa.ListArray.from_arrays(offsets, pa.concat_arrays(chunks))
            )
        )


def _split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Slice batches by row count and bytes, as parsing uses many times a block's size in memory."""
    for batch in batches:
        start, slice_bytes = 0, 0
        for end, length in enumerate(
            pc.binary_length(batch["block"]).to_pylist(), start=1
        ):
            slice_bytes += length or 0
            if slice_bytes >= _PARSE_CHUNK_BYTES or end in (
                start + _ROWS_PER_BATCH,
                len(batch),
            ):
                yield batch[start:end]
                start, slice_bytes = end, 0


def _build_block_batch(archives: pa.Array, rows: list[tuple]) -> pa.RecordBatch:
    blocks = pa.record_batch(
        [list(column) for column in zip(*rows)], schema=_BLOCK_SCHEMA
    )
    return blocks.add_column(0, "archive", archives)


def _extract_csv_blocks(
    content: bytes | str | None, block_bytes: int, headers_only: bool
) -> Iterator[Block]:
    """Yield the blocks of the archive's first CSV member.

    Reads one block ahead, so a short, corrupt member yields only an error.
    """
    with _open_archive(content) as source:
        try:
            archive = zipfile.ZipFile(source)
            members = [
                info
                for info in archive.infolist()
                if info.filename.lower().endswith(".csv")
            ]
            if not members:
                yield NO_CSV, None, None
                return
            blocks = _iter_record_blocks(archive.open(members[0]), block_bytes)
            headers, pending_block = _split_headers(blocks)
            for block in blocks:
                if not headers_only:
                    yield None, headers, pending_block
                pending_block = block
            yield None, headers, None if headers_only else pending_block
        except _CORRUPT_ARCHIVE_ERRORS:
            yield UNREADABLE, None, None


def _open_archive(content: bytes | str | None) -> IO[bytes]:
    if not isinstance(content, str):
        return io.BytesIO(content or b"")
    # Hadoop URIs leave non-ASCII characters unescaped and use the s3a scheme for S3.
    file_system, path = FileSystem.from_uri(
        quote(re.sub("^s3a:", "s3:", content), safe="%/:@")
    )
    return file_system.open_input_file(path)


def _iter_record_blocks(member: IO[bytes], block_bytes: int) -> Iterator[bytes]:
    """Yield blocks of valid UTF-8 that end on record boundaries.

    An unclosed quote makes the rest of the member a single field. That field is read as empty
    regardless of its length, so it never has to be fully buffered.
    """
    remainder = member.read(len(codecs.BOM_UTF8)).removeprefix(codecs.BOM_UTF8)
    while data := member.read(max(block_bytes, len(remainder))):
        text = remainder + data
        if end := _find_last_record_end(text):
            text[:end].decode()
            yield text[:end]
        remainder = text[end:]
        is_oversized = len(remainder) > _MAX_BUFFERED_BLOCKS * block_bytes and not end
        if (
            is_oversized
            and _find_unclosed_quote(remainder) is not None
            and _reaches_eof_in_quote(member, remainder)
        ):
            yield remainder[: _find_unclosed_quote(remainder)] + b'""'
            return
    if remainder.decode():
        quote_offset = _find_unclosed_quote(remainder)
        yield remainder if quote_offset is None else remainder[:quote_offset] + b'""'


def _find_unclosed_quote(text: bytes) -> int | None:
    """Return the offset of the quote that is still open at the end of the text, or None."""
    quote_offset = _CLOSED_FIELDS.match(text, _WHOLE_RECORDS.match(text).end()).end()
    return quote_offset if quote_offset < len(text) else None


def _reaches_eof_in_quote(member: IO[bytes], buffered: bytes) -> bool:
    """Check whether the open quoted field runs to EOF without buffering it. Rewind if it closes."""
    position, lookahead = member.tell(), b""
    validate_utf8 = codecs.getincrementaldecoder("utf-8")().decode
    validate_utf8(buffered)
    while b'"' not in lookahead[:-1] and (data := member.read(len(buffered))):
        validate_utf8(data)
        lookahead = (lookahead[-1:] + data).replace(b'""', b"")
    if b'"' in lookahead:
        member.seek(position)
        return False
    validate_utf8(b"", final=True)
    return True


def _find_last_record_end(text: bytes) -> int:
    """Return the last record boundary found, or 0. Scans quotes from near the end when safe."""
    if b'"' not in text:
        return max(text.rfind(b"\n"), text.rfind(b"\r")) + 1
    sync_point = _NON_OPENING_QUOTE.search(
        text, len(text) - len(text) // _TAIL_SCAN_DIVISOR
    )
    start = sync_point.end() if sync_point else 0
    end = _WHOLE_RECORDS.match(text, start).end()
    return end if end > start else 0


def _split_headers(blocks: Iterator[bytes]) -> tuple[list[str], bytes]:
    for block in blocks:
        if text := block.lstrip(b"\r\n"):
            end = _CLOSED_FIELDS.match(text).end()
            return _parse_field_names(text[:end]), text[end:]
    return [], b""


def _parse_field_names(record: bytes) -> list[str]:
    line = b"\n%b\n" % record
    return arrow_csv.read_csv(
        pa.BufferReader(line),
        arrow_csv.ReadOptions(block_size=len(line) + 1, use_threads=False),
        arrow_csv.ParseOptions(newlines_in_values=True),
    ).column_names


def _parse_block(
    block: bytes, width: int, positions: list[int | None]
) -> tuple[pa.Table, int]:
    """Return the selected columns of a block's well-formed records and the malformed row count."""
    malformed_count = 0

    def skip_malformed_row(_: arrow_csv.InvalidRow) -> str:
        nonlocal malformed_count
        malformed_count += 1
        return "skip"

    # Request missing columns under placeholder names, which Arrow fills with nulls.
    selected_cols = [
        f"absent{i}" if position is None else str(position)
        for i, position in enumerate(positions)
    ]
    # Prepend a newline so that Arrow does not treat a leading U+FEFF as a byte-order mark.
    block = b"\n" + block
    table = arrow_csv.read_csv(
        pa.BufferReader(block),
        arrow_csv.ReadOptions(
            column_names=[str(position) for position in range(width)],
            block_size=len(block) + 1,
            use_threads=False,
        ),
        arrow_csv.ParseOptions(
            newlines_in_values=True, invalid_row_handler=skip_malformed_row
        ),
        arrow_csv.ConvertOptions(
            include_columns=selected_cols,
            include_missing_columns=True,
            column_types=dict.fromkeys(selected_cols, pa.string()),
            null_values=[""],
            strings_can_be_null=True,
        ),
    )
    return table, malformed_count
