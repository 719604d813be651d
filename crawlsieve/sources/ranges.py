"""Fetch individual records from archive files using byte-range reads."""

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when
from pyspark.sql.types import StructType

from crawlsieve.functions.sizes import total_bytes
from crawlsieve.scaling import limits
from crawlsieve.scaling.scratch import materialize_with_metrics
from crawlsieve.schemas import BINARY, STRING, struct
from crawlsieve.sources import framing, storage
from crawlsieve.sources.archive_files import ArchiveFolder, map_partitions

LOCATION_COLUMNS = ("filename", "record_offset", "record_length")

_TASK_BYTES = 512 * 1024**2
_MAX_READ_BYTES = 16 * 1024**2


def partition_requests(requests: DataFrame, task_bytes: int = _TASK_BYTES) -> DataFrame:
    """Range-partition and sort requests by filename and offset.

    The partition count is based on the bytes to fetch, which far exceed the size of the request
    rows that Spark sees. A file with a large share of the requests spans many partitions.
    """
    # Cap lengths so that out-of-bounds requests, which are never read, do not inflate the task count.
    length = col("record_length")
    capped_length = when(length > _MAX_READ_BYTES, _MAX_READ_BYTES).otherwise(length)
    requests, metrics = materialize_with_metrics(
        requests, bytes=total_bytes(capped_length)
    )
    num_partitions = limits.tasks_for(
        requests.sparkSession, metrics["bytes"], task_bytes
    )
    sort_columns = [
        *LOCATION_COLUMNS,
        *(name for name in requests.columns if name not in LOCATION_COLUMNS),
    ]
    return requests.repartitionByRange(
        num_partitions, *sort_columns
    ).sortWithinPartitions(*sort_columns)


def read_members(root: str, requests: Iterable[dict]) -> Iterator[dict]:
    """Add the compressed ``member`` and decompressed ``record`` to each request. Runs on executors.

    A non-retryable failure sets ``error`` instead: ``no_location``, ``no_file``, ``bad_range``
    or ``bad_gzip``. Storage errors propagate so that Spark retries the task.
    """
    folder = ArchiveFolder(root)
    for filename, file_requests in groupby(requests, _get_request_filename):
        file = None if filename is None else folder.open(filename)
        if file is None:
            error = "no_location" if filename is None else "no_file"
            yield from (request | {"error": error} for request in file_requests)
            continue
        with file:
            for in_bounds, group in groupby(
                file_requests, partial(_is_in_bounds, file.size())
            ):
                if in_bounds:
                    yield from _read_coalesced_ranges(file, group)
                else:
                    yield from (request | {"error": "bad_range"} for request in group)


def _get_request_filename(request: dict) -> str | None:
    return (
        None
        if any(request[name] is None for name in LOCATION_COLUMNS)
        else request["filename"]
    )


def _end_offset(request: dict) -> int:
    return request["record_offset"] + request["record_length"]


def _is_in_bounds(size: int, request: dict) -> bool:
    return 0 <= request["record_offset"] < _end_offset(request) <= size


def _read_coalesced_ranges(
    file: pa.NativeFile, requests: Iterable[dict]
) -> Iterator[dict]:
    for start, end, group in _coalesce_ranges(requests):
        data = file.read_at(end - start, start)
        for request in group:
            member = data[
                request["record_offset"] - start : _end_offset(request) - start
            ]
            record = framing.inflate_exactly(member)
            if record is None:
                yield request | {"error": "bad_gzip"}
            else:
                yield request | {"member": member, "record": record}


def _coalesce_ranges(requests: Iterable[dict]) -> Iterator[tuple[int, int, list[dict]]]:
    """Group requests with adjacent or overlapping ranges so that each group needs only one read."""
    group, start, end, requested_bytes = [], 0, 0, 0
    for request in requests:
        if group and not (
            start <= request["record_offset"] <= end
            and requested_bytes < _MAX_READ_BYTES
        ):
            yield start, end, group
            group = []
        if not group:
            start = request["record_offset"]
            end = 0
            requested_bytes = 0
        group.append(request)
        end = max(end, _end_offset(request))
        requested_bytes = requested_bytes + request["record_length"]
    if group:
        yield start, end, group


def fetch_records(requests: DataFrame, folder: str) -> DataFrame:
    """Add the decompressed ``record`` at each request's location, or an ``error``."""
    return _fetch(requests, folder, "record", read_members)


def fetch_members(requests: DataFrame, folder: str) -> DataFrame:
    """Add the validated, compressed gzip ``member`` at each request's location, or an ``error``."""
    return _fetch(requests, folder, "member", read_members)


def fetch_bodies(requests: DataFrame, folder: str) -> DataFrame:
    """Add the HTTP ``body`` of the response at each request's location, or an ``error``.

    The error is ``bad_record`` if the data is not exactly one valid gzip member containing a response.
    """
    return _fetch(requests, folder, "body", _read_bodies)


def _fetch(
    requests: DataFrame,
    folder: str,
    output_column: str,
    reader: Callable[[str, Iterable], Iterator[dict]],
) -> DataFrame:
    root = storage.qualify_path(requests.sparkSession, folder)
    schema = StructType(
        [*requests.schema, *struct(**{output_column: BINARY}, error=STRING)]
    )
    return map_partitions(partition_requests(requests), partial(reader, root), schema)


def _read_bodies(root: str, requests: Iterable[dict]) -> Iterator[dict]:
    for result in read_members(root, requests):
        if result.get("error") in (None, "bad_gzip"):
            body = _extract_response_body(result.pop("record", b""))
            result |= {"body": body, "error": "bad_record" if body is None else None}
        yield result


def _extract_response_body(record: bytes) -> bytes | None:
    try:
        fields = framing.http_record(record)
    except framing.DamageError:
        return None
    return fields.get("body") if fields["warc_type"] == "response" else None
