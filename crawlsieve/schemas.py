"""Explicit schemas for the input tables. Readers never use schema inference."""

from pyspark.sql.types import (
    BinaryType,
    DataType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
INT = IntegerType()
LONG = LongType()
TIMESTAMP = TimestampType()
BINARY = BinaryType()


def struct(**fields: DataType) -> StructType:
    """Build a struct of nullable fields in the given order."""
    return StructType([StructField(name, dtype) for name, dtype in fields.items()])


CAPTURES = struct(
    url_surtkey=STRING,
    url=STRING,
    url_host_name=STRING,
    url_host_registered_domain=STRING,
    url_protocol=STRING,
    url_port=INT,
    url_path=STRING,
    url_query=STRING,
    fetch_time=TIMESTAMP,
    fetch_status=ShortType(),
    content_digest=STRING,
    content_mime_type=STRING,
    content_mime_detected=STRING,
    content_charset=STRING,
    content_languages=STRING,
    warc_filename=STRING,
    warc_record_offset=INT,
    warc_record_length=INT,
    warc_segment=STRING,
    crawl=STRING,
    subset=STRING,
)
CRAWLS = struct(
    crawl=STRING, started_at=TIMESTAMP, ended_at=TIMESTAMP, published_at=TIMESTAMP
)
DOMAIN_LIST = struct(domain=STRING)
DOMAIN_FILES = struct(file_name=STRING, content=STRING)
WARC_FILES = struct(warc_filename=STRING, content=BINARY)
WET_FILES = struct(wet_filename=STRING, content=BINARY)
WAT_RECORDS = struct(wat_filename=STRING, record_json=STRING)
EXPORT_RUNS = struct(
    execution_id=STRING,
    crawl_id=STRING,
    output_location=STRING,
    export_type=STRING,
    finished_at=TIMESTAMP,
)
STORE_OBJECTS = struct(object_key=STRING, size=LONG, modified=TIMESTAMP)
EXPORT_LINES = struct(object_key=STRING, line_no=LONG, line=STRING)
CLASSIC_LINES = struct(cdx_filename=STRING, line_no=LONG, line=STRING)
URL_LOOKUPS = struct(
    lookup_id=LONG, urlkey=STRING, match_type=STRING, wanted_at=TIMESTAMP
)
