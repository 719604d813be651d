"""A persistent Bloom filter of previously seen digests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import approx_count_distinct

from crawlsieve.errors import MissingInputError
from crawlsieve.scaling import bloom
from crawlsieve.sources import storage


class DigestBloomFilter:
    """A Bloom filter stored in a folder, using about two bytes per 32-byte digest."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._table = storage.join(folder, "blocks")
        self._note = storage.join(folder, "filter.json")

    def build(
        self, records: DataFrame, bits_per_digest: int = bloom.BITS_PER_KEY
    ) -> None:
        """Build a filter from the records' digests and write it to the folder."""
        digests = records.select("digest").dropna()
        distinct_count = digests.agg(approx_count_distinct("digest")).first()[0]
        num_blocks = bloom.compute_num_blocks(distinct_count, bits_per_digest)
        bloom.BloomFilter.of(digests, num_blocks).table.write.parquet(self._table)
        storage.write_note(self._spark, self._note, {"blocks": num_blocks})

    def probe(self, records: DataFrame) -> DataFrame:
        """Return each distinct digest with a ``maybe_seen`` flag. There are no false negatives."""
        metadata = storage.read_metadata(self._spark, self._note)
        if metadata is None:
            raise MissingInputError(
                f"no finished digest filter: {self._note} is missing"
            )
        table = self._spark.read.schema(bloom.SCHEMA).parquet(self._table)
        digests = records.select("digest").dropna().distinct()
        return bloom.BloomFilter(table, metadata["blocks"]).probe(digests, ["digest"])
