"""Content digests in the format used by the index."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, conv, lpad, substring, translate

# The base-32 alphabet used by ``conv``, and the RFC 4648 base32 alphabet.
_CONV_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def content_digest(body: Column) -> Column:
    """Return the SHA-1 digest of ``body`` encoded as uppercase base32.

    Spark has no base32 function, so convert in 40-bit chunks (10 hex digits to 8 base32 digits).
    """
    sha1 = F.sha1(body)
    chunks = [
        lpad(conv(substring(sha1, start, 10), 16, 32), 8, "0")
        for start in range(1, 41, 10)
    ]
    return translate(concat(*chunks), _CONV_DIGITS, _BASE32_DIGITS)
