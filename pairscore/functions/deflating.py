"""Compress short texts to reduce the cost of shuffling them repeatedly."""

import zlib
from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# DEFLATE sliding window size. Negative window bits omit the header and checksum.
_WINDOW_BYTES, _WINDOW_BITS = 1 << 15, -15
_DICTIONARY_SAMPLE_ROWS = 256


@dataclass(frozen=True)
class Deflater:
    """Losslessly compresses the text ``columns`` of each row, independently of other rows.

    Short texts have little internal redundancy, so compression uses a preset dictionary (``primer``) of typical text.
    """

    columns: Sequence[str]
    primer: bytes

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> "Deflater":
        """Build the preset dictionary from a few rows. The choice of rows affects only the compression ratio."""
        sample = (
            df.select(F.substring(_concat_as_binary(columns), 1, _WINDOW_BYTES // 16))
            .limit(_DICTIONARY_SAMPLE_ROWS)
            .collect()
        )
        return cls(
            columns, b"".join(text for (text,) in sample)[:_WINDOW_BYTES] or b" "
        )

    def deflate(self, df: DataFrame) -> DataFrame:
        """Compress the text columns into ``_deflated`` and replace each with its length in bytes."""
        zdict = self.primer

        @F.arrow_udf("binary")
        def compress_batch(texts: pa.Array) -> pa.Array:
            base_compressor = zlib.compressobj(wbits=_WINDOW_BITS, zdict=zdict)
            compressed = []
            for text in texts.to_pylist():
                compressor = base_compressor.copy()
                compressed.append(compressor.compress(text) + compressor.flush())
            return pa.array(compressed, texts.type)

        lengths = {name: F.octet_length(name) for name in self.columns}
        return df.withColumn(
            "_deflated", compress_batch(_concat_as_binary(self.columns))
        ).withColumns(lengths)

    def inflate(self, df: DataFrame, suffix: str = "") -> DataFrame:
        """Restore the columns compressed by ``deflate``, given any ``suffix`` since appended to their names."""
        zdict = self.primer
        compressed_col = f"_deflated{suffix}"

        @F.arrow_udf("binary")
        def decompress_batch(compressed: pa.Array) -> pa.Array:
            encoded = compressed.dictionary_encode()
            texts = [
                zlib.decompressobj(_WINDOW_BITS, zdict).decompress(blob)
                for blob in encoded.dictionary.to_pylist()
            ]
            return pa.array(texts, compressed.type).take(encoded.indices)

        start, texts = F.lit(1), {}
        for name in (column + suffix for column in self.columns):
            texts[name] = F.substring(compressed_col, start, F.col(name)).cast("string")
            start += F.coalesce(name, F.lit(0))
        return (
            df.withColumn(compressed_col, decompress_batch(compressed_col))
            .withColumns(texts)
            .drop(compressed_col)
        )


def _concat_as_binary(columns: Sequence[str]) -> Column:
    return F.concat_ws("", *columns).cast("binary")
