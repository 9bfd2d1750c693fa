"""SentencePiece encoding and decoding as column functions. Neither needs a shuffle."""

from __future__ import annotations

import os
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from kitstock.llm.piece_model import PieceModel
from kitstock.llm.prefix_table import PieceCodec
from kitstock.llm.runtime import iter_batch_slices, prepare_workers, sanitize_utf8

FOLDER_VARIABLE = "TOKENIZER_DIR"
DEFAULT_MODEL = "piece_bpe_32k.model"
MAX_MODEL_BYTES = 64 << 20


class Tokenizer:
    """SentencePiece BPE tokenizer. Loads ``$TOKENIZER_DIR/piece_bpe_32k.model`` by default.

    The model file is read on the driver and broadcast, so executors do not need a local copy.
    Rows are processed independently, so duplicate rows, extra columns and empty input need no special handling.
    """

    def __init__(self, spark: SparkSession, model_file: str | None = None) -> None:
        if not model_file and FOLDER_VARIABLE not in os.environ:
            raise ValueError(
                f"Name a model file, or set {FOLDER_VARIABLE} to the folder of {DEFAULT_MODEL}"
            )
        path = Path(model_file or Path(os.environ[FOLDER_VARIABLE], DEFAULT_MODEL))
        if path.stat().st_size > MAX_MODEL_BYTES:
            raise ValueError(f"{path} is too large to be a tokenizer model")
        content = path.read_bytes()
        _get_cached_codec(
            content
        )  # Reject an unsupported model on the driver rather than in every task.
        prepare_workers(spark)
        self._model = spark.sparkContext.broadcast(content)

    def encode(self, text: Column | str, begin_and_end: bool = True) -> Column:
        """Encode text as an ``array<int>`` of token ids, without truncation. Null is treated as an empty string."""
        model = self._model

        @F.arrow_udf("array<int>")
        def encode_pieces(texts: pa.Array) -> pa.Array:
            return _to_list_array(
                _encode_all(_get_cached_codec(model.value), texts, begin_and_end)
            )

        return encode_pieces(sanitize_utf8(text))

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to text. Return null if the array is null or contains a null or out-of-vocabulary id."""
        model = self._model

        @F.arrow_udf("string")
        def decode_pieces(id_lists: pa.Array) -> pa.Array:
            decode = _get_cached_codec(model.value).decode
            texts = [
                decode(row.values.fill_null(-1).to_numpy()) if row.is_valid else None
                for row in id_lists
            ]
            return pa.array(texts, pa.string())

        return decode_pieces(ids)

    def round_trip(self, text: Column | str) -> Column:
        """Encode and decode in a single UDF call, returning a struct of the token ``ids`` and ``decoded`` text."""
        model = self._model

        @F.arrow_udf("struct<ids: array<int>, decoded: string>")
        def encode_and_decode(texts: pa.Array) -> pa.Array:
            codec = _get_cached_codec(model.value)
            encoded = _encode_all(codec, texts, begin_and_end=True)
            decoded = pa.array(map(codec.decode, encoded), pa.string())
            return pa.StructArray.from_arrays(
                [_to_list_array(encoded), decoded], ["ids", "decoded"]
            )

        return encode_and_decode(sanitize_utf8(text))


@lru_cache(maxsize=2)
def _get_cached_codec(content: bytes) -> PieceCodec:
    """Return a codec cached for the life of the Python worker, so that tasks share its internal cache."""
    return PieceCodec(PieceModel.parse(content))


def _encode_all(
    codec: PieceCodec, texts: pa.Array, begin_and_end: bool
) -> list[np.ndarray]:
    batches = (
        texts[batch_slice].fill_null("").to_pylist()
        for batch_slice in iter_batch_slices(texts)
    )
    return [ids for batch in batches for ids in codec.encode_all(batch, begin_and_end)]


def _to_list_array(encoded: list[np.ndarray]) -> pa.Array:
    offsets = np.cumsum([0, *map(len, encoded)])
    return pa.ListArray.from_arrays(
        pa.array(offsets, pa.int32()), np.concatenate([np.empty(0, "<i4"), *encoded])
    )
