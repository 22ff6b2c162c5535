"""Text encoders: a text column in, an ``array<float>`` embedding column out.

Two kinds are provided:

* the **hashing encoder**, a deterministic lexical stand-in for tests and for
  pipelines that need no model. Tokens are the maximal runs of ``[a-z0-9]`` in the
  lower-cased text; a token's bucket is the integer value of the first 8 hex digits of
  its MD5, modulo ``dim``; the vector counts tokens per bucket. Tokenising and hashing
  are built-in Spark expressions; only the counting runs in Python, as one vectorised
  ``bincount`` per Arrow batch. It is not a sentence model and is never used in place of
  one.
* **sentence encoders**, loaded once per Python worker from an *encoder factory*: a
  picklable callable that returns ``encode(list[str]) -> ndarray (n x dim)``. The
  factory for all-MiniLM-L6-v2 loads either the sentence-transformers package or an
  exported ONNX copy of the model on the executors.

Null or empty text gives a null vector and the row is kept; white-space-only text is
encoded like any other text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

MODEL_NAME = "sentence-transformers/all-MiniLM-L6-v2"

_VECTOR = T.ArrayType(T.FloatType())


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# --- hashing encoder --------------------------------------------------------------


def hash_tokens(text: Column | str) -> Column:
    """Maximal runs of ``[a-z0-9]`` in the lower-cased text; null for null text."""
    return F.regexp_extract_all(F.lower(_col(text)), F.lit("[a-z0-9]+"), 0)


def hash_buckets(text: Column | str, dim: int = 384) -> Column:
    """Bucket of every token: first 8 hex digits of its MD5 as an integer, modulo ``dim``."""
    return F.transform(
        hash_tokens(text),
        lambda t: F.pmod(F.conv(F.substring(F.md5(t), 1, 8), 16, 10).cast("bigint"), F.lit(dim)),
    )


def _bucket_counts(dim: int, normalize: bool):
    @F.arrow_udf(_VECTOR)
    def counts(buckets: pa.Array) -> pa.Array:
        # One bincount over the whole Arrow batch: row r's bucket b lands in r*dim + b.
        if isinstance(buckets, pa.ChunkedArray):
            buckets = buckets.combine_chunks()
        n = len(buckets)
        lengths = buckets.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
        flat = buckets.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
        rows = np.repeat(np.arange(n, dtype=np.int64), lengths)
        m = np.bincount(rows * dim + flat, minlength=n * dim).reshape(n, dim).astype(np.float64)
        if normalize:
            norms = np.sqrt((m * m).sum(axis=1))
            m = m / np.where(norms > 0, norms, 1.0)[:, None]
        offsets = pa.array(np.arange(n + 1, dtype=np.int32) * dim, type=pa.int32())
        values = pa.array(m.astype(np.float32).ravel(), type=pa.float32())
        return pa.ListArray.from_arrays(offsets, values, mask=pa.array(lengths == 0))

    return counts


def hash_embed(text: Column | str, dim: int = 384, normalize: bool = True) -> Column:
    """Token counts per hash bucket as ``array<float>``, scaled to unit length if asked.

    Null, empty or token-less text gives null.
    """
    # Non-deterministic in Spark's eyes only: it keeps a filter on the result from
    # evaluating the UDF a second time.
    return _bucket_counts(dim, normalize).asNondeterministic()(hash_buckets(text, dim))


# --- sentence encoders ------------------------------------------------------------

_LOADED: dict[object, Callable[[list[str]], np.ndarray]] = {}


class SentenceTransformerEncoder:
    """Factory for a sentence-transformers model, imported and loaded on the executor."""

    def __init__(self, model: str = MODEL_NAME, device: str = "cpu", threads: int | None = None):
        self.model, self.device, self.threads = model, device, threads

    def key(self) -> tuple:
        return ("sentence-transformers", self.model, self.device, self.threads)

    def __call__(self) -> Callable[[list[str]], np.ndarray]:
        try:
            from sentence_transformers import SentenceTransformer
        except ImportError as exc:  # the package is optional
            raise RuntimeError(
                "the sentence-transformers package is not installed on the executors; "
                "install it or use OnnxSentenceEncoder with an exported model"
            ) from exc
        if self.threads:
            import torch

            torch.set_num_threads(self.threads)
        model = SentenceTransformer(self.model, device=self.device)
        return lambda texts: model.encode(texts, convert_to_numpy=True, normalize_embeddings=False)


class OnnxSentenceEncoder:
    """Factory for an ONNX export of a BERT-style sentence model with mean pooling.

    ``model_dir`` holds ``model.onnx`` and ``tokenizer.json``; inputs longer than
    ``max_length`` word pieces are truncated as the model itself does.
    """

    def __init__(self, model_dir: str, max_length: int = 256, threads: int | None = None):
        self.model_dir, self.max_length, self.threads = model_dir, max_length, threads

    def key(self) -> tuple:
        return ("onnx", self.model_dir, self.max_length, self.threads)

    def __call__(self) -> Callable[[list[str]], np.ndarray]:
        import onnxruntime as ort
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(f"{self.model_dir}/tokenizer.json")
        tokenizer.enable_truncation(self.max_length)
        tokenizer.enable_padding()
        options = ort.SessionOptions()
        if self.threads:
            options.intra_op_num_threads = self.threads
        session = ort.InferenceSession(f"{self.model_dir}/model.onnx", options)
        wanted = {i.name for i in session.get_inputs()}

        def encode(texts: list[str]) -> np.ndarray:
            batch = tokenizer.encode_batch(texts)
            ids = np.array([e.ids for e in batch], dtype=np.int64)
            mask = np.array([e.attention_mask for e in batch], dtype=np.int64)
            feeds = {"input_ids": ids, "attention_mask": mask}
            if "token_type_ids" in wanted:
                feeds["token_type_ids"] = np.array([e.type_ids for e in batch], dtype=np.int64)
            hidden = session.run(None, feeds)[0]
            weights = mask[..., None].astype(np.float64)
            return (hidden * weights).sum(axis=1) / np.clip(weights.sum(axis=1), 1e-9, None)

        return encode


def _encoder(factory) -> Callable[[list[str]], np.ndarray]:
    key = factory.key() if hasattr(factory, "key") else id(factory)
    if key not in _LOADED:
        _LOADED[key] = factory()
    return _LOADED[key]


def embed_text(
    df: DataFrame,
    encoder_factory,
    text_col: str = "text",
    out_col: str = "embedding",
    normalize: bool = True,
) -> DataFrame:
    """Add ``out_col``: the encoder's vector of ``text_col`` as ``array<float>``.

    Texts travel to Python in Arrow batches; the encoder is loaded once per worker
    and sees only the non-empty texts of each batch. Null or empty text gives null;
    with ``normalize`` each vector is scaled to unit length (in double) and a zero
    vector gives null. The UDF is marked non-deterministic so Spark never evaluates
    it twice for one row.
    """

    @F.pandas_udf(_VECTOR)
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model = _encoder(encoder_factory)
        for texts in batches:
            out = [None] * len(texts)
            keep = [i for i, t in enumerate(texts) if isinstance(t, str) and len(t) > 0]
            if keep:
                vecs = np.asarray(model([texts.iloc[i] for i in keep]), dtype=np.float64)
                if normalize:
                    norms = np.sqrt((vecs * vecs).sum(axis=1))
                for j, i in enumerate(keep):
                    v = vecs[j]
                    if normalize:
                        if not norms[j] > 0:
                            continue
                        v = v / norms[j]
                    out[i] = v.astype(np.float32)
            yield pd.Series(out, dtype=object)

    return df.withColumn(out_col, encode.asNondeterministic()(F.col(text_col)))
