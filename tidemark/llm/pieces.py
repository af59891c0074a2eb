"""SentencePiece models run by the tokenizers library.

The model file is read field by field: pieces with scores, the model's kind and
its normaliser. From these an equal tokenizer is built: character map, blanks as
the marker U+2581, unigram scores or, for byte-pair models, the merges that the
piece order implies, and bytes for characters without a piece. ``differences``
compares it with the original library.
"""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.shipping import ship_by_value

ship_by_value(__name__)

MARK = "▁"
WORD = re.compile(f"{MARK}+[^{MARK}]*|[^{MARK}]+")
# Letters of known words that a task keeps: some hundred thousand words.
MOST_CHARS = 4_000_000
DEFAULT_MODEL = "piece_bpe_32k.model"


def _fields(data: bytes) -> Iterator[tuple[int, object]]:
    """Number and value of each field of a protocol buffer message."""
    at = 0

    def number() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = data[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(data):
        tag = number()
        if tag & 7 == 0:
            yield tag >> 3, number()
            continue
        size = {1: 8, 5: 4}.get(tag & 7) or number()
        yield tag >> 3, data[at:at + size]
        at += size


def read_model(data: bytes) -> dict:
    """``pieces`` (text, score, type), ``unigram``, ``byte_fallback``, ``unk`` and normaliser settings."""
    model = {"pieces": [], "unigram": True, "byte_fallback": False, "unk": 0, "map": b"", "prefix": True, "trim": True}
    for field, value in _fields(data):
        inner = dict(_fields(value)) if field in (1, 2, 3) else {}
        if field == 1:
            score = struct.unpack("<f", inner.get(2, bytes(4)))[0]
            model["pieces"].append((inner.get(1, b"").decode("utf-8"), score, inner.get(3, 1)))
        elif field == 2:
            model |= {"unigram": inner.get(3, 1) == 1, "byte_fallback": bool(inner.get(35, 0)), "unk": inner.get(40, 0)}
        elif field == 3:
            model |= {"map": inner.get(2, b""), "prefix": bool(inner.get(3, 1)), "trim": bool(inner.get(4, 1))}
    return model


def build_tokenizer(data: bytes):
    """A ``tokenizers.Tokenizer`` that encodes and decodes like the model."""
    from tokenizers import Regex, Tokenizer, decoders, models, normalizers, pre_tokenizers

    model = read_model(data)
    pieces = model["pieces"]
    if model["unigram"]:
        core = models.Unigram([(piece, score) for piece, score, _ in pieces], model["unk"], model["byte_fallback"])
    else:
        ids = {piece: i for i, (piece, _, _) in enumerate(pieces)}
        usable = {piece for piece, _, kind in pieces if kind in (1, 4)}
        merges = []
        for piece, score, kind in pieces:
            if kind in (1, 4):
                merges += [(-score, ids[piece[:k]], piece[:k], piece[k:]) for k in range(1, len(piece))
                           if piece[:k] in usable and piece[k:] in usable]
        core = models.BPE(ids, [(a, b) for _, _, a, b in sorted(merges)], unk_token=pieces[model["unk"]][0],
                          fuse_unk=True, byte_fallback=model["byte_fallback"])
    out = Tokenizer(core)
    steps = [normalizers.Precompiled(model["map"])] if model["map"] else []
    if model["trim"]:
        steps += [normalizers.Strip(), normalizers.Replace(Regex(" {2,}"), " ")]
    steps += [normalizers.Prepend(MARK)] if model["prefix"] else []
    out.normalizer = normalizers.Sequence([*steps, normalizers.Replace(" ", MARK)])
    if not any(MARK in piece.lstrip(MARK) for piece, _, _ in pieces):
        # No piece spans the end of a word, so words can be encoded (and cached) one by one.
        out.pre_tokenizer = pre_tokenizers.Split(Regex(f"{MARK}+[^{MARK}]*"), "isolated")
    out.decoder = decoders.Sequence([decoders.Replace(MARK, " "), decoders.ByteFallback(), decoders.Fuse(),
                                     *([decoders.Strip(" ", 1, 0)] if model["prefix"] else [])])
    return out


def model_bytes(path: str | None = None) -> bytes:
    """The model file at ``path``; by default the one in the folder ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL), "rb") as file:
        return file.read()


def differences(texts: list[str], data: bytes) -> list[str]:
    """Those texts that the original library encodes otherwise."""
    import sentencepiece

    original = sentencepiece.SentencePieceProcessor(model_proto=data)
    ours = build_tokenizer(data).encode_batch(texts, add_special_tokens=False)
    return [text for text, own, theirs in zip(texts, ours, original.encode(texts, num_threads=1)) if own.ids != theirs]


class WordTable:
    """The ids of every word met so far, for models whose pieces never span two words.

    Words are encoded and decoded once each, on several threads, and texts are put
    together from them. The table starts anew when it holds ``MOST_CHARS`` letters.
    """

    def __init__(self, tokenizer):
        from tokenizers import Tokenizer, decoders

        self.normalize = tokenizer.normalizer.normalize_str
        self.coder = Tokenizer.from_str(tokenizer.to_str())
        # Words come normalised, and keep the blank before them when they are decoded.
        self.coder.normalizer = None
        self.coder.decoder = decoders.Sequence([decoders.Replace(MARK, " "), decoders.ByteFallback(), decoders.Fuse()])
        self.pieces = [self.coder.id_to_token(k) for k in range(self.coder.get_vocab_size())]
        self._start_anew()

    def _start_anew(self) -> None:
        # Words that their pieces don't spell, for example with bytes, are kept with the text they decode to.
        self.ids, self.unlike, self.chars = {}, {}, 0

    def _learn(self, words: list[str]) -> None:
        found = [one.ids for one in self.coder.encode_batch_fast(words, add_special_tokens=False)]
        self.ids.update(zip(words, (np.array(one, np.int32).tobytes() for one in found)))
        unlike = [(word, one) for word, one in zip(words, found)
                  if "".join(map(self.pieces.__getitem__, one)) != word]
        decoded = self.coder.decode_batch([one for _, one in unlike], skip_special_tokens=False)
        self.unlike.update(zip((word for word, _ in unlike), decoded))
        self.chars += sum(map(len, words))

    def encode(self, texts: list[str]) -> tuple[list[bytes], list[str]]:
        """The ids of each text as 32-bit numbers, and the text that they give back."""
        whole = [self.normalize(text) if text else "" for text in texts]
        words = [WORD.findall(text) for text in whole]
        if self.chars > MOST_CHARS:
            self._start_anew()
        self._learn(list(set(chain.from_iterable(words)) - self.ids.keys()))
        spelled = lambda text: text.replace(MARK, " ")
        return ([b"".join(map(self.ids.__getitem__, one)) for one in words],
                [spelled(text) if self.unlike.keys().isdisjoint(one) else
                 "".join(self.unlike[word] if word in self.unlike else spelled(word) for word in one)
                 for text, one in zip(whole, words)])


def encode(docs: DataFrame, path: str | None = None, threads: int = 2) -> DataFrame:
    """``docs`` with ``tokens`` (ids), ``n_tokens`` and ``restored``.

    ``restored`` tells whether decoding the ids gives the text back; it is false
    where the model itself changes a text, such as one that holds its blank
    marker. Null and empty texts have no tokens. Columns of these names are
    replaced. Each task encodes batches on ``threads`` threads.
    """
    names = [c for c in docs.columns if c not in ("tokens", "n_tokens", "restored")]
    rows = docs.select(names)
    built = build_tokenizer(model_bytes(path))
    spec = docs.sparkSession.sparkContext.broadcast(built.to_str())
    by_word, prefix = built.pre_tokenizer is not None, built.normalizer.normalize_str("a").startswith(MARK)
    at = names.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ |= {"TOKENIZERS_PARALLELISM": "true", "RAYON_NUM_THREADS": str(threads)}
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(spec.value)
        table = WordTable(tokenizer) if by_word else None
        for whole in batches:
            for start in range(0, whole.num_rows, 256):
                batch = whole.slice(start, 256)
                texts = [text or "" for text in batch.column(at).to_pylist()]
                if by_word:
                    ids, back = table.encode(texts)
                    back = [text[1:] if prefix and text.startswith(" ") else text for text in back]
                else:
                    found = [one.ids for one in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
                    ids = [np.array(one, np.int32).tobytes() for one in found]
                    back = tokenizer.decode_batch(found, skip_special_tokens=False)
                sizes = np.array([len(one) // 4 for one in ids], np.int64)
                tokens = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)).astype(np.int32)),
                                                  pa.array(np.frombuffer(b"".join(ids), np.int32)))
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, tokens, pa.array(sizes), pa.array([a == b for a, b in zip(texts, back)], pa.bool_())],
                    [*names, "tokens", "n_tokens", "restored"])

    schema = rows.withColumns({"tokens": F.array().cast("array<int>"), "n_tokens": F.lit(0).cast("long"),
                               "restored": F.lit(True)}).schema
    return rows.mapInArrow(run, schema)


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids of every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return encode(docs.select("doc_id", "text")).drop("text")
