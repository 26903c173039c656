"""Texts as sentence pieces and back.

A text is cut into marked words: each keeps the spaces before it, as pieces hold
these as marks. The distinct words of a few million characters are sorted, which walks their trie
depth-first, and each is split into the pieces with the highest total score. The best
scores up to the prefix that a word shares with the one before it are reused.

Vocabularies learned by merging store the order of the merges instead of log
probabilities; for them a piece scores as a word of that rank under Zipf's law.
Characters that no piece covers become their bytes, so decoding returns every text exactly
when the vocabulary has byte pieces.

Defined results for odd rows: a null text has null pieces and an empty one none. Repeated
rows are encoded alike and further columns are kept only where a function says so.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from math import inf, log

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from quire.llm.batches import text_parts

MARK = "▁"
#: A line end by itself, or a word with the spaces before it, or spaces alone.
WORD = re.compile(r"\n| *[^ \n]+| +")
#: Characters of text whose words are split together; more share more prefixes but take more memory.
SEGMENT_CHARS = 2 << 20
#: The score of a character that no piece covers; it becomes its bytes.
SPELLED = -50.0


@dataclass
class Vocabulary:
    endings: dict[str, tuple[float, int]]   # every ending of a piece -> the score and id of that piece, if it is one
    bytes_of: list[bytes]                   # id -> what it stands for
    byte_ids: list[int]                     # byte -> id; the unknown piece without byte pieces


def load_vocabulary(path: str | None = None) -> Vocabulary:
    """Read a SentencePiece model file; by default the one in the folder TOKENIZER_DIR."""
    model = sentencepiece.SentencePieceProcessor(
        model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    size = range(model.get_piece_size())
    ranked = all(model.get_score(i).is_integer() for i in size)
    scores, bytes_of, byte_ids = {}, [], [model.unk_id()] * 256
    for i in size:
        piece = model.id_to_piece(i)
        if model.is_byte(i):
            byte_ids[int(piece[1:-1], 16)] = i
            bytes_of.append(bytes([int(piece[1:-1], 16)]))
        elif model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
            bytes_of.append(b"")
        else:
            piece = piece.replace(MARK, " ")
            bytes_of.append(piece.encode())
            score = model.get_score(i)
            scores[piece] = (-log(2 - score) if ranked else score, i)
    endings = {piece[i:]: (-inf, 0) for piece in scores for i in range(len(piece))}
    return Vocabulary(endings | scores, bytes_of, byte_ids)


def split_words(words: list[str], vocabulary: Vocabulary) -> list[list[int]]:
    """The pieces of each of the sorted distinct words."""
    endings, byte_ids = vocabulary.endings, vocabulary.byte_ids
    best, starts, ids, found, last = [0.0], [0], [0], [], ""
    for word in words:
        shared = 0
        for x, y in zip(last, word):
            if x != y:
                break
            shared += 1
        del best[shared + 1:], starts[shared + 1:], ids[shared + 1:]
        for end in range(shared + 1, len(word) + 1):
            top, step, top_id = -inf, end - 1, -1
            for start in range(end - 1, -1, -1):
                piece = endings.get(word[start:end])
                if piece is None:
                    break
                if best[start] + piece[0] > top:
                    top, step, top_id = best[start] + piece[0], start, piece[1]
            best.append(top if top_id >= 0 else best[step] + SPELLED)
            starts.append(step)
            ids.append(top_id)
        pieces, end = [], len(word)
        while end:
            if ids[end] >= 0:
                pieces.append(ids[end])
            else:
                pieces += [byte_ids[b] for b in reversed(word[end - 1].encode())]
            end = starts[end]
        found.append(pieces[::-1])
        last = word
    return found


def encode_texts(texts: list[str | None], vocabulary: Vocabulary) -> pa.ListArray:
    """The piece ids of each text."""
    cut = [WORD.findall(" " + x) if x else [] for x in texts]
    flat = np.empty(sum(map(len, cut)), object)
    flat[:] = [w for x in cut for w in x]
    codes, words = pd.factorize(flat)
    order = sorted(range(len(words)), key=words.__getitem__)
    split = split_words([words[i] for i in order], vocabulary)
    place = np.empty(len(words), np.int64)
    place[order] = np.arange(len(words))
    sizes = np.array([len(x) for x in split], np.int64)
    ids = np.fromiter((i for x in split for i in x), np.int32, int(sizes.sum()))
    used = place[codes]
    ends = np.cumsum(sizes[used])
    within = np.arange(int(ends[-1]) if len(ends) else 0) - np.repeat(ends - sizes[used], sizes[used])
    values = ids[np.repeat((np.cumsum(sizes) - sizes)[used], sizes[used]) + within]
    offsets = np.r_[0, ends][np.cumsum([0] + [len(x) for x in cut])]
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values, pa.int32()),
                                    mask=pa.array([x is None for x in texts]))


def decode_pieces(pieces: Iterable[np.ndarray | None], vocabulary: Vocabulary) -> list[str | None]:
    """The text of each list of piece ids."""
    table = vocabulary.bytes_of
    return [None if ids is None else b"".join([table[i] for i in ids])[1:].decode(errors="replace") for ids in pieces]


def piece_lists(pieces: pa.ListArray) -> Iterator[np.ndarray | None]:
    """The ids of each entry, one at a time."""
    return (x.values.to_numpy() if x.is_valid else None for x in pieces)


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``doc_id`` and ``pieces`` (ids) of every document."""

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in text_parts(batch, SEGMENT_CHARS):
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), encode_texts(texts, vocabulary)], ["doc_id", "pieces"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(encoded, f"doc_id {kind}, pieces array<int>")


def encode_checked(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """As ``encode``, with ``text_sha256`` of the text that the pieces stand for, found in the same step."""

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in text_parts(batch, SEGMENT_CHARS):
                pieces = encode_texts(texts, vocabulary)
                hashes = [None if ids is None else hashlib.sha256(decode_pieces([ids], vocabulary)[0].encode()).hexdigest()
                          for ids in piece_lists(pieces)]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pieces, pa.array(hashes, pa.string())],
                                                 ["doc_id", "pieces", "text_sha256"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(encoded, f"doc_id {kind}, pieces array<int>, text_sha256 string")


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encoded documents with all their columns and the ``text`` that their pieces stand for."""

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = decode_pieces(piece_lists(batch.column("pieces")), vocabulary)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, "text"])

    columns = ", ".join(f"`{x.name}` {x.dataType.simpleString()}" for x in encoded.schema)
    return encoded.mapInArrow(decoded, f"{columns}, text string")
