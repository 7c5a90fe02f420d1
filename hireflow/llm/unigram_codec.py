"""Texts as piece ids of a SentencePiece vocabulary, and back.

A text's pieces are the segmentation with the highest sum of log scores (Viterbi), looked up in a
double-array trie.  No piece reaches over the start of a word, so words are segmented one by one;
each distinct word of a batch once, and many at a time.  Characters that no piece covers become
byte pieces.  A space is part of the piece that follows it, and the text starts with one of its own.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from sentencepiece import SentencePieceProcessor

from hireflow.llm.words import BYTE_VALUES, hash_spans, slices

SPACE_MARK = "▁"
LONG = 256  # bytes; longer words are segmented by themselves


class Trie:
    """A double-array trie over byte strings: state s and byte c lead to base[s] + c if check there is s."""

    def __init__(self, keys: dict[bytes, int]):
        tree: dict = {}
        for key, value in keys.items():
            node = tree
            for c in key:
                node = node.setdefault(c, {})
            node[-1] = value
        base, value, owner = {}, {}, {0: 0}
        search: dict[int, int] = {}  # where to look for room, by the number of children
        todo = [(0, tree)]
        while todo:
            state, node = todo.pop()
            value[state] = node.get(-1, -1)
            codes = [c for c in node if c >= 0]
            first = search.get(len(codes), 1)
            while any(first + c in owner for c in codes):
                first += 1
            search[len(codes)] = first
            base[state] = first
            for c in codes:
                owner[first + c] = state
                todo.append((first + c, node[c]))
        size = max(owner) + 257
        self.base, self.check, self.value = (np.full(size, -1, dtype=np.int64) for _ in range(3))
        for table, entries in ((self.base, base), (self.check, owner), (self.value, value)):
            table[list(entries)] = list(entries.values())


class Codec:
    """Encodes with the pieces and scores of a vocabulary and decodes what it encoded."""

    def __init__(self, pieces: list[bytes], scores: np.ndarray, byte_ids: list[int]):
        """``pieces`` holds each id's bytes, with spaces for marks; those of ids never used in encoding are empty."""
        self.pieces, self.byte_ids = pieces, np.array(byte_ids)
        bytes_only = set(byte_ids)
        usable = {p: i for i, p in enumerate(pieces) if p and i not in bytes_only}
        self.trie, self.scores = Trie(usable), scores
        self.fallback = scores[list(usable.values())].min() - 10
        self.alone = np.ones(256, dtype=bool)  # bytes that no piece holds stand by themselves
        self.alone[list({c for p in usable for c in p})] = False
        self.alone[0x80:] = False
        self.lengths = np.array([len(p) for p in pieces])
        self.starts = np.concatenate([[0], np.cumsum(self.lengths)])
        self.content = np.frombuffer(b"".join(pieces), dtype=np.uint8)

    @classmethod
    def load(cls, path: str) -> Codec:
        """Reads a SentencePiece model.  The scores of a BPE model are ranks; Zipf's law turns them into log probabilities."""
        model = SentencePieceProcessor(model_file=path)
        n = model.get_piece_size()
        scores = np.array([model.get_score(i) for i in range(n)])
        if np.all(scores == np.round(scores)):
            scores = -np.log(2 - scores) - np.log(np.log(n))
        byte_ids = [model.piece_to_id(f"<0x{c:02X}>") for c in range(256)]
        value = {i: bytes([c]) for c, i in enumerate(byte_ids)}
        hidden = [model.is_control(i) or model.is_unknown(i) or model.is_unused(i) for i in range(n)]
        pieces = [value.get(i, b"" if hidden[i] else model.id_to_piece(i).replace(SPACE_MARK, " ").encode()) for i in range(n)]
        # Pieces that hold a space after another character would reach over the start of a word.
        pieces = [b"" if b" " in p.lstrip(b" ") and i not in value else p for i, p in enumerate(pieces)]
        return cls(pieces, scores, byte_ids)

    def _segment(self, words: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all rows of ``words`` (bytes, padded) one after another, and how many each has."""
        count, width = words.shape
        best = np.full((count, width + 1), -np.inf)
        best[:, 0] = 0
        last = np.zeros((count, width + 1), dtype=np.int64)
        back = np.zeros((count, width + 1), dtype=np.int64)
        base, check, value = self.trie.base, self.trie.check, self.trie.value
        for i in range(width):
            row = np.flatnonzero(lengths > i)
            byte = words[row, i]
            worth = best[row, i] + self.fallback
            better = worth > best[row, i + 1]
            at = row[better]
            best[at, i + 1], last[at, i + 1], back[at, i + 1] = worth[better], self.byte_ids[byte[better]], i
            state = np.zeros(len(row), dtype=np.int64)
            for j in range(i, width):
                to = base[state] + words[row, j]
                on = (check[to] == state) & (lengths[row] > j)
                row, state = row[on], to[on]
                if not len(row):
                    break
                piece = value[state]
                worth = np.where(piece >= 0, best[row, i] + self.scores[piece], -np.inf)
                better = worth > best[row, j + 1]
                at = row[better]
                best[at, j + 1], last[at, j + 1], back[at, j + 1] = worth[better], piece[better], i
        ids, at, row = [], lengths.copy(), np.arange(count)
        owner = []
        while len(row):
            ids.append(last[row, at[row]])
            owner.append(row)
            at[row] = back[row, at[row]]
            row = row[at[row] > 0]
        ids, owner = np.concatenate(ids)[::-1], np.concatenate(owner)[::-1]
        return ids[np.argsort(owner, kind="stable")], np.bincount(owner, minlength=count)

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts one after another, and where each text's begin; an empty text has none."""
        marked = [b" " + t if t else t for t in texts]
        ends = np.cumsum([0, *map(len, marked)])
        data = np.frombuffer(b"".join(marked), dtype=np.uint8)
        if not len(data):
            return np.zeros(0, np.int64), np.zeros(len(texts) + 1, np.int64)
        space, alone = data == 32, self.alone[data]
        begins = np.ones(len(data), dtype=bool)
        begins[1:] = (space[1:] & ~space[:-1]) | alone[1:] | alone[:-1]
        begins[ends[:-1][np.diff(ends) > 0]] = True
        first = np.flatnonzero(begins)
        end = np.append(first[1:], len(data))
        _, sample, which = np.unique(hash_spans(data, first, end, BYTE_VALUES), return_index=True, return_inverse=True)
        length = (end - first)[sample]
        found, counts, order = [np.zeros(0, np.int64)], [], []
        low = 0
        for high in (8, 12, 16, 24, 40, 80, LONG, None):
            pick = np.flatnonzero((length > low) & (length <= high if high else True))
            low = high
            # Few long words at a time, so that the tables stay small.
            step = 1 << 16 if high else 1
            for part in (pick[k : k + step] for k in range(0, len(pick), step)):
                at = first[sample[part]][:, None] + np.arange(length[part].max())
                ids, n = self._segment(data[np.minimum(at, len(data) - 1)].astype(np.int64), length[part])
                found.append(ids)
                counts.append(n)
                order.append(part)
        n, place = np.zeros(len(sample), np.int64), np.zeros(len(sample), np.int64)
        order, counts = np.concatenate(order), np.concatenate(counts)
        n[order], place[order] = counts, np.cumsum(counts) - counts
        flat, starts = _gather(np.concatenate(found), place[which], n[which])
        return flat, starts[np.searchsorted(first, ends)]

    def decode(self, ids: np.ndarray, first: np.ndarray) -> list[bytes]:
        """The texts whose ids begin at ``first``; the last entry is the number of ids."""
        data, starts = _gather(self.content, self.starts[ids], self.lengths[ids])
        joined, at = data.tobytes(), starts[first]
        return [joined[a + 1 : b] for a, b in zip(at[:-1], at[1:], strict=True)]


def _gather(values: np.ndarray, start: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Runs of ``values`` one after another, and where each begins."""
    begins = np.concatenate([[0], np.cumsum(count)])
    return values[np.repeat(start - begins[:-1], count) + np.arange(begins[-1])], begins


def with_pieces(docs: DataFrame, model_file: str, column: str = "tokens") -> DataFrame:
    """``docs`` with the piece ids of each whole text in ``column``, which replaces one of that name.

    ``model_file`` is read where the job is started.  NULL and empty texts have no ids.
    """
    codec = docs.sparkSession.sparkContext.broadcast(Codec.load(model_file))  # as large as the vocabulary
    docs = docs.drop(column)

    def encode(batches):
        for batch, texts in slices(batches):
            ids, first = codec.value.encode(texts)
            tokens = pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(ids, pa.int32()))
            yield pa.RecordBatch.from_arrays([*batch.columns, tokens], names=[*batch.schema.names, column])

    return docs.mapInArrow(encode, T.StructType([*docs.schema.fields, T.StructField(column, T.ArrayType(T.IntegerType()))]))


def with_text(rows: DataFrame, model_file: str, tokens: str = "tokens", column: str = "decoded") -> DataFrame:
    """``rows`` with the text that the ids in ``tokens`` stand for; bytes that are no UTF-8 become U+FFFD.

    Ids from ``with_pieces`` give back exactly its texts; NULL ids give an empty text.
    """
    codec = rows.sparkSession.sparkContext.broadcast(Codec.load(model_file))
    rows = rows.drop(column)

    def decode(batches):
        for batch in batches:
            for k in range(0, batch.num_rows, 1000):
                part = batch.slice(k, 1000)
                lists = part.column(tokens)
                first = np.concatenate([[0], np.cumsum(lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))]).astype(np.int64)
                texts = codec.value.decode(lists.flatten().to_numpy(zero_copy_only=False), first)
                text = pa.array([t.decode("utf-8", "replace") for t in texts], pa.string())
                yield pa.RecordBatch.from_arrays([*part.columns, text], names=[*part.schema.names, column])

    return rows.mapInArrow(decode, T.StructType([*rows.schema.fields, T.StructField(column, T.StringType())]))
