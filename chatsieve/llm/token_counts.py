"""Counting the tokens of texts as a byte-pair tokenizer would make them."""

from __future__ import annotations

import heapq
import os
import re
from operator import add

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatsieve.llm.common import map_texts, read_table

SPACE = "▁"  # the tokenizer's visible form of a space
CACHED_WORDS = 400_000


class Cache(dict):
    """Remembers a function's values for recent keys.  When it is full it
    starts anew, but first looks into what it held before, so that frequent
    keys stay."""

    def __init__(self, function, size: int):
        super().__init__()
        self.function, self.size, self.older = function, size, {}

    def __missing__(self, key):
        value = self.older.get(key)
        if value is None:
            value = self.function(key)
        if len(self) >= self.size:
            self.older = dict(self)
            self.clear()
        if len(key) <= 64:
            self[key] = value
        return value


class PieceCounter:
    """Counts the pieces of a SentencePiece BPE model with byte fallback.

    Only the model's vocabulary, merge order and character normalisation are
    taken from the library.  A word starts as one symbol for each character
    (for a character without a piece: one for each byte), and every merge
    takes one symbol away, so the count needs no token ids.
    """

    def __init__(self, model_file: str):
        from sentencepiece import SentencePieceProcessor

        self.model = model = SentencePieceProcessor(model_file=model_file)
        if not any(model.is_byte(i) for i in range(len(model))):
            raise ValueError("the model has no byte pieces for unknown characters")
        self.rank = {model.id_to_piece(i): -model.get_score(i) for i in range(len(model))
                     if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))}
        # Neighbours inside some piece; no merge can cross any other pair.
        self.glued = {p[i:i + 2] for p in self.rank for i in range(len(p) - 1)}
        whole = any((pair[1] == SPACE and pair[0] != SPACE) or "\n" in pair for pair in self.glued)
        self.chunks = re.compile("(?s).+" if whole else f"{SPACE}+[^{SPACE}\n]*|[^{SPACE}\n]+|\n")
        self.pieces = sorted(self.rank, key=self.rank.get)
        self.rank = {piece: i for i, piece in enumerate(self.pieces)}
        self.cache = Cache(self.count_chunk, CACHED_WORDS)

    def count(self, text: str) -> int:
        """The number of tokens of a text, without begin or end tokens."""
        chunks = self.chunks.findall(self.model.normalize(text))
        return sum(map(self.cache.__getitem__, chunks))

    def count_chunk(self, chunk: str) -> int:
        if chunk.isalpha():
            return self.merge(chunk)
        n, start = 0, 0
        for i in range(1, len(chunk)):
            if chunk[i - 1:i + 1] not in self.glued:
                n += self.merge(chunk[start:i])
                start = i
        return n + self.merge(chunk[start:])

    def merge(self, word: str) -> int:
        """Pop the lowest-ranked adjacent pair (the leftmost on a tie) until
        none is left, over a linked list of symbols."""
        rank, pieces, size = self.rank, self.pieces, len(word)
        if size == 1:
            return 1 if word in rank else len(word.encode())
        find, push, pop = rank.get, heapq.heappush, heapq.heappop
        symbols: list = list(word)
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        # An entry is the merged piece's rank and the left symbol's position.
        heap = [(r << 32) + i for i, pair in enumerate(map(add, word, word[1:]))
                if (r := find(pair)) is not None]
        heapq.heapify(heap)
        merges = 0
        while heap:
            entry = pop(heap)
            left, piece = entry & 0xFFFFFFFF, pieces[entry >> 32]
            if not (symbol := symbols[left]) or (right := after[left]) >= size \
                    or len(symbol) + len(symbols[right]) != len(piece):
                continue  # one of the two was merged with another neighbour
            merges += 1
            symbols[left], symbols[right] = piece, ""
            after[left] = beyond = after[right]
            if beyond < size:
                before[beyond] = left
                if (r := find(piece + symbols[beyond])) is not None:
                    push(heap, (r << 32) + left)
            if (ahead := before[left]) >= 0 and (r := find(symbols[ahead] + piece)) is not None:
                push(heap, (r << 32) + ahead)
        if word.isascii():
            return size - merges
        return size - merges + sum(len(c.encode()) - 1 for c in symbols
                                   if len(c) == 1 and c not in rank)


def count_tokens(docs: DataFrame, model_file: str, limit: int, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` for every row.

    A null text is empty and has no tokens.  ``model_file`` must be readable on
    every executor.  Repeated rows and null ids are kept.
    """
    def make():
        counter = shared_counter(model_file)

        def compute(texts):
            sizes = [counter.count(t.decode("utf-8", "replace")) for t in texts]
            return [len(t) for t in texts], sizes, [n > limit for n in sizes]
        return compute

    return map_texts(docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")),
                     "text", "n_bytes long, n_tokens long, over_limit boolean", make)


COUNTERS: dict[str, PieceCounter] = {}


def shared_counter(model_file: str) -> PieceCounter:
    """One counter for each worker process, kept from task to task."""
    if model_file not in COUNTERS:
        COUNTERS[model_file] = PieceCounter(model_file)
    return COUNTERS[model_file]


def count_document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of every document and whether it exceeds 4,096 tokens."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return count_tokens(read_table(spark, folder, "documents"), model, 4096)
