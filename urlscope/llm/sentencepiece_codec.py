"""Encoding and decoding with a SentencePiece BPE vocabulary, by a table of each prefix's last token.

Byte-pair encoding has a useful property: the tokens of a text, cut after any token, are the tokens of the shorter
text. So every prefix of a word has one last token, and that token can be found without merging anything: among the
vocabulary pieces that end at the prefix's end (an Aho-Corasick automaton lists them), it is the one that may stand
after the last token of the prefix before it. Two tokens may stand together if their joined text encodes to just
those two. When the table is full, the ids are read off backwards from the end of the word.

No piece joins a word to the space after it, so texts are encoded word by word and words seen before are looked up.
Runs of spaces merge only after everything else has, and are cut up by a rule of their own.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from urlscope.llm.batches import in_small_batches

SPACE = "▁"
#: Words remembered by a Python worker; when there are more, it starts afresh. They take up to 250 MB; fewer cost time.
CACHED_WORDS = 600_000


def read_model(path: str | None = None) -> bytes:
    """The model file at ``path``, by default ``piece_bpe_32k.model`` in the folder TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


class Cache(dict):
    """Results of ``make`` by its argument, at most ``size`` of them."""

    def __init__(self, make, size: int):
        self.make, self.size = make, size

    def __missing__(self, key):
        if len(self) >= self.size:
            self.clear()
        value = self[key] = self.make(key)
        return value


class Codec:
    """Encodes texts to ids and ids to texts with one vocabulary."""

    def __init__(self, model: bytes, cached_words: int = CACHED_WORDS):
        vocabulary = SentencePieceProcessor(model_proto=model)
        self.end_id, self.unknown_id = vocabulary.eos_id(), vocabulary.unk_id()
        self.pieces, self.bytes, self.rank = [], {}, {}
        self.ids: dict[str, int] = {}
        for i in range(len(vocabulary)):
            piece = vocabulary.id_to_piece(i)
            if vocabulary.is_byte(i):
                self.bytes[i] = int(piece[3:5], 16)
            elif not vocabulary.is_control(i) and not vocabulary.is_unknown(i):
                self.ids[piece] = i
                self.rank[piece] = -vocabulary.get_score(i)
            self.pieces.append("" if vocabulary.is_control(i) else piece.replace(SPACE, " "))
        self.pieces[self.unknown_id] = " ⁇ "
        #: Ids as four bytes each, so that those of a text are joined as fast as strings.
        self.packed = {piece: np.int32(i).tobytes() for piece, i in self.ids.items()}
        self.end = np.int32(self.end_id).tobytes()
        self.byte_ids = {value: i for i, value in self.bytes.items()}
        self.runs = {len(piece) for piece in self.ids if not piece.strip(SPACE)}
        self.halves: dict[str, tuple[str, str]] = {}
        self.together = Cache(lambda pair: self.stays_apart(*pair), cached_words)
        self.automaton = ahocorasick.Automaton()
        for piece in self.ids:
            if (piece.strip(SPACE) or piece == SPACE) and self.halve(piece):
                self.automaton.add_word(piece, (piece, len(piece) - 1))
        self.automaton.make_automaton()
        #: Characters that follow one another inside a piece; anywhere else a word can be cut up before encoding.
        self.inside = {piece[i : i + 2] for piece in self.ids for i in range(len(piece) - 1)}
        #: Ids of a line end if no piece has one beside another character, so that lines can be encoded apart.
        self.line_end = None if "\n" in "".join(self.inside) else self.piece_ids(["\n"])
        self.words = Cache(self.word, cached_words)
        self.line_starts = Cache(lambda text: self.piece_ids(self.split(text)), cached_words)
        self.texts = np.array(self.pieces, object)
        self.plain = np.full(len(self.pieces), True)
        self.plain[[*self.bytes, self.unknown_id]] = False

    def halve(self, piece: str) -> bool:
        """Note the last merge that makes a piece; False if merging its text by rank ends elsewhere."""
        parts = list(piece)
        while len(parts) > 1:
            rank, i = min((self.rank.get(a + b, np.inf), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank == np.inf:
                return False
            self.halves[piece] = (parts[i], parts[i + 1])
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return True

    def stays_apart(self, left: str, right: str) -> bool:
        """Whether the joined text of two pieces encodes to just these two.

        Undo merges from the latest to the first. If ever the parts that touch would have merged with each other
        before the merge just undone, encoding would have crossed the border. Equal merges go from left to right.
        """
        limit, ties = np.inf, False
        while True:
            across = self.rank.get(left + right, np.inf)
            if across < limit or ties and across == limit:
                return False
            made_left = self.rank[left] if left in self.halves else -np.inf
            made_right = self.rank[right] if right in self.halves else -np.inf
            if made_left == made_right == -np.inf:
                return True
            if made_left > made_right:
                limit, ties, left = made_left, False, self.halves[left][1]
            else:
                limit, ties, right = made_right, True, self.halves[right][0]

    def split(self, text: str) -> list[str]:
        """The pieces of a text with no run of spaces, from the table of last tokens."""
        last: list[str | None] = [None] * len(text)
        together, known = self.together, -1
        for end, (piece, back) in self.automaton.iter(text):
            if end == known:
                continue
            before = end - back - 1
            if before < 0 or together[last[before] or text[before], piece]:
                last[end], known = piece, end
        out, end = [], len(text) - 1
        while end >= 0:
            piece = last[end] or text[end]  # a character the vocabulary lacks stands alone
            out.append(piece)
            end -= len(piece)
        out.reverse()
        return out

    def piece_ids(self, pieces: list[str]) -> bytes:
        """Packed ids of pieces; a character the vocabulary lacks becomes its UTF-8 bytes."""
        try:
            return b"".join([self.packed[p] for p in pieces])
        except KeyError:
            spelt = ([self.ids[p]] if p in self.ids else [self.byte_ids[b] for b in p.encode()] for p in pieces)
            return np.array([*chain.from_iterable(spelt)], np.int32).tobytes()

    def word(self, word: str) -> bytes:
        """Packed ids of a word with the space before it.

        Words that differ only in a last comma or full stop, or in what stands in the lines after them, are encoded once.
        """
        if self.line_end and "\n" in word:
            first, *others = word.split("\n")
            return self.line_end.join([self.words[first], *map(self.line_starts.__getitem__, others)])
        if len(word) > 1 and word[-1] in ",." and word[-2] not in ",." and word[-2:] not in self.inside:
            return self.words[word[:-1]] + self.packed[word[-1]]
        return self.piece_ids(self.split(SPACE + word))

    def run(self, n: int) -> bytes:
        """Packed ids of n spaces that no word has taken: the leftmost piece grows for as long as the vocabulary allows."""
        done: list[int] = []
        while n:
            size, n = 1, n - 1
            while True:
                if done and done[-1] + size in self.runs:
                    size += done.pop()
                elif n and size + 1 in self.runs:
                    size, n = size + 1, n - 1
                else:
                    break
            done.append(size)
        return b"".join([self.packed[SPACE * size] for size in done])

    def encode(self, text: str | None) -> np.ndarray:
        """Ids of a whole text and the end id; a null text counts as empty."""
        if not text:
            return np.frombuffer(self.end, np.int32)
        words = text.replace(SPACE, " ").split(" ")
        if "" not in words:
            parts = map(self.words.__getitem__, words)
        else:
            parts, spaces, space = [], 0, self.packed[SPACE]
            for word in words:
                if not word:
                    spaces += 1
                    continue
                ids = self.words[word]
                if spaces and ids.startswith(space):
                    spaces, ids = spaces + 1, ids[len(space) :]
                parts += [self.run(spaces), ids]
                spaces = 0
            parts.append(self.run(spaces))
        return np.frombuffer(b"".join([*parts, self.end]), np.int32)

    def decode(self, ids: np.ndarray | None) -> str | None:
        """The text of ids: pieces joined, byte ids read as UTF-8, without the space put before the first word."""
        if ids is None:
            return None
        if self.plain[ids].all():
            return "".join(self.texts[ids].tolist()).removeprefix(" ")
        parts, data = [], bytearray()
        for i in ids.tolist():
            if i in self.bytes:
                data.append(self.bytes[i])
                continue
            parts += [utf8(data), self.pieces[i]]
            data = bytearray()
        first = next((i for i in ids.tolist() if self.pieces[i]), self.end_id)
        text = "".join([*parts, utf8(data)])
        return text.removeprefix(" ") if self.plain[first] else text


def utf8(data: bytearray) -> str:
    """Bytes as text; each byte that is no part of a character becomes U+FFFD."""
    try:
        return data.decode()
    except UnicodeDecodeError as error:
        return data[: error.start].decode() + "�" + utf8(data[error.start + 1 :])


@lru_cache(maxsize=1)
def codec(model: bytes, cached_words: int) -> Codec:
    """One codec for each Python worker, which keeps the words it has seen."""
    return Codec(model, cached_words)


def coded(text: Column, model: bytes, cached_words: int = CACHED_WORDS) -> Column:
    """Struct column of the ``ids`` of whole texts, each ended by the end id, and the text ``decoded`` from them."""

    @F.pandas_udf("ids array<int>, decoded string")
    def code(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        own = codec(model, cached_words)
        for texts in batches:
            ids = [own.encode(x) for x in texts]
            yield pd.DataFrame({"ids": pd.Series(ids, dtype=object), "decoded": pd.Series(map(own.decode, ids), dtype=object)})

    return code(text)


def encode_documents(docs: DataFrame, model: bytes, cached_words: int = CACHED_WORDS) -> DataFrame:
    """``docs`` with the columns ``ids`` and ``decoded`` for ``text``; columns of those names are replaced.

    Null and empty texts give the end id alone, which decodes to an empty text. There is no shuffle: each task encodes
    its own rows, and a task that is lost is simply run again.
    """
    docs = in_small_batches(docs).drop("ids", "decoded")
    return docs.withColumn("_coded", coded(F.col("text"), model, cached_words)).select(*docs.columns, "_coded.ids", "_coded.decoded")
