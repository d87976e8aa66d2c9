"""Pack tokenised documents into training sequences without padding or mixing documents.

Every document's token ids (text plus one end token) are cut into full sequences of
``max_len`` and a remainder cut at its binary digits: 1,300 ids become pieces of 1024,
256, 16 and 4. Each piece is a sequence of its own, so no sequence crosses documents and
every length is a power of two. Training draws batches from one length at a time; the
``bucket`` column (log2 of the length) is the key to group by or to partition a written
table by. The work is one narrow pass over the table: no shuffle, no shared state.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

#: Characters that Python's ``str.split`` takes for white space and tokenizers do not.
_NOT_SPACE = re.compile("[\x1c-\x1f]")
#: The letters before this one are Latin, with their accents in one piece.
_FIRST_OTHER_LETTER = "ɐ"
#: Marks after a word that no rule joins to it.
_MARKS = "!\"#$%&()*+,-./:;=?@[]^_`{}~"


class PlainWords:
    """Token ids of lower-case Latin words, many at once.

    The vocabulary is handed to a merger that works on bytes and takes a tenth of the tokenizer's
    time a word, since it needs no rules for text. A zero byte stands for the mark of a
    word's end and joins the letter before it first.
    """

    def __init__(self, tokenizer) -> None:
        to_text = ByteLevel(add_prefix_space=False, use_regex=False)
        byte_of = {"": b""}
        for letter in map(chr, range(1, ord(_FIRST_OTHER_LETTER))):
            byte_of.update(zip(to_text.pre_tokenize_str(letter)[0][0], (bytes([b]) for b in letter.encode())))
        tokens = {}
        for token, i in tokenizer.get_vocab().items():
            body = token.removesuffix("</w>")
            if all(c in byte_of for c in body):
                tokens[b"".join(map(byte_of.get, body)) + b"\0" * (body != token)] = i
        single, ends = len(tokenizer.get_vocab()) + 512, 0
        ranks = {bytes([b]): single + b for b in range(256)}
        self.ids = np.zeros(single + 256, dtype="<u4")
        self.ends = np.zeros(single + 256, dtype=bool)
        for token, i in tokens.items():
            if len(token) == 2 and token[1] == 0:
                ranks[token], ends = ends, ends + 1
            elif len(token) > 1:
                ranks[token] = 512 + i
            self.ids[ranks[token]] = i
            self.ends[ranks[token]] = token[-1] == 0
        self.merger = tiktoken.Encoding("words", pat_str=r"[^\x00]*\x00", mergeable_ranks=ranks, special_tokens={})

    def encode(self, words: list[str]) -> Iterator[bytes]:
        """The ids of each word, as bytes."""
        ranks = np.array(self.merger.encode_ordinary("\0".join([*words, ""])), dtype=np.int64)
        data, start = self.ids[ranks].tobytes(), 0
        for end in (4 * (np.flatnonzero(self.ends[ranks]) + 1)).tolist():
            yield data[start:end]
            start = end


class WordIds:
    """Token ids of texts, one white-space word at a time, with a bounded memory.

    For tokenizers that drop white space and never merge across it, a text's ids are the
    ids of its words in order. Words repeat, so their ids are kept (little-endian
    unsigned 32-bit, as bytes) and encoding a known word is one dictionary lookup.
    """

    def __init__(self, tokenizer_json: str, capacity: int = 400_000) -> None:
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.capacity = capacity
        self.known: dict[str, bytes] = {}
        self.plain = PlainWords(self.tokenizer)

    def _encode(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4")

    def learn(self, words: set[str]) -> None:
        """Encode new words: a plain lower-case word once, other forms and end marks from it."""
        if len(self.known) > self.capacity:
            # Words met first are the frequent ones.
            self.known = dict(islice(self.known.items(), self.capacity // 2))
        known, plain, odd, later = self.known, set(), set(), []
        for word in words.difference(known):
            stem = word.rstrip(_MARKS)
            body = stem.lower()
            if body.isalpha() and max(body) < _FIRST_OTHER_LETTER:
                mark = word[len(stem) :]
                plain.add(body)
                if mark:
                    odd.add(mark)
                if body != word:
                    later.append((word, body, mark))
            else:
                odd.add(word)
        for word in odd.difference(known):
            known[word] = self._encode(word).tobytes()
        new = list(plain.difference(known))
        if new:
            known.update(zip(new, self.plain.encode(new)))
        for word, body, mark in later:
            known[word] = known[body] + known[mark] if mark else known[body]

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """The ids of each text, as bytes."""
        split = [None if _NOT_SPACE.search(text) else text.split() for text in texts]
        self.learn(set().union(*filter(None, split)))
        for text, words in zip(texts, split):
            yield self._encode(text).tobytes() if words is None else b"".join(map(self.known.__getitem__, words))


@lru_cache(maxsize=1)
def word_ids(tokenizer_json: str) -> WordIds:
    """The worker process's encoder, so that its later tasks know the words of earlier ones."""
    return WordIds(tokenizer_json)


def cut_lengths(n: int, max_len: int) -> list[int]:
    """Lengths of a document's pieces: full sequences, then the binary digits of the rest."""
    full, rest = divmod(n, max_len)
    return [max_len] * full + [1 << b for b in range(rest.bit_length() - 1, -1, -1) if rest >> b & 1]


def pack_power_of_two(
    docs: DataFrame,
    tokenizer_json: str,
    max_len: int = 2048,
    end_id: int = 1,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Cut every document into power-of-two sequences of at most ``max_len`` tokens.

    ``tokenizer_json`` is the content of a ``tokenizers`` file whose model marks word ends
    with ``</w>`` and drops white space; ``max_len`` must be a power of two. Returns one row
    per sequence: the id column, ``start`` (ids of the document before it), ``length``,
    ``doc_tokens``, ``bucket``, ``ids`` (little-endian unsigned 32-bit, binary),
    ``sequence_id`` and ``offset`` (always 0: a sequence holds one piece).

    A null or empty text has the end token alone, one sequence of length 1. Repeated rows
    and null ids are packed like others; an empty table gives an empty result.
    """
    if max_len < 1 or max_len & (max_len - 1):
        raise ValueError("max_len must be a power of two")
    tokenizer = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    id_type = docs.schema[id_col].dataType
    schema = T.StructType(
        [
            T.StructField("doc", id_type),
            T.StructField("start", T.LongType()),
            T.StructField("length", T.LongType()),
            T.StructField("doc_tokens", T.LongType()),
            T.StructField("ids", T.BinaryType()),
        ]
    )
    end = np.array([end_id], dtype="<u4").tobytes()

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_ids(tokenizer.value)
        for whole in batches:
            for at in range(0, whole.num_rows, 400):
                batch = whole.slice(at, 400)
                texts = [t or "" for t in batch.column(1).to_pylist()]
                row, start, length, total, ids = [], [], [], [], []
                for i, data in enumerate(words.encode(texts)):
                    data += end
                    n, done = len(data) // 4, 0
                    for piece in cut_lengths(n, max_len):
                        row.append(i)
                        start.append(done)
                        length.append(piece)
                        total.append(n)
                        ids.append(data[4 * done : 4 * (done + piece)])
                        done += piece
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).take(pa.array(row, pa.int64())),
                        pa.array(start, pa.int64()),
                        pa.array(length, pa.int64()),
                        pa.array(total, pa.int64()),
                        pa.array(ids, pa.binary()),
                    ],
                    names=schema.names,
                )

    cut = docs.select(F.col(id_col).alias("doc"), F.col(text_col).cast("string").alias("text")).mapInArrow(pieces, schema)
    return cut.select(
        F.col("doc").alias(id_col),
        "start",
        "length",
        "doc_tokens",
        F.round(F.log2("length")).cast("int").alias("bucket"),
        "ids",
        F.monotonically_increasing_id().alias("sequence_id"),
        F.lit(0).cast("bigint").alias("offset"),
    )
