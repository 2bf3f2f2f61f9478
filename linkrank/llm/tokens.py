"""Token ids of whole texts, cut into pieces that fit a training sequence."""

from __future__ import annotations

import os
import sys
import zlib
from array import array
from collections.abc import Callable, Iterator
from unicodedata import is_normalized

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

END_OF_TEXT = 1  # id put after every document
CACHE_BYTES = 200_000_000  # memory for the encoded words that one Python worker remembers
ENTRY_BYTES = 100  # what the dictionary itself takes for a word
LARGEST_ENTRY = 1_000  # bytes; longer words, such as unspaced passages, rarely recur and are not kept

_encoders: dict[tuple[int, str], Callable[[str], bytes]] = {}


class _ByteCharacters(dict):
    """How the tokenizer spells each character for its vocabulary."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.split = tokenizer.pre_tokenizer.pre_tokenize_str

    def __missing__(self, character: int) -> str:
        self[character] = spelled = "".join(part for part, _ in self.split(chr(character)))
        return spelled


class _Words(dict):
    """Encoded words, filled on first use.

    Plain lower-case words go straight to the vocabulary, which costs a quarter
    of a full call; words with marks or capitals are put together from them.
    Each shortcut is taken only if it gives the tokenizer's own ids on samples.
    """

    def __init__(self, tokenizer: Tokenizer, dtype: str):
        super().__init__()
        self.held = 0  # bytes
        self.tokenizer = tokenizer
        self.code = {2: "H", 4: "I"}[np.dtype(dtype).itemsize]
        self.spelled = _ByteCharacters(tokenizer)
        samples = ("a", "the", "tionble", "été", "straße", "ñandú", "слово", "数据")
        self.lower = all(self.full(w) == self.full(w.title()) == self.full(w.lower()) for w in samples if w != "straße")
        self.direct = self.lower and all(self.full(w) == self.known(w) for w in samples)
        self.marks = "".join(m for m in ".,;:!?" if all(self.full(w + m) == self.full(w) + self.full(m) for w in samples))

    def full(self, word: str) -> list[int]:
        return self.tokenizer.encode(word, add_special_tokens=False).ids

    def known(self, word: str) -> list[int]:
        return [t.id for t in self.tokenizer.model.tokenize(word.translate(self.spelled))]

    def __missing__(self, word: str) -> bytes:
        letters = word.rstrip(self.marks)
        if letters != word and letters.isalpha() and letters.lower().isalpha():  # a capital may hide a mark
            ids = self[letters] + self[word[len(letters) :]]
        elif self.direct and word.isalpha() and word.lower().isalpha() and is_normalized("NFC", word):
            lowered = "".join(map(str.lower, word))
            ids = self[lowered] if lowered != word else array(self.code, self.known(word)).tobytes()
        else:
            ids = array(self.code, self.full(word)).tobytes()
        size = sys.getsizeof(word) + sys.getsizeof(ids) + ENTRY_BYTES
        if size <= LARGEST_ENTRY:
            if self.held + size > CACHE_BYTES:
                self.clear()
                self.held = 0
            self[word] = ids
            self.held += size
        return ids


def text_encoder(definition: str, dtype: str = "<u4") -> Callable[[str], bytes]:
    """A function from a text to the bytes of its token ids.

    Where the tokenizer drops white space, a text's ids are those of its words
    in turn, so each word is encoded once and then looked up.  Other tokenizers
    encode whole texts.
    """
    key = (hash(definition), dtype)
    if key not in _encoders:
        tokenizer = Tokenizer.from_str(definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()

        def ids(text: str) -> list[int]:
            return tokenizer.encode(text, add_special_tokens=False).ids

        if ids("a b \n c") == ids("a") + ids("b") + ids("c"):
            words = _Words(tokenizer, dtype)
            _encoders[key] = lambda text: b"".join(map(words.__getitem__, text.replace("\n", " ").split(" ")))
        else:
            _encoders[key] = lambda text: np.array(ids(text), dtype=dtype).tobytes()
    return _encoders[key]


def read_tokenizer(spark, path: str | None = None) -> str:
    """The JSON definition of a tokenizer, by default ``word_bpe_49k.json`` in ``$TOKENIZER_DIR``.

    The driver reads it and sends it to the executors, which need no file.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()


def token_counts(docs: DataFrame, text_col: str, tokenizer_path: str | None = None) -> Column:
    """The number of token ids of each whole text of ``docs``; none for a null or empty one."""
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(read_tokenizer(spark, tokenizer_path))

    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        encode = text_encoder(shared.value)
        return pd.Series([len(encode(text or "")) // 4 for text in texts], dtype="int64")

    return count(F.col(text_col))


def token_pieces(
    docs: DataFrame, id_col: str, text_col: str, capacity: int, tokenizer_path: str | None = None, with_ids: bool = False
) -> DataFrame:
    """Tokenise every text, end it with ``END_OF_TEXT`` and cut it every ``capacity`` ids.

    Returns ``id, piece, start, length`` with ``ids_crc32``, or with the ids
    themselves (``ids``, little-endian, two bytes each where the vocabulary
    allows, else four).  Only documents longer than ``capacity`` have more than
    one piece.  A null or empty text is the end id alone.
    """
    spark = docs.sparkSession
    definition = read_tokenizer(spark, tokenizer_path)
    width = 2 if with_ids and Tokenizer.from_str(definition).get_vocab_size() <= 1 << 16 else 4
    dtype = f"<u{width}"
    shared = spark.sparkContext.broadcast(definition)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = text_encoder(shared.value, dtype)
        end = np.array([END_OF_TEXT], dtype=dtype).tobytes()
        step = capacity * width
        for batch in batches:
            rows, pieces, starts, lengths, last = [], [], [], [], []
            for row, text in enumerate(batch.column(1)):
                ids = encode(text.as_py() or "") + end
                for at in range(0, len(ids), step):
                    part = ids[at : at + step]
                    rows.append(row)
                    pieces.append(at // step)
                    starts.append(at // width)
                    lengths.append(len(part) // width)
                    last.append(part if with_ids else zlib.crc32(part))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(pa.array(rows, pa.int64())),
                    pa.array(pieces, pa.int32()),
                    pa.array(starts, pa.int64()),
                    pa.array(lengths, pa.int64()),
                    pa.array(last, pa.binary() if with_ids else pa.int64()),
                ],
                ["id", "piece", "start", "length", "ids" if with_ids else "ids_crc32"],
            )

    id_type = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col), F.col(text_col)).mapInArrow(
        run, f"id {id_type}, piece int, start long, length long, " + ("ids binary" if with_ids else "ids_crc32 long")
    )
