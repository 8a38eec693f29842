"""Shared helpers: staged tables, Arrow batch sizes and a fast exact tokenizer."""

from __future__ import annotations

import hashlib
import os
import re
from array import array
from unicodedata import is_normalized

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arrears.session import configure, fresh_folder

#: Python workers get batches of at most this many rows and bytes, so that a run
#: of very long documents still fits beside the JVM heap.
BATCH_ROWS, BATCH_BYTES = 1000, 16 << 20

#: White space to Python's ``str.split`` but ordinary characters to the
#: tokenizer's pattern; a text holding one is encoded in one piece.
ODD_SPACE = re.compile("[\x1c-\x1f]")

#: The one letter whose lower case depends on its neighbours.
SIGMA = "\u03a3"


def text_session(spark: SparkSession) -> SparkSession:
    """Apply the library's SQL settings and keep Arrow batches of texts small."""
    configure(spark)
    # Small side tables are known before the join, so that texts need not be shuffled to meet them.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "10m")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    return spark


def stage(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a new folder below the shared one and read it back.

    The written table survives lost executors and cuts the plan's lineage.
    """
    spark = df.sparkSession
    path = fresh_folder(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


#: Rows of a side table that may be sent to every task.
MOST_SENT = 1_000_000


def sent_if_small(df: DataFrame, purpose: str) -> DataFrame:
    """Store a narrow side table, and mark it for broadcast only if its counted rows are few.

    Joining it then leaves a table of texts where it lies; a larger side table is
    joined by a shuffle.
    """
    stored = stage(df, purpose)
    return F.broadcast(stored) if stored.count() <= MOST_SENT else stored


class WordIds(dict):
    """Word -> its token ids as little-endian 32-bit bytes, computed when first asked for.

    Most words are letters with at most a comma or full stop behind them; those
    go straight to the vocabulary's merge rules. The tokenizer lower-cases letter
    by letter, so a word with a capital sigma takes the general way.
    """

    def __init__(self, tokenizer, spelling):
        super().__init__()
        self.tokenizer, self._spelling = tokenizer, spelling
        self._merges = tokenizer.model.tokenize
        self._letters: dict[str, str] = {}
        self.chars = 0

    def general(self, text: str) -> bytes:
        """Ids of any text, by the whole tokenizer."""
        return array("I", self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids).tobytes()

    def _letters_only(self, word: str) -> bytes:
        if not word.isascii():
            for c in set(word).difference(self._letters):
                self._letters[c] = self._spelling.pre_tokenize_str(c)[0][0]
            word = "".join(map(self._letters.__getitem__, word))
        return array("I", [t.id for t in self._merges(word)]).tobytes()

    def __missing__(self, word: str) -> bytes:
        low = word.lower()
        if low.isalpha():
            plain = low.isascii() or is_normalized("NFC", low) and SIGMA not in word
            ids = self[low] if plain and low != word else self._letters_only(low) if plain else self.general(word)
        elif low[-1] in ".," and low[:-1].isalpha() and (low.isascii() or SIGMA not in word):
            ids = self[low[:-1]] + self[low[-1]]
        else:
            ids = self.general(word)
        self.chars += len(word)
        self[word] = ids
        return ids


class WordEncoder:
    """Token ids of whole texts, equal to the tokenizer's own, computed per word.

    For vocabularies that lower-case, drop white space, split letters from
    punctuation and spell words in the byte alphabet: a text's ids are then the
    ids of its white-space-separated words in a row. Words' ids are remembered;
    memory is bounded by ``most_chars`` remembered characters.
    """

    def __init__(self, spec: str, most_chars: int = 12_000_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer, pre_tokenizers

        self._parts = Tokenizer.from_str(spec), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self._most = most_chars
        self._ids = WordIds(*self._parts)
        probe = "One Étude, two\n2nd words' ends."
        if self.encode(probe) != self._ids.general(probe):
            raise ValueError("this vocabulary does not encode texts word by word")

    def encode(self, text: str | None) -> bytes:
        """Ids of a whole text as little-endian unsigned 32-bit integers; none for NULL."""
        if not text:
            return b""
        if ODD_SPACE.search(text):
            return self._ids.general(text)
        if self._ids.chars > self._most:
            self._ids = WordIds(*self._parts)
        return b"".join(map(self._ids.__getitem__, text.split()))


_ENCODERS: dict[str, WordEncoder] = {}


def encoder_for(spec: str) -> WordEncoder:
    """One encoder per vocabulary and worker process, kept warm between tasks."""
    key = hashlib.md5(spec.encode()).hexdigest()
    if key not in _ENCODERS:
        _ENCODERS[key] = WordEncoder(spec)
    return _ENCODERS[key]


def release_memory(encoders: bool = True) -> None:
    """Give back what this worker process keeps of earlier tasks: unused Arrow buffers and, if wanted, the encoders' words.

    Worker processes live as long as their executor, so what one step keeps is
    missing in the next.
    """
    if encoders:
        _ENCODERS.clear()
    pa.default_memory_pool().release_unused()


def read_vocabulary(path: str) -> str:
    """The tokenizer file's JSON, read once where the job starts and shipped to the workers."""
    with open(path, encoding="utf-8") as f:
        return f.read()
