"""Packing of tokenised documents into fixed-length training sequences.

**Tokens.** Each document's ids end with one id of their own. Documents longer
than a sequence are cut into whole sequences and a rest; no other is cut.

**Packing** follows the sum-of-squares rule: a piece goes where it makes the
sum, over all gap sizes g, of (open sequences with g free tokens)² smallest,
a new sequence being one of the choices. That keeps the open gaps varied, so
that later pieces find one that they fill. Pieces come longest first. The rule
runs on groups of pieces that a hash deals out, each small enough for one task
and all with the same mix of lengths. A group leaves a few sequences' worth of
tokens free, so the number of groups hardly matters.

Null and empty texts give one piece with the end id alone. Repeated rows are
packed like any other. An empty table gives no pieces.
"""

import math
import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType
from tokenizers import Tokenizer

from quayside.llm.texts import byte_column, read_documents, written

SEQUENCE_TOKENS = 4_096
END_ID = 1
#: Pieces that one task packs at a time.
GROUP_PIECES = 200_000
#: Words whose ids a worker remembers before it starts anew (about 200 MB).
REMEMBERED_WORDS = 1_000_000


class WordTokenizer:
    """Ids of whole texts, for tokenizers that ignore white space and case and
    keep letters and punctuation in separate tokens.

    With these a text's ids are those of its white-space-separated words in
    turn, so each distinct word is tokenised once and remembered. A comma or
    full stop after a letter is a token of its own.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        self.known: dict[bytes, bytes] = {}

    def _tokenize(self, new: list[bytes]) -> None:
        for at in range(0, len(new), 5_000):
            part = [w.decode("utf-8", "replace") for w in new[at : at + 5_000]]
            found = self.tokenizer.encode(" ".join(part), add_special_tokens=False)
            ids = np.array(found.ids, "<u4")
            starts = np.cumsum([0] + [len(w) + 1 for w in part])
            edges = np.searchsorted(np.array([o[0] for o in found.offsets], np.int64), starts).tolist()
            self.known.update((w, ids[a:b].tobytes()) for w, a, b in zip(new[at : at + 5_000], edges, edges[1:]))

    def _learn(self, new: list[bytes]) -> None:
        ended = {w for w in new if w[-1] in b",." and w[-2:-1].isalpha()}
        rest = {b",", b".", *(w[:-1] if w in ended else w for w in new)}
        self._tokenize([w for w in rest if w not in self.known])
        self.known.update((w, self.known[w[:-1]] + self.known[w[-1:]]) for w in ended)

    def encode(self, text: bytes) -> bytes:
        """The text's ids as little-endian unsigned 32-bit numbers."""
        words = (text if b"<|" in text else text.lower()).split()  # special tokens do have a case
        distinct = set(words)
        new = [w for w in distinct if w not in self.known]
        if len(self.known) + len(new) > REMEMBERED_WORDS:
            self.known, new = {}, list(distinct)
        if new:
            self._learn(new)
        return b"".join(map(self.known.__getitem__, words))


def sum_of_squares(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """The number of the sequence that each piece goes to, longest piece first."""
    taken = np.empty(len(lengths), np.int64)
    by_gap: list[list[int]] = [[] for _ in range(capacity)]
    count = np.zeros(capacity)  # of open sequences per gap; gap 0 counts as none open, at half a step less
    count[0] = -0.5
    sequences = 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[i])
        best, least = 0, count[capacity - size] + 0.5 if size < capacity else -np.inf
        if size < capacity:
            change = np.where(count[size:] > 0, count[: capacity - size] - count[size:] + 1, np.inf)
            at = int(change.argmin())
            if change[at] <= least:
                best = size + at
        if best:
            taken[i] = by_gap[best].pop()
            count[best] -= 1
        else:
            taken[i], best = sequences, capacity
            sequences += 1
        if best > size:
            by_gap[best - size].append(int(taken[i]))
            count[best - size] += 1
    return taken


def token_pieces(
    docs: DataFrame, tokenizer_path: str, tokens: int = SEQUENCE_TOKENS, end_id: int = END_ID, with_ids: bool = False
) -> DataFrame:
    """Each document's token ids in pieces of at most ``tokens``: their place, length and checksum.

    ``with_ids`` adds the ids themselves, as little-endian unsigned 32-bit numbers.
    The tokenizer's file is read here and sent to the tasks, so executors need no copy.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    end, width = end_id.to_bytes(4, "little"), 4 * tokens
    names = ["doc_id", "piece", "start", "length", "ids_crc32", *["ids"] * with_ids]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(definition.value)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), byte_column(batch, "text")):
                ids = tokenizer.encode(text) + end
                for piece, at in enumerate(range(0, len(ids), width)):
                    part = ids[at : at + width]
                    rows.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part), *[part] * with_ids))
            if rows:
                kinds = [batch.schema.field("doc_id").type, pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, piece int, start long, length long, ids_crc32 long" + ", ids binary" * with_ids
    return docs.select("doc_id", "text").mapInArrow(run, schema)


@lru_cache(maxsize=1)
def _tokenizer(definition: str) -> WordTokenizer:
    """One tokenizer per worker, so that the words it knows serve all its tasks."""
    return WordTokenizer(definition)


def pack(pieces: DataFrame, tokens: int = SEQUENCE_TOKENS, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """The pieces with the sequence each goes to (``sequence_id``) and its ``offset`` there.

    ``pieces`` has a column ``length``, at most ``tokens``. It is read twice, so pass a written table.
    """
    groups = max(1, math.ceil(pieces.count() / group_pieces))

    def run(group: pd.DataFrame) -> pd.DataFrame:
        number = group.pop("pack_group").iloc[0]
        sequence = sum_of_squares(group["length"].to_numpy(), tokens)
        group["sequence_id"] = (int(number) << 32) + sequence
        group["offset"] = group.groupby("sequence_id")["length"].cumsum() - group["length"]
        return group

    schema = StructType([*pieces.schema.fields, StructField("sequence_id", LongType()), StructField("offset", LongType())])
    dealt = F.pmod(F.xxhash64(*pieces.columns), F.lit(groups)).cast("int")
    return pieces.withColumn("pack_group", dealt).groupBy("pack_group").applyInPandas(run, schema)


def pack_documents(docs: DataFrame, tokenizer_path: str, tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Where every piece of every document goes. The documents are tokenised once."""
    return pack(written(token_pieces(docs, tokenizer_path, tokens), "token_pieces"), tokens)


def sequence_ids(docs: DataFrame, packed: DataFrame, tokenizer_path: str, tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """The finished sequences: ``(sequence_id, ids)``, the ids of a sequence's pieces in their order."""
    key = ["doc_id", "piece", "ids_crc32"]
    ids = token_pieces(docs, tokenizer_path, tokens, with_ids=True).select(*key, "ids").dropDuplicates(key)
    same = [ids[k].eqNullSafe(packed[k]) for k in key]
    rows = packed.join(ids, same).groupBy("sequence_id").agg(F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("p"))
    return rows.select("sequence_id", F.expr("aggregate(p, X'', (all, x) -> concat(all, x.ids))").alias("ids"))


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents in sequences of 4,096 tokens; the tokenizer's folder is named by TOKENIZER_DIR."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(read_documents(spark, base_dir), path)
