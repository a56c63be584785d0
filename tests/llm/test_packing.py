import os
import random
import zlib

import numpy as np
from tokenizers import Tokenizer

from quayside.llm.packing import pack, pack_documents, sequence_ids, written
from tests.llm.rows import ODD_TEXTS, documents, prose

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_every_token_is_packed_once(spark):
    rng = random.Random(8)
    texts = [*ODD_TEXTS, *(prose(rng, rng.randint(1, 60)) + ".\nIt's, so." for _ in range(40)), prose(rng, 900)]
    docs = documents(spark, texts)
    packed = written(pack_documents(docs, PATH, tokens=256), "packed")
    tokenizer = Tokenizer.from_file(PATH)
    ids = {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1] for i, t in enumerate(texts)}
    rows = packed.collect()
    pieces = {(r["doc_id"], r["piece"]): r for r in rows}
    assert len(pieces) == len(rows) == sum(-(-len(v) // 256) for v in ids.values())
    for (doc, piece), r in pieces.items():
        part = ids[doc][256 * piece : 256 * (piece + 1)]
        assert (r["start"], r["length"]) == (256 * piece, len(part))
        assert r["ids_crc32"] == zlib.crc32(np.array(part, "<u4").tobytes())
    sequences = {}
    for r in rows:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"], r["doc_id"], r["piece"]))
    for places in sequences.values():
        ends = [sum(p[:2]) for p in sorted(places)]
        assert [p[0] for p in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= 256
    assert len(sequences) <= 1.05 * sum(map(len, ids.values())) / 256 + 1
    for r in sequence_ids(docs, packed, PATH, tokens=256).collect():
        want = [i for _, _, d, p in sorted(sequences[r["sequence_id"]]) for i in ids[d][256 * p : 256 * (p + 1)]]
        assert np.frombuffer(r["ids"], "<u4").tolist() == want


def test_groups_and_empty_tables(spark):
    pieces = spark.range(500).selectExpr("id as doc_id", "1 + id % 100 as length")
    rows = pack(pieces, tokens=100, group_pieces=120).collect()
    assert len(rows) == 500 and {r["doc_id"] for r in rows} == set(range(500))
    fill = {}
    for r in rows:
        fill[r["sequence_id"]] = fill.get(r["sequence_id"], 0) + r["length"]
    assert max(fill.values()) <= 100
    assert len(fill) <= 253 + 5 * 5  # the pieces fill 253; five groups may each leave a few open
    assert pack_documents(documents(spark, []), PATH).count() == 0
