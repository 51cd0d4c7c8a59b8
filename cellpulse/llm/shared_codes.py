"""Find 64-bit codes that several texts have in common."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cellpulse.llm.texts import map_columns

MIX = np.uint64(0x9E3779B97F4A7C15)
#: What is sent along for each set of codes.
KEY = np.dtype([("doc_id", np.int64), ("digest", np.uint32), ("spare", np.int32), ("asks", np.int32),
                ("wide", np.uint8)])
CodesOf = Callable[[str], tuple[bytes, list[tuple[int, int, np.ndarray]]]]


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly; different values stay different."""
    values = (values ^ (values >> np.uint64(31))) * MIX
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(32))


def shared_codes(docs: DataFrame, codes_of: CodesOf) -> DataFrame:
    """Codes that different texts share: ``doc_id``, ``wide``, ``code``, ``owners``, ``spare``, ``asks``.

    ``codes_of`` gives for a text a digest, equal for texts that count as copies,
    and one or two sets of distinct codes, each with two numbers that come back, less
    the size of the set, as ``spare`` and ``asks``; ``wide`` marks the second set. The lower
    half of ``code`` is that of the code given. Codes that only copies share are
    left out, and of copies in the same few hundred rows only the one with the
    smallest ``doc_id`` is looked at, whatever the order of rows.

    Codes travel packed: a row holds those of a few hundred texts that fall into
    one range, and a range is read by one task. Half of each code's bits and the
    range are compared, so about one in some thousand codes may be taken for
    shared that is not.
    """
    # Ranges grow in number with the table, so that one holds the codes of about four thousand texts.
    ranges = max(16, docs.count() // 4000)

    def pack(ids: list, texts: list) -> Iterator[tuple]:
        keys, codes, least, distinct = [], [], {}, []
        for doc_id, text in zip(ids, texts):
            digest, own_sets = codes_of(text)
            if digest not in least:
                distinct.append((digest, own_sets))
            least[digest] = min(doc_id, least.get(digest, doc_id))
        for digest, own_sets in distinct:
            doc_id = least[digest]
            for wide, (needed, alone, own) in enumerate(own_sets):
                keys.append((doc_id, int.from_bytes(digest[:4], "little"), needed - len(own), alone - len(own), wide))
                codes.append(own)
        if not keys:
            return
        table = np.array(keys, KEY)
        owner = np.repeat(np.arange(len(keys), dtype=np.uint16), [len(c) for c in codes])
        flat = np.concatenate(codes)
        bucket = (((flat >> np.uint64(32)) * np.uint64(ranges)) >> np.uint64(32)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        for part in np.split(order, np.flatnonzero(np.diff(bucket[order])) + 1):
            used, local = np.unique(owner[part], return_inverse=True)
            yield (int(bucket[part[0]]), flat[part].astype(np.uint32).tobytes(), local.astype(np.uint16).tobytes(),
                   *(table[used][f].tobytes() for f in KEY.names))

    def unpack(rows: pa.Table) -> pa.Table:
        def joined(name: str, kind: np.dtype) -> np.ndarray:
            return np.concatenate([np.frombuffer(c, kind) for c in rows[name].to_pylist()])

        codes = joined("code", np.uint32)
        keys = {name: joined(name, KEY[name]) for name in KEY.names}
        firsts = np.cumsum([0] + [len(w) for w in rows["wide"].to_pylist()])
        owner = np.concatenate([np.frombuffer(o, np.uint16).astype(np.int32) + np.int32(f)
                                for o, f in zip(rows["owner"].to_pylist(), firsts)])
        order = np.argsort(codes, kind="stable")
        codes, owner = codes[order], owner[order]
        starts = np.flatnonzero(np.r_[True, codes[1:] != codes[:-1]])
        counts = np.diff(np.r_[starts, len(codes)])
        digests = keys["digest"][owner]
        differ = np.minimum.reduceat(digests, starts) != np.maximum.reduceat(digests, starts)
        shared = np.repeat(differ, counts)
        kept = owner[shared]
        return pa.table({"doc_id": keys["doc_id"][kept], "wide": keys["wide"][kept].astype(bool),
                         "code": codes[shared].astype(np.int64) | np.int64(rows["bucket"][0].as_py() << 32),
                         "owners": np.repeat(counts, counts)[shared].astype(np.int32), **{f: keys[f][kept] for f in ("spare", "asks")}})

    packed = "bucket int, code binary, owner binary, " + ", ".join(f"{name} binary" for name in KEY.names)
    return (map_columns(docs, packed, pack).groupBy("bucket")
            .applyInArrow(unpack, "doc_id long, wide boolean, code long, owners int, spare int, asks int"))
