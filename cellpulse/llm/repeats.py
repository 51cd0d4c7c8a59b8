"""Remove passages that an earlier document already has.

Passages are found by merging sorted suffixes. A suffix begins at an anchor: of
the 16-byte strings in a window of 50 bytes, the one with the smallest hash. A
window's anchor depends on its bytes alone, so equal windows have equal anchors,
and one suffix in about eighteen stands for all. Suffixes whose first 16 bytes
occur in one document only are left out by their hashes beforehand.

Each task sorts its suffixes, folds equal ones together and writes them
front-coded: how many bytes a suffix shares with the one before it, and the
rest. A loser tree merges these runs and carries the shared lengths along, so
bytes known to be equal are never compared again. The merged order, with its
shared lengths, tells which suffixes have an anchor in common and which are
equal altogether; only different suffixes of one anchor are then compared window
by window.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellpulse.llm.shared_codes import MIX, mixed, shared_codes
from cellpulse.llm.texts import id_and_text, map_columns, table

#: Bytes in a window; shorter repeats stay.
WINDOW = 50
#: Bytes of an anchor.
ANCHOR = 16
#: Windows looked at together in a long text; positions within must fit 24 bits.
STRETCH = 1 << 20

#: A suffix: its bytes from the anchor on, followed by those before the anchor, and how many those are.
Suffix = tuple[bytes, int]


def anchors(raw: bytes) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Anchors of all windows: hash, position, and the first and last window that each stands for."""
    for base in range(0, len(raw) - WINDOW + 1, STRETCH):
        part = raw[base:base + STRETCH + WINDOW - 1]
        eight = np.empty(len(part) - 7, np.uint64)
        for k in range(8):
            usable = (len(part) - k) // 8
            eight[k::8] = np.frombuffer(part, "<u8", usable, k)
        hashes = mixed(eight[:-8] * MIX + mixed(eight[8:]))
        low = np.uint64((1 << 24) - 1)
        least = (hashes & ~low) | np.arange(len(hashes), dtype=np.uint64)
        span = 1
        while 2 * span <= WINDOW - ANCHOR + 1:
            least = np.minimum(least[:-span], least[span:])
            span *= 2
        rest = WINDOW - ANCHOR + 1 - span
        least = np.minimum(least[:len(least) - rest], least[rest:])
        place = (least & low).astype(np.int64)
        first = np.flatnonzero(np.r_[True, place[1:] != place[:-1]])
        last = np.r_[first[1:], len(place)] - 1
        yield hashes[place[first]], place[first] + base, first + base, last + base


def anchor_codes(text: str) -> tuple[bytes, list[tuple[int, int, np.ndarray]]]:
    raw = text.encode()
    found = [a[0] for a in anchors(raw)]
    return xxhash.xxh3_128_digest(raw), [(0, 0, np.unique(np.concatenate(found)))] if found else []


def common(a: bytes, b: bytes, known: int) -> int:
    """Length of the common prefix; the first ``known`` bytes are known to be equal."""
    n = min(len(a), len(b))
    differing = int.from_bytes(a[known:n], "big") ^ int.from_bytes(b[known:n], "big")
    return n - (differing.bit_length() + 7) // 8


def front_coded(keys: list[bytes]) -> tuple[bytes, bytes, bytes]:
    """Sorted keys as shared lengths, lengths of the rests (a byte each) and the rests."""
    shared, before = [], b""
    for key in keys:
        shared.append(common(before, key, 0))
        before = key
    rests = [key[n:] for key, n in zip(keys, shared)]
    return bytes(shared), bytes(map(len, rests)), b"".join(rests)


def decoded(shared: bytes, lengths: bytes, rests: bytes) -> Iterator[tuple[bytes, int]]:
    """Keys of a front-coded run, each with the length shared with the one before."""
    key, at = b"", 0
    for same, length in zip(shared, lengths):
        key = key[:same] + rests[at:at + length]
        at += length
        yield key, same


def merged(runs: list[Iterator[tuple[bytes, int]]]) -> Iterator[tuple[int, int]]:
    """Merge sorted runs: run number and length shared with the key before, in key order.

    Each inner node of the tree holds the loser of its match and what it shares
    with the winner, which is the key put out next. Of two keys, the one that
    shares more with the last key put out is smaller; only on a tie are bytes
    compared, from there on.
    """
    size = 1 << max(0, len(runs) - 1).bit_length()
    done = (b"", -1)
    heads = [next(run, done) for run in runs] + [done] * (size - len(runs))
    keys, shared = [k for k, _ in heads], [min(s, 0) for _, s in heads]

    def match(a: int, b: int) -> tuple[int, int]:
        if shared[a] != shared[b]:
            return (a, b) if shared[a] > shared[b] else (b, a)
        if shared[a] < 0:
            return a, b
        same = common(keys[a], keys[b], shared[a])
        a, b = (a, b) if keys[a][same:same + 1] <= keys[b][same:same + 1] else (b, a)
        shared[b] = same
        return a, b

    losers, winners = [0] * size, [0] * size + list(range(size))
    for node in range(size - 1, 0, -1):
        winners[node], losers[node] = match(winners[2 * node], winners[2 * node + 1])
    winner = winners[1] if size > 1 else 0
    while shared[winner] >= 0:
        yield winner, shared[winner]
        keys[winner], shared[winner] = next(runs[winner], done)
        node = (winner + size) // 2
        while node:
            winner, losers[node] = match(winner, losers[node])
            node //= 2


def suffix_runs(docs: DataFrame, buckets: int) -> DataFrame:
    """Sorted, front-coded runs of the suffixes at anchors in ``codes``, by bucket of their anchor."""
    schema = ("bucket int, shared binary, lengths binary, rests binary, before binary, "
              "owners array<int>, ids array<long>, anchors array<long>")

    def rows(ids: list, texts: list, codes: list) -> Iterator[tuple]:
        runs: dict[int, dict[Suffix, list[tuple[int, int]]]] = defaultdict(lambda: defaultdict(list))
        for doc_id, text, wanted in zip(ids, texts, codes):
            raw, wanted = text.encode(), np.array(wanted, np.int64).astype(np.uint32)
            for hashes, *places in anchors(raw):
                hit = np.isin(hashes.astype(np.uint32), wanted)
                bucket = (((hashes[hit] >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)).tolist()
                for b, anchor, first, last in zip(bucket, *(p[hit].tolist() for p in places)):
                    key = raw[anchor:last + WINDOW] + raw[first:anchor]
                    runs[b][key, anchor - first].append((doc_id, anchor))
        for bucket, suffixes in runs.items():
            order = sorted(suffixes)
            owners = [suffixes[s] for s in order]
            yield (bucket, *front_coded([key for key, _ in order]), bytes([before for _, before in order]),
                   [len(o) for o in owners], [i for o in owners for i, _ in o], [a for o in owners for _, a in o])

    return map_columns(docs.select("doc_id", "text", "codes"), schema, rows)


def repeated_spans(suffixes: list[tuple[Suffix, list[tuple[int, int]]]]) -> Iterator[tuple[int, int, int]]:
    """(doc_id, start, end) of bytes that repeat a smaller document, for suffixes of one anchor."""
    folded: dict[Suffix, list[tuple[int, int]]] = {}
    for suffix, owners in suffixes:
        folded.setdefault(suffix, []).extend(owners)
    smallest = {suffix: min(owners)[0] for suffix, owners in folded.items()}
    windows: dict[tuple[int, bytes], int] = {}
    parts = {}
    for (key, before), doc_id in smallest.items():
        ahead = len(key) - before
        text = key[ahead:] + key[:ahead]
        parts[key, before] = own = [(at - before, text[at:at + WINDOW]) for at in range(len(text) - WINDOW + 1)]
        if len(folded) > 1:
            for window in own:
                if windows.get(window, doc_id) >= doc_id:
                    windows[window] = doc_id
    for suffix, owners in folded.items():
        own, least = parts[suffix], smallest[suffix]
        # All windows hold the anchor, so what they cover together has no gap.
        earlier = [at for at, text in own if windows.get((at, text), least) < least]
        for doc_id, anchor in owners:
            if doc_id > least:
                yield doc_id, anchor + own[0][0], anchor + own[-1][0] + WINDOW
            elif earlier:
                yield doc_id, anchor + earlier[0], anchor + earlier[-1] + WINDOW


def merge_bucket(runs: pa.Table) -> pa.Table:
    """Merge the runs of a bucket and give the repeated spans, per document."""
    rows = runs.to_pylist()
    ends = [np.cumsum(r["owners"]).tolist() for r in rows]
    at = [0] * len(rows)
    spans: dict[int, list[tuple[int, int]]] = defaultdict(list)
    group: list[tuple[Suffix, list[tuple[int, int]]]] = []
    # The tree yields where a key comes from; keys are kept alongside.
    current = [b""] * len(rows)

    def remembered(run: int) -> Iterator[tuple[bytes, int]]:
        for key, same in decoded(*(rows[run][c] for c in ("shared", "lengths", "rests"))):
            current[run] = key
            yield key, same

    def close() -> None:
        if len(group) > 1 or len(group[0][1]) > 1 if group else False:
            for doc_id, start, end in repeated_spans(group):
                spans[doc_id].append((start, end))
        group.clear()

    for run, same in merged([remembered(r) for r in range(len(rows))]):
        if same < ANCHOR:
            close()
        row, nth = rows[run], at[run]
        begin, end = ends[run][nth] - row["owners"][nth], ends[run][nth]
        group.append(((current[run], row["before"][nth]), list(zip(row["ids"][begin:end], row["anchors"][begin:end]))))
        at[run] += 1
    close()
    return pa.table({"doc_id": pa.array(spans, pa.int64()),
                     "spans": pa.array([[{"start": a, "end": b} for a, b in s] for s in spans.values()],
                                       pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))})


def united(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Sorted spans, touching ones joined."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def find_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and ``repeated``: byte spans that repeat a document with a smaller id.

    A byte is repeated if a 50-byte string over it also starts in a document with
    a smaller ``doc_id``. Texts count as UTF-8 and as they were given, null as
    empty; repeats within a text, or in rows with the same id, do not count. A
    null id counts as larger than every other.
    """
    last = (1 << 63) - 1
    docs = id_and_text(docs).withColumn("doc_id", F.coalesce("doc_id", F.lit(last)))
    digests = docs.where(F.octet_length("text") >= WINDOW).select("doc_id", F.sha2("text", 256).alias("digest"))
    firsts = digests.groupBy("digest").agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("size"))
    copies = (digests.join(firsts.where("size > 1"), "digest").where("doc_id > first")
              .select("doc_id", F.lit(True).alias("copy")).distinct())
    buckets = max(16, docs.count() // 500)
    codes = (shared_codes(docs, anchor_codes).join(copies, "doc_id", "left_anti")
             .groupBy("doc_id").agg(F.collect_list("code").alias("codes")))
    spans = (suffix_runs(docs.join(codes.hint("shuffle_hash"), "doc_id"), buckets).groupBy("bucket")
             .applyInArrow(merge_bucket, "doc_id long, spans array<struct<start: long, end: long>>")
             .groupBy("doc_id").agg(F.flatten(F.collect_list("spans")).alias("spans")))
    whole = F.array(F.struct(F.lit(0).cast("long").alias("start"), F.octet_length("text").cast("long").alias("end")))
    return (docs.join(spans.unionByName(copies.select("doc_id", F.lit(None).cast(spans.schema["spans"].dataType)
                                                      .alias("spans"))).withColumn("found", F.lit(True)),
                      "doc_id", "left")
            .select(F.nullif("doc_id", F.lit(last)).alias("doc_id"), "text",
                    F.when(F.col("found") & F.col("spans").isNull(), whole).otherwise(F.col("spans")).alias("repeated")))


def without_repeats(docs: DataFrame) -> DataFrame:
    """What stays of each text: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept`` (binary)."""
    def rows(ids: list, texts: list, spans: list) -> Iterator[tuple]:
        for doc_id, text, repeated in zip(ids, texts, spans):
            raw, at, kept = text.encode(), 0, []
            gone = united([(s["start"], s["end"]) for s in repeated or ()])
            for start, end in gone:
                kept.append(raw[at:start])
                at = end
            yield doc_id, len(raw), sum(b - a for a, b in gone), len(gone), b"".join([*kept, raw[at:]])

    return map_columns(find_repeats(docs), "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary", rows)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """All ``documents`` without the passages of earlier ones, the rest as a digest."""
    return (without_repeats(table(spark, folder, "documents"))
            .withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept"))
