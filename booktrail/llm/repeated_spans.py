"""Passages of 50 bytes or more that an earlier document already has, by suffix arrays.

Every 50-byte string has an anchor: the least hash among its 16-byte pieces. Equal
strings have equal anchors, so strings that can match meet by anchor. Neighbouring
strings mostly have the same anchor; such a run is handled as one piece of text.

First, anchors are exchanged with a hash of their run's text. Equal runs are one
from here on, that of the smallest doc_id. Only where different runs share an
anchor is their text sent on. There, shards of bounded size get a suffix array by
Larsson-Sadakane refinement and the lengths of common prefixes by Kasai's method;
strings of different shards are matched by binary search in their sorted order.

Rows are packed into arrays, column after column, a few hundred rows to a record.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from booktrail.llm.arrays import BYTE_VALUES, Block, Hasher, blocks, mix
from booktrail.session import checkpoint_dir

LENGTH = 50
PIECE = 16
WINDOW = LENGTH - PIECE + 1
LONGEST_RUN = 64
BUCKETS = 4096
SHARD_BYTES = 4_000_000
NO_ID = 2**63 - 1

# The upper half of a doc_id or start is mostly zero; apart, it takes no room once compressed.
RUN = np.dtype([("anchor", "<u4"), ("same", "<u4"), ("doc", "<u4"), ("doc_top", "<i4"), ("tag", "<u4"), ("start", "<u2"), ("start_top", "<u2"), ("count", "<u1")])
TEXT = np.dtype([("row", "<i8"), ("doc", "<i8"), ("start", "<i4"), ("count", "<u1")])


def _runs(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring 50-byte strings with one anchor: text, start in the block, number of strings, anchor."""
    n = len(block.data) - LENGTH + 1
    if n <= 0:
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),)
    at = np.arange(len(block.data) - PIECE + 1)
    least = Hasher(BYTE_VALUES[block.data])(at, at + PIECE)
    width = 1
    while 2 * width <= WINDOW:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    rest = WINDOW - width
    anchor = np.minimum(least[:len(least) - rest], least[rest:])[:n]
    text = np.repeat(np.arange(len(block)), np.diff(block.at))
    whole = text[:n] == text[LENGTH - 1:]  # strings that lie within one text
    new = np.append(True, (anchor[1:] != anchor[:-1]) | (text[1:n] != text[:n - 1]) | (whole[1:] != whole[:-1]))
    first = np.flatnonzero(new)
    # long runs, as in periodic text, are cut at places that depend on the run alone
    size = np.diff(np.append(first, n))
    parts = -(-size // LONGEST_RUN)
    part = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    start = np.repeat(first, parts) + part * LONGEST_RUN
    count = np.minimum(np.repeat(size, parts) - part * LONGEST_RUN, LONGEST_RUN)
    inside = whole[start]
    return text[start][inside], start[inside], count[inside], anchor[start][inside]


def _packed(bucket: np.ndarray, rows: np.ndarray, texts: list[bytes] | None = None) -> pa.RecordBatch:
    order = np.argsort(bucket, kind="stable")
    found, first = np.unique(bucket[order], return_index=True)
    cuts = [*first.tolist(), len(order)]
    rows = rows[order]
    own = {name: np.ascontiguousarray(rows[name]) for name in rows.dtype.names}
    cols = [pa.array(found.astype(np.int32)),
            pa.array([b"".join(own[name][a:b].tobytes() for name in own) for a, b in zip(cuts[:-1], cuts[1:], strict=True)], pa.binary())]
    names = ["bucket", "rows"]
    if texts is not None:
        cols.append(pa.array([b"".join(texts[i] for i in order[a:b]) for a, b in zip(cuts[:-1], cuts[1:], strict=True)], pa.binary()))
        names.append("texts")
    return pa.RecordBatch.from_arrays(cols, names=names)


def _unpacked(records: list[bytes], kind: np.dtype) -> np.ndarray:
    out = np.zeros(sum(map(len, records)) // kind.itemsize, dtype=kind)
    at = 0
    for record in records:
        n, place = len(record) // kind.itemsize, 0
        for name in kind.names:
            out[name][at:at + n] = np.frombuffer(record, dtype=kind[name], count=n, offset=place)
            place += n * kind[name].itemsize
        at += n
    return out


def _bucket(anchor: np.ndarray) -> np.ndarray:
    return (mix(anchor) >> np.uint64(52)).astype(np.int64)


def _send_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        doc, tag = batch.column(0).to_numpy(), batch.column(1).to_numpy()
        buckets, found = [], []
        for block in blocks(batch.column(2)):
            text, start, count, anchor = _runs(block)
            rows = np.zeros(len(text), dtype=RUN)
            rows["anchor"], rows["count"] = anchor & np.uint64(0xFFFFFFFF), count
            rows["same"] = Hasher(BYTE_VALUES[block.data])(start, start + count + LENGTH - 1) >> np.uint64(32)
            own = doc[block.first + text]
            rows["doc"], rows["doc_top"], rows["tag"] = own & 0xFFFFFFFF, own >> 32, tag[block.first + text]
            start = start - block.at[text]
            rows["start"], rows["start_top"] = start & 0xFFFF, start >> 16
            buckets.append(_bucket(anchor))
            found.append(rows)
        if found:
            yield _packed(np.concatenate(buckets), np.concatenate(found))


def _by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple]]:
    """The records of some whole buckets, up to about half a shard at a time.

    A bucket's rows follow each other.
    """
    now, held, size = None, [], 0
    for batch in batches:
        for bucket, *record in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if bucket != now:
                if size >= SHARD_BYTES // 2:
                    yield held
                    held, size = [], 0
                now = bucket
            held.append((bucket, *record))
            size += len(record[-1])
    if held:
        yield held


def _shared_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of the runs that share an anchor: copies of an earlier document's run, and those to be compared.

    A copy is given as a negative number.
    """
    for held in _by_bucket(batches):
        rows = _unpacked([r for _, r in held], RUN)
        bucket = np.repeat([b for b, _ in held], [len(r) // RUN.itemsize for _, r in held])
        doc = rows["doc_top"].astype(np.int64) << 32 | rows["doc"]
        anchor = bucket.astype(np.int64) << 32 | rows["anchor"]
        text = rows["same"].astype(np.int64) << 8 | rows["count"]
        once = np.argsort(anchor, kind="stable")
        same = anchor[once][1:] == anchor[once][:-1]
        once = once[np.append(False, same) | np.append(same, False)]
        once = once[np.lexsort((doc[once], text[once], anchor[once]))]
        if not len(once):
            continue
        rows, doc, anchor, text = rows[once], doc[once], anchor[once], text[once]
        new_anchor = np.append(True, anchor[1:] != anchor[:-1])
        new_text = new_anchor | np.append(True, text[1:] != text[:-1])
        least = doc[np.maximum.accumulate(np.where(new_text, np.arange(len(doc)), 0))]
        group = np.cumsum(new_anchor) - 1
        several = np.bincount(group, weights=new_text)[group] > 1
        copy = doc > least
        run = ((rows["start_top"].astype(np.int64) << 16 | rows["start"]) << 8) | rows["count"]
        keep = copy | several
        yield pa.RecordBatch.from_arrays([pa.array(doc[keep]), pa.array(rows["tag"][keep].astype(np.int64)), pa.array(np.where(copy, -run - 1, run)[keep])],
                                         names=["doc", "tag", "run"])


def _send_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The text of each run to be compared: its strings overlap, so a run of n has n + 49 bytes."""
    for batch in batches:
        found, texts, anchors = [], [], []
        for row, doc, text, runs in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            data = text.encode()
            rows = np.zeros(len(runs), dtype=TEXT)
            runs = np.sort(np.array(runs, dtype=np.int64))
            rows["row"], rows["doc"], rows["start"], rows["count"] = row, doc, runs >> 8, runs & 255
            hashes = Hasher(BYTE_VALUES[np.frombuffer(data, dtype=np.uint8)])
            at = rows["start"].astype(np.int64)[:, None] + np.arange(WINDOW)[None, :]
            anchors.append(hashes(at, at + PIECE).min(axis=1))
            found.append(rows)
            texts += [data[a:a + n + LENGTH - 1] for a, n in zip(rows["start"].tolist(), rows["count"].tolist(), strict=True)]
        if found:
            yield _packed(_bucket(np.concatenate(anchors)), np.concatenate(found), texts)


def suffix_array(data: np.ndarray, end: np.ndarray, depth: int) -> np.ndarray:
    """Order of all suffixes of texts laid end to end; a suffix stops where its text does.

    data holds values from 1 to 255, end the end of each position's text, depth
    the longest text's length. Larsson-Sadakane: after sorting by eight bytes,
    only groups of equal rank are sorted on, by the rank of what follows them.
    """
    n = len(data)
    left = end - np.arange(n)
    key = np.zeros(n, dtype=np.uint64)
    for k in range(8):
        byte = np.zeros(n, dtype=np.uint64)
        byte[:n - k] = data[k:]
        byte[left <= k] = 0
        key = key << np.uint64(8) | byte
    order = np.argsort(key, kind="stable")
    sorted_key = key[order]
    new = np.append(True, sorted_key[1:] != sorted_key[:-1])
    rank = np.zeros(n + 1, dtype=np.int64)
    rank[order] = np.maximum.accumulate(np.where(new, np.arange(1, n + 1), 0))
    h = 8
    while h < depth:
        alone = new & np.append(new[1:], True)
        open_ = np.flatnonzero(~alone)
        if not len(open_):
            break
        suffix = order[open_]
        after = np.where(left[suffix] > h, rank[np.minimum(suffix + h, n)], 0)
        key = rank[suffix] << 32 | after
        inner = np.argsort(key, kind="stable")
        order[open_] = suffix[inner]
        key = key[inner]
        fresh = np.append(True, key[1:] != key[:-1])
        new[open_] = fresh
        rank[order[open_]] = np.maximum.accumulate(np.where(fresh, open_ + 1, 0))
        h *= 2
    return order


def common_prefixes(data: np.ndarray, begin: np.ndarray, end: np.ndarray, order: np.ndarray, most: int) -> np.ndarray:
    """For each position, the bytes (up to `most`) its suffix shares with the one before it in order.

    Kasai: the next suffix of a text shares at least one byte less than this one
    did. All texts are walked through side by side.
    """
    n = len(data)
    before = np.full(n, -1)
    before[order[1:]] = order[:-1]
    out = np.zeros(n, dtype=np.int64)
    stop = np.repeat(end, end - begin)
    shared = np.zeros(len(begin), dtype=np.int64)
    for step in range(int((end - begin).max())):
        texts = np.flatnonzero(begin + step < end)
        i = begin[texts] + step
        j = before[i]
        h = np.where(j >= 0, np.maximum(shared[texts] - 1, 0), 0)
        going = np.flatnonzero(j >= 0)
        while len(going):
            a, b = i[going] + h[going], j[going] + h[going]
            ok = (h[going] < most) & (a < stop[i[going]]) & (b < stop[j[going]])
            ok[ok] = data[a[ok]] == data[b[ok]]
            going = going[ok]
            h[going] += 1
        shared[texts] = h
        out[i] = h
    return out


def _strings(texts: list[bytes], docs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """One shard: its different 50-byte strings in order, the least doc of each, and which string starts where."""
    data = np.frombuffer(b"".join(texts), dtype=np.uint8) + np.uint8(1)  # 255 is no byte of UTF-8
    sizes = np.array([len(t) for t in texts])
    end = np.cumsum(sizes)
    order = suffix_array(data, np.repeat(end, sizes), int(sizes.max()))
    shared = common_prefixes(data, end - sizes, end, order, LENGTH)
    owner = np.repeat(np.arange(len(texts)), sizes)
    full = end[owner[order]] - order >= LENGTH
    order = order[full]
    # suffixes shorter than 50 bytes never stand between two that share 50
    new = np.append(True, shared[order[1:]] < LENGTH)
    first = np.flatnonzero(new)
    place = np.full(len(data), -1)
    place[order] = np.cumsum(new) - 1
    window = data[order[first][:, None] + np.arange(LENGTH)]
    return np.ascontiguousarray(window).view(f"S{LENGTH}").ravel(), np.minimum.reduceat(docs[owner[order]], first), place


def earlier_copies(rows: np.ndarray, texts: list[bytes], shard_bytes: int = SHARD_BYTES) -> Iterator[tuple[int, int, int]]:
    """(row, start, end) of the bytes to remove for all runs of a bucket."""
    number: dict[bytes, int] = {}
    which = np.array([number.setdefault(t, len(number)) for t in texts])
    different = list(number)
    least = np.full(len(different), np.iinfo(np.int64).max)
    np.minimum.at(least, which, rows["doc"])
    shards, now, size = [], [], 0
    for k, text in enumerate(different):
        now.append(k)
        size += len(text)
        if size >= shard_bytes or k == len(different) - 1:
            shards.append((now, *_strings([different[i] for i in now], least[now])))
            now, size = [], 0
    for a, (_, strings, first, _) in enumerate(shards):
        for _, others, other_first, _ in shards[a + 1:]:
            at = np.minimum(np.searchsorted(others, strings), len(others) - 1)
            same = np.flatnonzero(others[at] == strings)
            first[same] = np.minimum(first[same], other_first[at[same]])
            other_first[at[same]] = first[same]
    # a later pair may have lowered what an earlier pair compared: go back once
    for a in range(len(shards) - 1, -1, -1):
        for b in range(a - 1, -1, -1):
            at = np.minimum(np.searchsorted(shards[a][1], shards[b][1]), len(shards[a][1]) - 1)
            same = np.flatnonzero(shards[a][1][at] == shards[b][1])
            shards[b][2][same] = np.minimum(shards[b][2][same], shards[a][2][at[same]])
    length = np.array([len(t) - LENGTH + 1 for t in different])
    begin = np.cumsum(length) - length
    earliest = np.zeros(length.sum(), dtype=np.int64)
    for members, _, first, place in shards:
        earliest[begin[members[0]]:begin[members[-1]] + length[members[-1]]] = first[place[place >= 0]]
    n = length[which]
    run = np.repeat(np.arange(len(rows)), n)
    string = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
    gone = earliest[begin[which][run] + string] < rows["doc"][run]
    run, string = run[gone], string[gone]
    first = np.append(True, (run[1:] != run[:-1]) | (string[1:] != string[:-1] + 1))[:len(run)]
    last = np.append(first[1:], True)[:len(run)]
    start = rows["start"].astype(np.int64)
    yield from zip(rows["row"][run[first]].tolist(), (start[run[first]] + string[first]).tolist(),
                   (start[run[last]] + string[last] + LENGTH).tolist(), strict=True)


def _match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for held in _by_bucket(batches):
        rows = _unpacked([r for _, r, _ in held], TEXT)
        data = b"".join(t for _, _, t in held)
        cuts = np.append(0, np.cumsum(rows["count"].astype(np.int64) + LENGTH - 1)).tolist()
        found = list(earlier_copies(rows, [data[a:b] for a, b in zip(cuts[:-1], cuts[1:], strict=True)]))
        yield pa.RecordBatch.from_arrays([pa.array([r for r, _, _ in found], pa.int64()), pa.array([a << 32 | b for _, a, b in found], pa.int64())],
                                         names=["row", "span"])


def merge(spans: list[int] | None) -> list[tuple[int, int]]:
    """Spans, each start << 32 | end, as maximal runs."""
    out: list[tuple[int, int]] = []
    for span in sorted(spans or ()):
        start, end = span >> 32, span & 0xFFFFFFFF
        if out and start <= out[-1][1]:
            out[-1] = out[-1][0], max(end, out[-1][1])
        else:
            out.append((start, end))
    return out


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text, spans in zip(batch.column(1), batch.column(2), strict=True):
            data, runs = (text.as_py() or "").encode(), merge(spans.as_py())
            kept = hashlib.sha256()
            at = 0
            for start, end in [*runs, (len(data), len(data))]:
                kept.update(data[at:start])
                at = end
            rows.append((len(data), sum(b - a for a, b in runs), len(runs), kept.hexdigest(), [{"start": a, "end": b} for a, b in runs]))
        cols = list(zip(*rows, strict=True)) or [[]] * 5
        types = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))]
        yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, t) for c, t in zip(cols, types, strict=True))],
                                         names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "removed"])


def repeated_spans(docs: DataFrame) -> DataFrame:
    """For each row, the bytes that repeat a document of a smaller doc_id.

    Texts are UTF-8 bytes; a null counts as empty. A byte is removed if it lies in
    a string of 50 bytes that also starts in a document with a smaller doc_id.
    Matches never cross documents, overlaps count, and strings are looked up in
    the whole input. Columns: doc_id, n_bytes, n_removed, n_spans (maximal removed
    runs), kept_sha256 (of the remaining bytes) and removed (the runs, as start and
    end in bytes). Rows of one doc_id never remove each other's text. A row without
    a doc_id counts as later than all others.
    """
    checkpoint_dir(docs.sparkSession)
    doc = F.col("doc_id").cast("long")
    # Both joins below read these same columns, none of them a nullable key, so that Spark shuffles the texts once.
    texts = docs.select(F.coalesce(doc, F.lit(NO_ID)).alias("doc"), F.xxhash64("text").bitwiseAND(F.lit(2**32 - 1)).alias("tag"),
                        F.col("text").cast("string").alias("text"))
    kind, row = "bucket int, rows binary", ["doc", "tag"]
    runs = (texts.where(F.octet_length("text") >= LENGTH).select("doc", "tag", "text").mapInArrow(_send_anchors, kind)
            .repartition("bucket").sortWithinPartitions("bucket").mapInArrow(_shared_anchors, "doc long, tag long, run long")
            .groupBy(row).agg(F.collect_set("run").alias("runs")).checkpoint())
    asked = runs.select(*row, F.filter("runs", lambda r: r >= 0).alias("runs")).where(F.size("runs") > 0)
    copies = runs.select(*row, F.filter("runs", lambda r: r < 0).alias("copies"))
    spans = (texts.join(asked, row).select(F.xxhash64(*row).alias("row"), "doc", "text", "runs")
             .mapInArrow(_send_texts, kind + ", texts binary").repartition("bucket").sortWithinPartitions("bucket")
             .mapInArrow(_match, "row long, span long").groupBy("row").agg(F.collect_set("span").alias("spans")))
    found = (copies.withColumn("row", F.xxhash64(*row)).join(spans, "row", "left")
             .select(*row, F.concat(F.transform("copies", _span), F.coalesce("spans", F.array().cast("array<bigint>"))).alias("spans")))
    return texts.join(found, row, "left").select(F.nullif("doc", F.lit(NO_ID)).alias("doc_id"), "text", "spans").mapInArrow(
        _remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, removed array<struct<start:long,end:long>>")


def _span(copy: Column) -> Column:
    """The bytes of a copied run, from its negative number."""
    run = -copy - 1
    start = F.shiftright(run, 8)
    return F.shiftleft(start, 32) + start + run.bitwiseAND(F.lit(255)) + (LENGTH - 1)
