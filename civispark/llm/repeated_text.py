"""Removal of text that repeats across documents, byte for byte.

Every window of ``WINDOW`` bytes belongs to the smallest hashed 8-byte gram in it.
Neighbouring windows with the same gram form one piece of text, and equal windows
have equal grams, so pieces dealt out by gram bring all copies of a window to one
task without shipping every window. Grams that are common in all texts come last
in that order. A window of nothing but common grams is a piece of its own, dealt
by the hash of all its bytes, so no gram brings more to a task than it can hold.

There, share by share, equal pieces are collapsed first. The windows that different pieces still
share go into an enhanced suffix array. A scan with a stack walks its tree of
common-prefix intervals; an interval whose occurrences differ in the byte to
their left is a maximal repeat, and covers all its occurrences but those in the
document with the smallest id.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civispark.llm import text

WINDOW, GRAM = 50, 8
_WIDE = 2 * WINDOW  # no piece is longer
#: Bytes of text whose pieces are compared at once, and whose spans are applied at once.
BUCKET, PART = 1 << 20, 16 << 20
#: Buckets up to which a bucket is one share of that size; larger texts have buckets of up to so many shares.
BUCKETS, SHARES = 1 << 10, 32
#: Bytes of text whose pieces are packed together.
_GATHER = 32 << 20
_STRETCH = 8 << 20
#: Occurrences that make a gram common; it is in at most 3 MB of pieces below that.
COMMON = 1 << 15
_SPANS = -1
_ZSTD = pa.Codec("zstd", compression_level=6)


def _sums(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Running sums from which ``_hashes`` takes the hash of any stretch."""
    power, inverse = text.powers(len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * power[: len(data)], out=total[1:])
    return total, inverse


def _hashes(sums: tuple[np.ndarray, np.ndarray], start: np.ndarray, stop: np.ndarray) -> np.ndarray:
    return text.mix((sums[0][stop] - sums[0][start]) * sums[1][start])


def _grams(data: np.ndarray) -> np.ndarray:
    """The hash of the gram at each byte."""
    padded = np.concatenate([data, np.zeros(GRAM, np.uint8)])
    gram = np.ndarray(len(data), "<u8", padded, strides=(1,)) * np.uint64(0x9E3779B97F4A7C15)
    gram ^= gram >> np.uint64(32)
    gram *= np.uint64(0xBF58476D1CE4E5B9)
    return gram


def _slot(gram: np.ndarray, slots: int) -> np.ndarray:
    """Places of grams in a table of ``slots``, a power of two."""
    return (gram >> np.uint64(65 - slots.bit_length())).astype(np.int64)


def _occurrences(batches: Iterator[pa.RecordBatch], slots: int, total: int, least: int) -> Iterator[pa.RecordBatch]:
    """Slots and their grams, if these are so many that all ``total`` bytes of text may hold ``least``."""
    counts, length = np.zeros(slots, np.int64), 0
    for whole in batches:
        for batch in _bounded(whole):
            data, _ = text.utf8(batch.column(1))
            for at in range(0, len(data), _STRETCH):
                counts += np.bincount(_slot(_grams(data[at : at + _STRETCH]), slots), minlength=slots)
            length += len(data)
    # tasks that leave a slot out have less than half of ``least`` together
    often = np.flatnonzero((counts > 0) & (counts * (2 * total / least) >= length))
    yield pa.RecordBatch.from_arrays([pa.array(often), pa.array(counts[often])], ["slot", "n"])


def _common(rows: DataFrame, total: int) -> np.ndarray:
    """A table of slots, true for those whose grams are common in ``rows`` (id, text)."""
    slots, least = 1 << max(20, (total >> 13).bit_length()), COMMON
    found = rows.mapInArrow(lambda batches: _occurrences(batches, slots, total, least), "slot long, n long")
    table = np.zeros(slots, bool)
    table[found.groupBy("slot").agg(F.sum("n").alias("n")).where(F.col("n") >= least // 2).toArrow()["slot"].to_numpy()] = True
    return table


def pieces(data: np.ndarray, offsets: np.ndarray, common: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends and hashes of the pieces of all rows, in order; ``common`` is a table of slots."""
    found = []
    for at in range(0, max(1, len(data)), _STRETCH):
        part = data[at : at + _STRETCH + WINDOW - 1]  # each window starts in one stretch
        start, stop, gram = _pieces(part, np.clip(offsets - at, 0, len(part)), common)
        found.append((start + at, stop + at, gram))
    start, stop, gram = map(np.concatenate, zip(*found, strict=True))
    return start, stop, gram


def _pieces(data: np.ndarray, offsets: np.ndarray, common: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``pieces`` of less than 16 MB, as a place has 24 bits."""
    n = len(data) - WINDOW + 1
    if n < 1:
        return (np.zeros(0, np.int64),) * 2 + (np.zeros(0, np.uint64),)
    gram = _grams(data)
    gram = (gram >> np.uint64(1)) | (common[_slot(gram, len(common))].astype(np.uint64) << np.uint64(63))
    low = np.uint64((1 << 24) - 1)
    least = (gram & ~low) | np.arange(len(gram), dtype=np.uint64)  # the leftmost of equal grams
    width, size = WINDOW - GRAM + 1, 1
    while 2 * size <= width:
        least = np.minimum(least[:-size], least[size:])
        size *= 2
    least = np.minimum(least[:n], least[width - size : width - size + n])
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    inside = row[:n] == row[WINDOW - 1 :]
    fresh = np.concatenate([[True], (least[1:] != least[:-1]) | (row[1:n] != row[: n - 1]) | ~inside[:-1]]) & inside
    start = np.flatnonzero(fresh)
    last = np.concatenate([[True], fresh[1:] | ~inside[1:]])
    ends = np.flatnonzero(inside & np.concatenate([last[1:], [True]]))
    stop, key, single = ends + WINDOW, text.mix(least[start] & ~low), least[start] >> np.uint64(63) == 1
    if single.any():
        windows = np.where(single, stop - start - WINDOW + 1, 1)
        piece = np.repeat(np.arange(len(start)), windows)
        start = start[piece] + np.arange(len(piece)) - np.repeat(np.cumsum(windows) - windows, windows)
        single, key = single[piece], key[piece]
        stop = np.where(single, start + WINDOW, stop[piece])
        key[single] = _hashes(_sums(data), start[single], stop[single])
    return start, stop, key


def _joined(start: np.ndarray, stop: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Overlapping and touching spans of a document as one."""
    order = np.lexsort((start, doc))
    doc, start, stop = doc[order], start[order], stop[order]
    if not len(doc):
        return doc, start, stop
    where = np.flatnonzero(np.concatenate([[True], doc[1:] != doc[:-1]]))
    base = np.repeat(np.arange(len(where)), np.diff(np.append(where, len(doc)))) << 40
    reach = np.maximum.accumulate(stop + base)
    first = np.flatnonzero(np.concatenate([[True], start[1:] + base[1:] > reach[:-1]]))
    end = reach[np.append(first[1:], len(doc)) - 1] - base[first]
    return doc[first], start[first], end


def _pack(*arrays: np.ndarray) -> bytes:
    return _ZSTD.compress(b"".join(a.tobytes() for a in arrays), asbytes=True)


def _cut(batches: Iterator[pa.RecordBatch], buckets: int, shares: int, common: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Pieces by bucket; of equal ones, those outside the smallest document are spans already.

    A bucket's pieces are packed for many documents at once, in the order of its
    ``shares``, so that the number of packs grows with the text and no faster.
    """
    held, length = [], 0
    for whole in batches:
        for batch in _bounded(whole):
            data, offsets = text.utf8(batch.column(1))
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            start, stop, gram = pieces(data, offsets, common)
            row = np.searchsorted(offsets, start, "right") - 1
            doc, size = ids[row], stop - start
            same = _hashes(_sums(data), start, stop)
            order = np.lexsort((doc, same))
            least = np.zeros(len(doc), np.int64)
            groups = np.flatnonzero(np.diff(same[order], prepend=~same[order][:1]))
            least[order] = np.repeat(doc[order][groups], np.diff(np.append(groups, len(doc))))
            seen = doc > least
            if seen.any():
                spans = _joined(start[seen] - offsets[row[seen]], stop[seen] - offsets[row[seen]], doc[seen])
                yield _packs([(int(ids[0]) % buckets, _SPANS, [len(spans[0])], _pack(*spans))])
            keep = np.flatnonzero(~seen)
            share = (gram[keep] % np.uint64(buckets * shares)).astype(np.int64)
            held.append((share, doc[keep], (start - offsets[row])[keep], size[keep], start[keep] + length, data))
            length += len(data)
            if length >= _GATHER:
                yield _packs(_by_bucket(held, shares))
                held, length = [], 0
    if held:
        yield _packs(_by_bucket(held, shares))


def _by_bucket(held: list[tuple[np.ndarray, ...]], shares: int) -> Iterator[tuple[int, int, np.ndarray, bytes]]:
    """One pack for each bucket that has pieces."""
    share, doc, start, size, place, data = map(np.concatenate, zip(*held, strict=True))
    order = np.argsort(share, kind="stable")
    bucket = share[order] // shares
    for k in np.split(order, np.flatnonzero(np.diff(bucket)) + 1) if len(order) else []:
        total = int(size[k].sum())
        at = np.repeat(place[k] - (np.cumsum(size[k]) - size[k]), size[k]) + np.arange(total)
        counts = np.bincount(share[k] % shares, minlength=shares)
        yield int(share[k[0]]) // shares, total, counts, _pack(np.diff(doc[k], prepend=0), start[k], size[k].astype(np.uint8), data[at])


def _packs(rows: Iterable[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows, strict=True)) or [()] * 4
    types = (pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.binary())
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["bucket", "size", "n", "body"])


def _bounded(batch: pa.RecordBatch, most: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Parts of a batch with at most ``most`` bytes of text, or one longer text."""
    _, offsets = text.utf8(batch.column(1))
    at = 0
    while at < batch.num_rows:
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + most, "right")) - 1)
        yield batch.slice(at, end - at)
        at = end


def interval_cover(suffixes: np.ndarray, left: np.ndarray, rest: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """Bytes from the start of each suffix that repeat one in a smaller document, or 0.

    ``suffixes`` are rows of bytes, of which ``rest`` count; ``left`` is the byte
    before each, or -1 at the edge of its piece.
    """
    order = np.argsort(np.ascontiguousarray(suffixes).view(f"S{suffixes.shape[1]}").reshape(-1), kind="stable")
    rows, left, rest, owner = suffixes[order], left[order], rest[order], doc[order]
    unequal = rows[1:] != rows[:-1]
    common = np.where(unequal.any(axis=1), unequal.argmax(axis=1), rows.shape[1])
    common = np.minimum(common, np.minimum(rest[1:], rest[:-1])).tolist()
    cover = np.zeros(len(order), np.int64)
    stack: list[tuple[int, int]] = []  # length of the common prefix, and where its interval begins
    for i, length in enumerate([*common, 0]):
        begin = i
        while stack and stack[-1][0] > length:
            prefix, begin = stack.pop()
            before, members = left[begin : i + 1], owner[begin : i + 1]
            if before.min() < 0 or before.min() != before.max():
                later = members > members.min()
                part = cover[begin : i + 1]
                part[later] = np.maximum(part[later], prefix)
        if length >= WINDOW and (not stack or stack[-1][0] < length):
            stack.append((length, begin))
    out = np.zeros_like(cover)
    out[order] = cover
    return out


def _repeats(rows: pd.DataFrame, parts: int) -> pd.DataFrame:
    """Spans of one bucket, by the part of the documents that they belong to."""
    spans, shares = [], defaultdict(list)
    for size, counts, body in zip(rows["size"], rows["n"], rows["body"], strict=True):
        n = int(counts.sum())
        raw = np.frombuffer(_ZSTD.decompress(body, 24 * n if size == _SPANS else 17 * n + size, asbytes=True), np.uint8)
        first, second = raw[: 8 * n].view(np.int64), raw[8 * n : 16 * n].view(np.int64)
        if size == _SPANS:
            spans.append((first, second, raw[16 * n :].view(np.int64)))
            continue
        doc, sizes, data = np.cumsum(first), raw[16 * n : 17 * n].astype(np.int64), raw[17 * n :]
        piece = np.concatenate([[0], np.cumsum(counts)])
        place = np.concatenate([[0], np.cumsum(sizes)])[piece]
        for share in np.flatnonzero(counts).tolist():
            a, b = piece[share : share + 2]
            shares[share].append((doc[a:b], second[a:b], sizes[a:b], data[place[share] : place[share + 1]]))
    while shares:
        _, found = shares.popitem()
        spans += _share_repeats(*map(np.concatenate, zip(*found, strict=True)))
    doc, start, stop = (np.concatenate(x) for x in zip(*spans, strict=True))
    doc, start, stop = _joined(start, stop, doc)
    part = doc % parts
    order = np.argsort(part, kind="stable")
    cuts = np.flatnonzero(np.diff(part[order], prepend=-1))
    body = [(int(part[k[0]]), len(k), _pack(doc[k], start[k], stop[k])) for k in np.split(order, cuts[1:]) if len(k)]
    return pd.DataFrame(body, columns=["part", "n", "body"])


def _share_repeats(doc: np.ndarray, start: np.ndarray, size: np.ndarray, data: np.ndarray) -> list[tuple[np.ndarray, ...]]:
    """Documents, starts and ends of what repeats among pieces, whose bytes follow each other in ``data``."""
    end = np.cumsum(size)
    begin = end - size
    sums = _sums(data)
    same = _hashes(sums, begin, end)
    order = np.lexsort((doc, same))
    group = np.cumsum(np.diff(same[order], prepend=~same[order][:1]) != 0) - 1
    first = order[np.flatnonzero(np.diff(group, prepend=-1))]  # one of each group of equal pieces, in its smallest document
    number = np.zeros(len(doc), np.int64)
    number[order] = group
    copy = doc > doc[first[number]]
    spans = [(doc[copy], start[copy], (start + size)[copy])]

    windows = size[first] - WINDOW + 1
    piece = np.repeat(np.arange(len(first)), windows)
    place = np.repeat(begin[first] - (np.cumsum(windows) - windows), windows) + np.arange(windows.sum())
    hashed = _hashes(sums, place, place + WINDOW)
    del sums
    by = np.argsort(hashed)
    twice = hashed[by][1:] == hashed[by][:-1]
    shared = np.unique(by[np.concatenate([[False], twice]) | np.concatenate([twice, [False]])])
    piece, place = piece[shared], place[shared]
    if len(place):
        rest = end[first[piece]] - place
        padded = np.concatenate([data, np.zeros(_WIDE, np.uint8)])
        suffixes = np.lib.stride_tricks.sliding_window_view(padded, _WIDE)[place]
        suffixes[np.arange(_WIDE) >= rest[:, None]] = 0
        left = np.where(place > begin[first[piece]], data[place - 1].astype(np.int64), -1)
        cover = interval_cover(suffixes, left, rest, doc[first[piece]])
        hit = cover > 0
        found = pd.DataFrame({"group": piece[hit], "from": (place - begin[first[piece]])[hit], "cover": cover[hit]})
        own = np.flatnonzero(~copy & np.isin(number, found["group"]))
        found = found.merge(pd.DataFrame({"group": number[own], "doc": doc[own], "start": start[own]}), on="group")
        begins = (found["start"] + found["from"]).to_numpy()
        spans.append((found["doc"].to_numpy(), begins, begins + found["cover"].to_numpy()))
    return spans


def _parted(batches: Iterator[pa.RecordBatch], parts: int) -> Iterator[pa.RecordBatch]:
    """Whole documents, compressed together by part; ``known`` in a body tells which have an id."""
    for whole in batches:
        for batch in _bounded(whole, PART):
            known = batch.column(0).is_valid().to_numpy(zero_copy_only=False)
            ids = batch.column(0).fill_null(0).to_numpy()
            order = np.argsort(ids % parts, kind="stable")
            part, ids, known = (ids % parts)[order], ids[order], known[order]
            data, offsets = text.utf8(batch.column(1).take(pa.array(order)))
            first = np.flatnonzero(np.diff(part, prepend=-1))
            last = np.append(first[1:], len(part))
            bodies = [_pack(ids[a:b], np.diff(offsets[a : b + 1]), known[a:b], data[offsets[a] : offsets[b]]) for a, b in zip(first, last, strict=True)]
            columns = [pa.array(part[first]), pa.array(offsets[last] - offsets[first]), pa.array(last - first), pa.array(bodies, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["part", "size", "n", "body"])


def _removed(rows: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
    """What stays of each document of a part."""
    raw = [np.frombuffer(_ZSTD.decompress(body, 24 * n, asbytes=True), np.int64).reshape(3, n) for n, body in zip(found["n"], found["body"], strict=True)]
    doc, start, stop = np.concatenate(raw, axis=1) if raw else np.zeros((3, 0), np.int64)
    doc, start, stop = _joined(start, stop, doc)
    out = []
    for size, n, packed in zip(rows["size"], rows["n"], rows["body"], strict=True):
        body = memoryview(_ZSTD.decompress(packed, 17 * n + size, asbytes=True))
        ids, sizes = np.frombuffer(body[: 16 * n], np.int64).reshape(2, n)
        known, ends = np.frombuffer(body[16 * n : 17 * n], bool), 17 * n + np.cumsum(sizes)
        lows, highs = np.searchsorted(doc, ids), np.searchsorted(doc, ids, "right")
        for i, has_id, length, end, low, high in zip(*(x.tolist() for x in (ids, known, sizes, ends, lows, highs)), strict=True):
            document, kept, at, gone = body[end - length : end], hashlib.sha256(), 0, 0
            low = low if has_id else high
            for s, e in zip(start[low:high].tolist(), stop[low:high].tolist(), strict=True):
                kept.update(document[at:s])
                gone += min(e, length) - min(s, length)
                at = e
            kept.update(document[at:])
            out.append((i if has_id else None, length, gone, high - low, kept.hexdigest()))
    return pd.DataFrame(out, columns=["id", "n_bytes", "n_removed", "n_spans", "kept_sha256"]).astype({"id": "Int64"})


def remove_repeats(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(<id_column>, n_bytes, n_removed, n_spans, kept_sha256)``, one row per row of ``documents``.

    A byte goes if a string of 50 bytes that covers it also starts in a document
    with a smaller id. Strings never cross documents. A null text is empty. A row
    without an id loses nothing and counts for no other. Ids should be unique:
    rows that share one do not count against each other, and lose what either does.
    """
    rows = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    total = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shares = min(SHARES, 1 + total // (BUCKET * BUCKETS))
    buckets, parts = 1 + total // (BUCKET * shares), 1 + total // PART
    known = rows.where("id is not null and text is not null")
    common = _common(known, total)
    cut = known.mapInArrow(lambda batches: _cut(batches, buckets, shares, common), "bucket int, size long, n array<long>, body binary")
    spans = cut.groupBy("bucket").applyInPandas(lambda rows: _repeats(rows, parts), "part long, n long, body binary")
    packed = rows.mapInArrow(lambda batches: _parted(batches, parts), "part long, size long, n long, body binary")
    out = packed.groupBy("part").cogroup(spans.groupBy("part")).applyInPandas(_removed, "id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")
    return out.withColumnRenamed("id", id_column)
