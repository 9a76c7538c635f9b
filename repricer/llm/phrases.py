"""Phrases whose words go together more often than apart, counted exactly in one pass.

Phrases travel as 64-bit hashes. Each task counts those of a few megabytes of text at a time,
sorts them and sends them on in packets, one for each range of hashes. In a packet only the
distances between neighbours are kept, some seven bytes a phrase with its count. So what is
shuffled grows with the text, however many phrases turn out to be frequent, and each range
is added up on its own.

A second pass looks up the words of the phrases that are frequent. Each is counted together with
the label of one piece of text that holds it, one of 256, so that few tasks give the same words.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from repricer.llm.shingles import BYTE, PLACES, mix, powers
from repricer.llm.staging import staged

SUPPORT = 30
LONGEST = 4
SHARD = 32 << 20  # bytes of text whose phrases are added up at once
MEMORY = 256 << 20  # bytes of arrays in a task that counts phrases
ARRAYS = 20  # bytes of arrays for each byte of text counted at once
CHUNK = 1 << 18  # bytes of text cut into words at once, with some eighty bytes of arrays each
MAP_PART = 1 << 15  # bits in one row of a bitmap, as Spark's bitmap functions have it
PROBES = (0, 17, 34)  # where in a hash its three places in a bitmap start

BREAKS = re.compile(rb"[.,;:!?\n-\r]")
IS_BREAK = np.array([bool(BREAKS.match(bytes([b]))) for b in range(256)])
IS_LETTER = ~IS_BREAK & ~np.isin(np.arange(256), [0x20, 0x09])

LABELS = mix(np.arange(256, dtype="u8"))


def chunks(text: bytes, size: int = CHUNK) -> Iterator[bytes]:
    """The text in parts that end where a piece ends, so that no phrase is cut."""
    at = 0
    while at < len(text):
        found = BREAKS.search(text, at + size)
        end = found.end() if found else len(text)
        yield text[at:end]
        at = end


def chunk_words(text: bytes) -> tuple[np.ndarray, ...]:
    """Each word's hash (A-Z like a-z), the number of its piece, its start and its end."""
    data = np.frombuffer(text, "u1")
    letter = IS_LETTER[data]
    edges = np.diff(np.concatenate([[0], letter.view("i1"), [0]]))
    starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    if not len(starts):
        return (np.empty(0, "u8"), *(np.empty(0, int),) * 3)
    at, lengths = np.flatnonzero(letter), ends - starts
    firsts = np.cumsum(lengths) - lengths
    inside = np.arange(len(at)) - np.repeat(firsts, lengths)
    words = mix(np.add.reduceat(BYTE[data[at]] * powers(int(lengths.max()))[inside], firsts))
    return words, np.cumsum(IS_BREAK[data])[starts], starts, ends


def phrase_hashes(words: np.ndarray, at: np.ndarray, size: int) -> np.ndarray:
    """Hashes of the phrases of ``size`` words that start at the given words."""
    return mix(sum((words[at + j] * PLACES[j] for j in range(size)), np.full(len(at), size, "u8")))


def phrases(
    words: np.ndarray, pieces: np.ndarray, wanted: Callable[[int, np.ndarray], np.ndarray]
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Size, places and hashes of the wanted phrases; only phrases made of wanted ones are looked at."""
    at = np.arange(len(words))
    for size in range(1, LONGEST + 1):
        if size > 1:
            at = at[:-1][np.diff(at) == 1]
            at = at[at + size <= len(words)]
            at = at[pieces[at] == pieces[at + size - 1]]
        hashes = phrase_hashes(words, at, size)
        chosen = wanted(size, hashes)
        at = at[chosen]
        yield size, at, hashes[chosen]


def texts_by_lang(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, bytes]]:
    """Language and joined texts, in chunks."""
    for batch in (whole.slice(at, 1000) for whole in batches for at in range(0, whole.num_rows, 1000)):
        langs = batch.column(0)
        for lang in pc.unique(langs):
            texts = batch.column(1).filter(pc.equal(langs, lang)).cast(pa.binary()).to_pylist()
            for chunk in chunks(b"\n".join(texts)):
                yield lang.as_py(), chunk


def blocks(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[dict[str, tuple[np.ndarray, np.ndarray]]]:
    """The hashed words and piece numbers of each language, for some ``most`` bytes of text at a time."""
    held, size = defaultdict(list), 0

    def joined() -> dict[str, tuple[np.ndarray, np.ndarray]]:
        out = {}
        for lang, parts in held.items():
            # Pieces are numbered from 0 in each chunk.
            ends = np.cumsum([0, *(int(p[-1]) + 1 if len(p) else 0 for _, p in parts)])
            out[lang] = np.concatenate([w for w, _ in parts]), np.concatenate([p + e for (_, p), e in zip(parts, ends)])
        return out

    for lang, chunk in texts_by_lang(batches):
        held[lang].append(chunk_words(chunk)[:2])
        size += len(chunk)
        if size >= most:
            block, held, size = joined(), defaultdict(list), 0
            yield block
    if size:
        yield joined()


def everything(_: int, hashes: np.ndarray) -> np.ndarray:
    return np.ones(len(hashes), bool)


def added_up(hashes: np.ndarray, counts: np.ndarray | None, labels: np.ndarray) -> tuple[np.ndarray, ...]:
    """Each hash once, in order, with its total (one each if there are no counts) and one of its labels."""
    order = np.argsort(hashes)
    hashes = hashes[order]
    first = np.flatnonzero(np.concatenate([[True], hashes[1:] != hashes[:-1]]))
    totals = np.diff(first, append=len(hashes)) if counts is None else np.add.reduceat(counts[order], first, dtype="i8")
    return hashes[first], totals, labels[order[first]]


def packed(hashes: np.ndarray, counts: np.ndarray, labels: np.ndarray) -> bytes:
    """Sorted hashes as distances, with equal bytes of all numbers side by side, which compress best."""
    steps = np.diff(hashes, prepend=np.zeros(1, "u8")).astype("<u8")
    planes = [steps.view("u1").reshape(-1, 8).T, counts.astype("<u4").view("u1").reshape(-1, 4).T, labels.astype("u1")[None]]
    return pa.compress(np.concatenate(planes).tobytes(), codec="zstd", asbytes=True)


def unpacked(packet: bytes, size: int) -> tuple[np.ndarray, ...]:
    """The ``size`` hashes, counts and labels of a packet."""
    planes = np.frombuffer(pa.decompress(packet, 13 * size, codec="zstd"), "u1").reshape(13, size)
    steps = np.ascontiguousarray(planes[:8].T).view("<u8").ravel()
    return np.cumsum(steps, dtype="u8"), np.ascontiguousarray(planes[8:12].T).view("<u4").ravel(), planes[12]


def local_phrases(batches: Iterator[pa.RecordBatch], parts: int, memory: int) -> Iterator[pa.RecordBatch]:
    """All phrases of this task's rows with their counts, in packets for each of ``parts`` ranges of hashes.

    Size 0 stands for all words of a language. ``memory`` is what the arrays may take, in bytes.
    """
    for langs in blocks(batches, memory // ARRAYS):
        for lang, (words, pieces) in langs.items():
            labels = piece_labels(words, pieces)
            yield packets(lang, 0, 1, np.zeros(1, "u8"), np.array([len(words)]), np.zeros(1, "u1"))
            for size, at, hashes in phrases(words, pieces, everything):
                if len(at):
                    # Only longer phrases are looked up again.
                    yield packets(lang, size, parts, *added_up(hashes, None, labels[at] * (size > 1)))


def packets(
    lang: str, size: int, parts: int, hashes: np.ndarray, counts: np.ndarray, labels: np.ndarray
) -> pa.RecordBatch:
    """One row for each range of hashes that has phrases here."""
    ranges = (hashes >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)
    ends = np.searchsorted(ranges, np.arange(parts + 1, dtype="u8"))
    held = np.flatnonzero(np.diff(ends))
    slices = [slice(ends[k], ends[k + 1]) for k in held]
    return pa.RecordBatch.from_arrays(
        [
            pa.repeat(lang, len(held)),
            pa.repeat(pa.scalar(size, pa.int32()), len(held)),
            pa.array(held, pa.int32()),
            pa.array(np.diff(ends)[held], pa.int64()),
            pa.array([packed(hashes[s], counts[s], labels[s]) for s in slices], pa.binary()),
        ],
        names=["lang", "size", "part", "phrases", "packet"],
    )


def frequent(group: pa.Table, support: int) -> pa.Table:
    """The phrases of one range of hashes that occur often enough, from all its packets."""
    found = [unpacked(p.as_py(), n.as_py()) for p, n in zip(group["packet"], group["phrases"], strict=True)]
    hashes, totals, labels = added_up(*map(np.concatenate, zip(*found, strict=True)))
    size = group["size"][0]
    often = (totals >= support) | (size.as_py() == 0)
    return pa.table(
        {
            "lang": pa.repeat(group["lang"][0], int(often.sum())),
            "size": pa.repeat(size, int(often.sum())),
            "hash": hashes[often].view("i8"),
            "n": totals[often],
            "label": labels[often].astype("i4"),
        }
    )


def shared_map(parts: DataFrame, bits: int) -> Broadcast:
    """The parts of a bitmap as one array of ``2**bits`` bits for every task."""
    whole = np.zeros((1 << bits) // MAP_PART * (MAP_PART >> 3), "u1").reshape(-1, MAP_PART >> 3)
    for part, found in parts.collect():
        whole[part] = np.frombuffer(found, "u1")
    return parts.sparkSession.sparkContext.broadcast(whole.ravel())


def map_places(hashes: np.ndarray, bits: int, probe: int) -> np.ndarray:
    return (hashes >> np.uint64(probe) & np.uint64((1 << bits) - 1)).view("i8")


def named_place(hashes: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """A hash for a phrase in a piece with this label."""
    return hashes ^ LABELS[labels]


def named_places(batches: Iterator[pa.RecordBatch], bits: int) -> Iterator[pa.RecordBatch]:
    """Places in the bitmap of phrases in their pieces, by part and bit."""
    for batch in batches:
        hashes = named_place(batch.column(0).to_numpy().view("u8"), batch.column(1).to_numpy())
        places = np.concatenate([map_places(hashes, bits, probe) for probe in PROBES])
        yield pa.RecordBatch.from_arrays([pa.array(places // MAP_PART), pa.array(places % MAP_PART)], names=["part", "bit"])


def in_map(found: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """The indices of hashes with all their places in the bitmap; few are there by accident."""
    bits = len(found).bit_length() + 2
    at = np.arange(len(hashes))
    for probe in PROBES:
        places = map_places(hashes[at], bits, probe)
        at = at[(found[places >> 3] >> (places & 7).astype("u1") & 1).astype(bool)]
    return at


def piece_labels(words: np.ndarray, pieces: np.ndarray) -> np.ndarray:
    """For each word a number below 256 that its piece's words give, wherever the piece stands."""
    if not len(words):
        return np.empty(0, "u1")
    new = np.concatenate([[True], pieces[1:] != pieces[:-1]])
    return (mix(np.add.reduceat(words, np.flatnonzero(new))) >> np.uint64(56)).astype("u1")[np.cumsum(new) - 1]


def spelled(batches: Iterator[pa.RecordBatch], wanted: Broadcast) -> Iterator[pa.RecordBatch]:
    """The words of each wanted phrase, from pieces with the label chosen for it.

    Tasks that hold such pieces give their phrases once each.
    """
    seen = defaultdict(lambda: np.empty(0, "u8"))
    for lang, chunk in texts_by_lang(batches):
        words, pieces, starts, ends = chunk_words(chunk)
        labels = piece_labels(words, pieces)
        for size, at, hashes in phrases(words, pieces, everything):
            if size == 1:
                continue
            here = in_map(wanted.value, named_place(hashes, labels[at]))
            at, hashes = at[here], hashes[here]
            new, first = np.unique(hashes, return_index=True)
            fresh = ~np.isin(new, seen[lang, size], assume_unique=True)
            new, first = new[fresh], at[first[fresh]]
            seen[lang, size] = np.union1d(seen[lang, size], new)
            texts = [b" ".join(chunk[starts[k] : ends[k]] for k in range(i, i + size)).lower() for i in first.tolist()]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.repeat(lang, len(new)),
                    pa.repeat(pa.scalar(size, pa.int32()), len(new)),
                    pa.array(new.view("i8"), pa.int64()),
                    pa.array(texts, pa.binary()).cast(pa.string()),
                ],
                names=["lang", "size", "hash", "phrase"],
            )


def taken_apart(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each phrase with the hashes of both parts of every cut, and of the shorter phrases inside it."""
    for batch in batches:
        cuts, inner = [], []
        for text in batch.column("phrase").to_pylist():
            words = chunk_words(text.encode())[0]
            one = lambda start, end: int(phrase_hashes(words, np.array([start]), end - start).view("i8")[0])
            n = len(words)
            cuts.append([dict(cut=k, first=one(0, k), rest=one(k, n)) for k in range(1, n)])
            inner.append([one(i, i + size) for size in range(2, n) for i in range(n - size + 1)])
        yield pa.RecordBatch.from_arrays(
            [
                *(batch.column(c) for c in ("lang", "hash", "phrase", "a")),
                pa.array(cuts, pa.list_(pa.struct([("cut", pa.int32()), ("first", pa.int64()), ("rest", pa.int64())]))),
                pa.array(inner, pa.list_(pa.int64())),
            ],
            names=["lang", "hash", "phrase", "a", "cuts", "inner"],
        )


def frequent_phrases(docs: DataFrame, support: int, shard: int) -> tuple[DataFrame, DataFrame]:
    """(counts, names): every phrase of one to four words with its exact frequency, and the words of longer ones.

    ``docs`` holds ``lang`` and ``text``. Counts have ``lang``, ``size``, ``hash`` and ``n``;
    size 0 holds all words of a language.
    """
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 1
    parts = -(-total // shard)
    counts = staged(
        docs.mapInArrow(
            lambda rows: local_phrases(rows, parts, MEMORY), "lang string, size int, part int, phrases long, packet binary"
        )
        .repartition(parts * LONGEST, "lang", "size", "part")
        .groupBy("lang", "size", "part")
        .applyInArrow(lambda group: frequent(group, support), "lang string, size int, hash long, n long, label int"),
        "phrases",
    )
    longer = counts.where("size > 1")
    bits = max(20, (16 * longer.count()).bit_length())
    places = longer.select("hash", "label").mapInArrow(lambda rows: named_places(rows, bits), "part long, bit long")
    wanted = shared_map(places.groupBy("part").agg(F.bitmap_construct_agg("bit")), bits)
    names = docs.mapInArrow(lambda part: spelled(part, wanted), "lang string, size int, hash long, phrase string")
    return counts, names.dropDuplicates(["lang", "size", "hash"])


def collocations(
    docs: DataFrame,
    lang_col: str = "lang",
    text_col: str = "text",
    support: int = SUPPORT,
    top: int = 2000,
    shard: int = SHARD,
) -> DataFrame:
    """The phrases of two to four words that hold together best, for each language.

    Texts are cut into pieces at punctuation and line breaks, and these into words at
    spaces and tabs; A-Z count as a-z. A phrase needs ``support`` occurrences. Its
    score is its frequency over that of its two parts, in millionths of the highest
    value, at the cut where that is lowest. A phrase inside a longer one with at least 80%
    of its frequency is left out.

    Returns ``top`` phrases a language by score, frequency (both descending) and phrase:
    ``lang``, ``rank``, ``phrase``, ``a`` (its frequency), ``l`` and ``r`` (its parts'), ``n``
    (all words of the language) and ``score``. A null language is ``und``; null texts have
    no words. Other columns are ignored, and repeated rows count each time. ``shard`` is
    how much text's phrases are added up at once, in bytes; larger ones need more memory.
    """
    docs = docs.select(F.coalesce(lang_col, F.lit("und")).alias("lang"), F.coalesce(text_col, F.lit("")).alias("text"))
    counts, names = frequent_phrases(docs, support, shard)
    parts = staged(
        names.join(counts.select("lang", "size", "hash", F.col("n").alias("a")), ["lang", "size", "hash"])
        .select("lang", "hash", "phrase", "a")
        .mapInArrow(
            taken_apart,
            "lang string, hash long, phrase string, a long, "
            "cuts array<struct<cut: int, first: long, rest: long>>, inner array<long>",
        ),
        "phrases",
    )
    known = counts.where("size > 0").select("lang", "hash", "n")
    covered = (
        parts.select("lang", F.explode("inner").alias("hash"), "a").groupBy("lang", "hash").agg(F.max("a").alias("longer"))
    )
    whole = parts.join(covered, ["lang", "hash"], "left").where(
        "longer is null or cast(longer as decimal(20)) * 100 < cast(a as decimal(20)) * 80"
    )
    cuts = whole.select("lang", "phrase", "a", F.inline("cuts"))
    side = lambda name, n: known.select("lang", F.col("hash").alias(name), F.col("n").alias(n))
    scored = (
        cuts.join(side("first", "l"), ["lang", "first"])
        .join(side("rest", "r"), ["lang", "rest"])
        .withColumn("score", F.expr("(cast(a as decimal(20)) * 2000000) div (cast(l as decimal(20)) + r)"))
        .groupBy("lang", "phrase", "a")
        .agg(F.min(F.struct("score", "cut", "l", "r")).alias("least"))
        .select("lang", "phrase", "a", "least.l", "least.r", "least.score")
    )
    best = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # The best of each of 64 parts come first, so that no task ranks a whole language.
    part = F.pmod(F.hash("phrase"), F.lit(64))
    few = scored.withColumn("rank", F.row_number().over(Window.partitionBy("lang", part).orderBy(*best)))
    ranked = few.where(F.col("rank") <= top).withColumn(
        "rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best)).cast("long")
    )
    words = counts.where("size = 0").select("lang", "n")
    return ranked.where(F.col("rank") <= top).join(words, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
