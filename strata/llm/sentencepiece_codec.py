"""SentencePiece encoding and decoding as joins.

A text is cut into units that no piece can span. Each of the commonest units is encoded once:
its substrings are joined to the piece table, the matches form a lattice over the unit, and a
higher-order aggregate folds the lattice into one path. The scores of a BPE model are merge
ranks, and the path with the best sum is not the one that the model was trained with. The
fold therefore applies the edges by rank, each where it joins exactly two symbols.

Documents then put their units' ids together. The commonest units are sent to every task. The
others stand in few documents each, and there are too many to send: the task that reads the
document joins their symbols by the same ranks, so neither texts nor rare units are shuffled back.
"""

from __future__ import annotations

import os
import sys
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

from strata.llm.corpus import read_table, written

MODEL_FILE = "piece_bpe_32k.model"
SPACE = "▁"
#: A unit's boundaries are the bits of one long.
MAX_UNIT = 60
#: A symbol is a piece's id or a character's code behind all ids.
SYMBOL_BITS = 21
#: Ranks stand before the place in an array of characters.
PLACE_BITS = 40
#: What two symbols make that no piece joins: ranks behind all others.
NOTHING = 2 ** 62
#: Units that every task gets: this many of the commonest, none longer than MAX_UNIT.
COMMON_UNITS = 2 ** 17
#: Bytes of text whose units a worker holds at a time; a longer text is taken alone.
BYTES_AT_ONCE = 2 ** 20


class PieceModel:
    """The pieces of a SentencePiece model file and the places where no piece can span a text."""

    def __init__(self, path: str):
        with open(path, "rb") as file:
            self.proto = file.read()

    @cached_property
    def library(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self.proto)

    def __getstate__(self) -> dict:
        return {"proto": self.proto}

    @cached_property
    def pieces(self) -> list[tuple[str, int, float]]:
        """(piece, id, score) of the ordinary pieces."""
        m = self.library
        return [(m.id_to_piece(i), i, m.get_score(i)) for i in range(m.get_piece_size())
                if not (m.is_control(i) or m.is_unknown(i) or m.is_byte(i) or m.is_unused(i))]

    @cached_property
    def adjacent(self) -> set[str]:
        """Every two characters that stand side by side in a piece."""
        return {piece[i:i + 2] for piece, _, _ in self.pieces for i in range(len(piece) - 1)}

    @cached_property
    def joins(self) -> tuple[np.ndarray, np.ndarray]:
        """A number for each character, and whether any piece holds two such numbers side by side."""
        letters = sorted(set("".join(self.adjacent)))
        number = np.zeros(sys.maxunicode + 1, "u2")
        number[[ord(c) for c in letters]] = np.arange(1, len(letters) + 1)
        beside = np.zeros((len(letters) + 1, len(letters) + 1), bool)
        for first, second in self.adjacent:
            beside[number[ord(first)], number[ord(second)]] = True
        return number, beside

    def units(self, texts: list[str | None]) -> tuple[pa.Array, np.ndarray]:
        """The texts' units, cut between all characters that no piece joins, and how many stand before the end of each text."""
        # Spaces are marked, and one is put before each text.
        marked = [SPACE + text.replace(" ", SPACE) if text else "" for text in texts]
        ends = np.cumsum(np.fromiter(map(len, marked), int, len(marked)))
        whole = "".join(marked)
        number, beside = self.joins
        numbers = number[np.frombuffer(whole.encode("utf-32-le"), "<u4")]
        cuts = np.ones(len(numbers) + 1, bool)
        cuts[1:-1] = ~beside[numbers[:-1], numbers[1:]]
        cuts[ends] = True
        data = whole.encode()
        # As signed numbers, all bytes of a character but its first are below -64.
        offsets = np.flatnonzero(np.frombuffer(data + b" ", "i1") >= -64)[cuts]
        units = pa.LargeStringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data))
        return units, np.searchsorted(np.flatnonzero(cuts), ends)

    @cached_property
    def symbols(self) -> np.ndarray:
        """The symbol of each character: the id of its piece, or, without one, its code behind all ids."""
        symbols = np.arange(sys.maxunicode + 1) + self.library.get_piece_size()
        for piece, i, _ in self.pieces:
            if len(piece) == 1:
                symbols[ord(piece)] = i
        return symbols

    @cached_property
    def merges(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Every two symbols that make a piece, sorted, and the rank and the id of what they make."""
        ids = {piece: i for piece, i, _ in self.pieces}
        ranks = {score: rank for rank, score in enumerate(sorted({s for _, _, s in self.pieces}, reverse=True))}
        found = []
        for piece, i, score in self.pieces:
            for cut in range(1, len(piece)):
                pair = [int(self.symbols[ord(x)]) if len(x) == 1 else ids.get(x) for x in (piece[:cut], piece[cut:])]
                if None not in pair:
                    found.append((pair[0] << SYMBOL_BITS | pair[1], ranks[score] << PLACE_BITS, i))
        pairs, order, made = np.array([*sorted(found), (NOTHING, NOTHING, -1)]).T.copy()
        return pairs, order, made

    def _made(self, symbols: np.ndarray, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """What the symbols at two places make: its rank with the left place behind it, and its id."""
        pairs, order, made = self.merges
        wanted = symbols[left] << SYMBOL_BITS | symbols[right]
        found = np.searchsorted(pairs, wanted)
        return np.where(pairs[found] == wanted, order[found] + left, NOTHING), made[found]

    def merged(self, units: list[str]) -> list[bytes]:
        """Packed ids of each unit: of all neighbours in it that make a piece, those of the best rank join first."""
        if not units:
            return []
        last = np.cumsum(np.fromiter(map(len, units), int, len(units)))
        n = int(last[-1])
        # The place behind all others stands for what is outside of a unit. No piece has its symbol, nor that of a joined place.
        symbols = np.append(self.symbols[np.frombuffer("".join(units).encode("utf-32-le"), "<u4")], -1)
        before, behind = np.arange(-1, n), np.minimum(np.arange(1, n + 2), n)
        before[np.append(0, last[:-1])] = behind[last - 1] = n
        order, made = self._made(symbols, np.arange(n + 1), behind)
        starts, ends = np.append(0, last[:-1]), last
        while len(starts):
            # Of equal ranks the leftmost is first.
            best = np.minimum.reduceat(order, np.stack([starts, ends], 1).ravel())[::2]
            starts, ends, best = (x[best < NOTHING] for x in (starts, ends, best))
            at = best % 2 ** PLACE_BITS
            joined = behind[at]
            symbols[at], symbols[joined], order[joined] = made[at], -1, NOTHING
            behind[at] = behind[joined]
            before[behind[at]] = at
            for left in (at, before[at]):
                order[left], made[left] = self._made(symbols, left, behind[left])
        return self._packed(symbols[:-1], last)

    def _packed(self, symbols: np.ndarray, ends: np.ndarray) -> list[bytes]:
        """Symbols as ids, a character without a piece as its UTF-8 bytes."""
        size, first_byte = self.library.get_piece_size(), self.library.piece_to_id("<0x00>")
        width = (symbols >= 0).astype(int)
        for code in (0x80, 0x800, 0x10000):
            width += symbols >= size + code
        ids = np.repeat(symbols, width)
        without = "".join(map(chr, (symbols[symbols >= size] - size).tolist()))
        ids[ids >= size] = first_byte + np.frombuffer(without.encode(), "u1").astype(int)
        packed = ids.astype("<i4").tobytes()
        ends = (4 * np.cumsum(width)[ends - 1]).tolist()
        return [packed[a:b] for a, b in zip([0, *ends], ends)]

    def by_library(self, unit: str) -> bytes:
        """Ids of a unit too long for the lattice, packed."""
        # Behind a line feed the library adds no space of its own to the unit.
        return np.asarray(self.library.encode("\n" + unit)[2:], "<i4").tobytes()


def _edge(part: str, edge: Column) -> Column:
    """Edges are longs of rank (25 bits), start (6), end (6) and id + 1 (20), so they sort by rank, then start."""
    shift, bits = {"start": (26, 6), "end": (20, 6), "id": (0, 20)}[part]
    return F.shiftright(edge, shift).bitwiseAND(F.lit(2 ** bits - 1)).cast("int")


def _bit(place: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("long"), place)


def _spans(bounds: Column, edge: Column, symbols: int) -> Column:
    """Whether an edge covers exactly so many of the symbols that `bounds` separates."""
    start, end = _edge("start", edge), _edge("end", edge)
    return ((F.bit_count(bounds.bitwiseAND(_bit(end + 1) - _bit(start))) == symbols + 1)
            & (F.getbit(bounds, start) == 1) & (F.getbit(bounds, end) == 1))


def _merged(edges: Column, length: Column) -> Column:
    """Boundaries left after merging, by rank, each edge that spans exactly two symbols."""
    def merge(bounds: Column, edge: Column) -> Column:
        inner = _bit(_edge("end", edge)) - _bit(_edge("start", edge) + 1)
        return F.when(_spans(bounds, edge, 2), bounds.bitwiseAND(F.bitwise_not(inner))).otherwise(bounds)

    # Edges of one character merge nothing. There is one for each character, and they sort last.
    return F.aggregate(F.slice(F.sort_array(edges), F.lit(1), F.size(edges) - length), _bit(length + 1) - 1, merge)


def encoded_units(units: DataFrame, model: PieceModel) -> DataFrame:
    """(unit, n, ids) for rows (unit, n) with distinct units. A character without a piece becomes its UTF-8 bytes."""
    spark = units.sparkSession
    order = {score: rank for rank, score in enumerate(sorted({s for _, _, s in model.pieces}, reverse=True))}
    # The piece table is as large as the model file, whatever the corpus.
    pieces = F.broadcast(spark.createDataFrame([(p, i, order[s]) for p, i, s in model.pieces], "piece string, id int, rank int"))
    longest = max(len(p) for p, _, _ in model.pieces)
    length = F.length("unit")
    substrings = (units.select("unit", "n", F.explode(F.sequence(F.lit(0), length - 1)).alias("start"))
                  .select("unit", "n", "start", F.explode(F.sequence(
                      F.col("start") + 1, F.least(length, F.col("start") + longest))).alias("end"))
                  .withColumn("piece", F.substring("unit", F.col("start") + 1, F.col("end") - F.col("start"))))
    edge = F.expr("shiftleft(cast(if(end = start + 1, 1 << 24, rank) as bigint), 32) + shiftleft(cast(start as bigint), 26)"
                  " + shiftleft(cast(end as bigint), 20) + coalesce(id, -1) + 1")
    lattice = (substrings.join(pieces, "piece", "left").where("id is not null or end = start + 1")
               .groupBy("unit", "n").agg(F.collect_list(edge).alias("edges")))
    # Without their rank, edges sort by start.
    path = F.sort_array(F.transform(F.filter("edges", lambda e: _spans(F.col("bounds"), e, 1)),
                                    lambda e: e.bitwiseAND(F.lit(2 ** 32 - 1))))
    first_byte = model.library.piece_to_id("<0x00>")

    def ids(step: Column) -> Column:
        code = F.hex(F.substring("unit", _edge("start", step) + 1, F.lit(1)))
        in_bytes = F.transform(F.sequence(F.lit(1), F.length(code), F.lit(2)), lambda i: (
            F.conv(F.substring(code, i, F.lit(2)), 16, 10).cast("int") + first_byte))
        return F.when(_edge("id", step) > 0, F.array(_edge("id", step) - 1)).otherwise(in_bytes)

    return (lattice.withColumn("bounds", _merged(F.col("edges"), length))
            .select("unit", "n", F.flatten(F.transform(path, ids)).alias("ids")))


def _portions(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[str | None]]]:
    """Rows and their texts, so few at a time that their units take a worker little memory."""
    for batch in batches:
        texts = batch["row"].field("text")
        portion = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(), dtype=int) // BYTES_AT_ONCE
        ends = [*(np.flatnonzero(np.diff(portion)) + 1).tolist(), len(batch)]
        for start, end in zip([0, *ends], ends):
            yield batch.slice(start, end - start), texts.slice(start, end - start).to_pylist()


def _count_units(model: Broadcast):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, texts in _portions(batches):
            found = model.value.units(texts)[0].value_counts()
            unit = found.field("values")
            counts = pa.record_batch({"unit": unit.cast(pa.string()), "n": found.field("counts")})
            yield counts.filter(pc.less_equal(pc.utf8_length(unit), MAX_UNIT))
    return count


def _lists(packed: list[bytes]) -> pa.Array:
    """Packed ids as lists."""
    ends = np.cumsum([0, *(len(ids) // 4 for ids in packed)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(packed), "<i4")))


def _common_units(docs: DataFrame, model: PieceModel, model_everywhere: Broadcast) -> tuple[pa.Array, pa.Array]:
    """The commonest units and their ids."""
    counted = written(docs.mapInArrow(_count_units(model_everywhere), "unit string, n long")
                      .groupBy("unit").agg(F.sum("n").alias("n")), "units")
    # Counts fall into a few hundred steps; the cut is the lowest one that leaves few enough units.
    step = F.floor(F.log2("n") * 8)
    sizes = counted.groupBy(step.alias("step")).count().orderBy(F.desc("step")).collect()
    total = np.cumsum([r["count"] for r in sizes])
    lowest = min((r["step"] for r, units in zip(sizes, total) if units <= COMMON_UNITS), default=np.inf)
    best = encoded_units(counted.where(step >= float(lowest)), model).select("unit", "ids").toPandas()
    return pa.array(best["unit"], pa.large_string()), _lists([np.asarray(ids, "<i4").tobytes() for ids in best["ids"]])


def _assemble(model: Broadcast, common: Broadcast):
    def assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common_units, common_ids = common.value
        for batch, texts in _portions(batches):
            units, ends = model.value.units(texts)
            units = units.dictionary_encode()
            place = pc.index_in(units.dictionary, common_units)
            rare = units.dictionary.filter(place.is_null()).to_numpy(zero_copy_only=False).tolist()
            # What no safe place cuts, such as one letter repeated a hundred times.
            known = {u: model.value.by_library(u) for u in rare if len(u) > MAX_UNIT}
            short = [u for u in rare if u not in known]
            known |= zip(short, model.value.merged(short))
            place = pc.replace_with_mask(place, place.is_null(), pa.array(range(len(common_ids), len(common_ids) + len(rare)), pa.int32()))
            found = pa.concat_arrays([common_ids, _lists([known[u] for u in rare])]).take(place.take(units.indices))
            ids = pa.ListArray.from_arrays(found.offsets.take(pa.array([0, *ends])), found.values)
            yield pa.record_batch({"row": batch["row"], "ids": ids})
    return assemble


def encode(docs: DataFrame, model: PieceModel) -> DataFrame:
    """`docs` as `row`, with `ids` array<int>: what the library gives for row.text.

    A null or empty text has no ids. Repeated rows get equal ids, and texts of any length are
    encoded whole.
    """
    context = docs.sparkSession.sparkContext
    model_everywhere = context.broadcast(model)
    common = context.broadcast(_common_units(docs.select(F.struct("text").alias("row")), model, model_everywhere))
    schema = StructType([StructField("row", docs.schema), StructField("ids", ArrayType(IntegerType()))])
    return docs.select(F.struct("*").alias("row")).mapInArrow(_assemble(model_everywhere, common), schema)


def decode(ids: Column, model: PieceModel) -> Column:
    """The text of an array of ids: pieces and bytes joined, marks as spaces, without the first one."""
    library = model.library
    size = library.get_piece_size()
    texts = {i: piece.replace(SPACE, " ").encode() for piece, i, _ in model.pieces}
    codes = [library.id_to_piece(i)[3:5] if library.is_byte(i) else texts.get(i, b"").hex() for i in range(size)]
    table = F.split(F.lit(",".join(codes)), ",")
    text = F.decode(F.unhex(F.array_join(F.transform(ids, lambda i: F.get(table, i)), "")), "UTF-8")
    return F.substring(text, 2, 2 ** 31 - 1)


def _model(folder: str | None = None) -> PieceModel:
    return PieceModel(os.path.join(folder or os.environ["TOKENIZER_DIR"], MODEL_FILE))


def document_pieces(spark: SparkSession, source_dir: str) -> DataFrame:
    """Piece ids of every document, and whether decoding them restores its text."""
    return encode_documents(spark, read_table(spark, source_dir, "documents").select("doc_id", "text"), source_dir)


def encode_documents(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """(doc_id, ids, n_tokens, restored) for each row of `docs`."""
    model = _model()
    original = F.replace(F.coalesce("row.text", F.lit("")), F.lit(SPACE), F.lit(" "))
    return encode(docs.select("doc_id", "text"), model).select(
        "row.doc_id", "ids", F.size("ids").alias("n_tokens"), (decode(F.col("ids"), model) == original).alias("restored"))
