"""Finding benchmark questions in documents, also with other numbers, names or units.

Texts are reduced to templates: numbers, units and names become typed placeholders. The
first word of a sentence may be a name or not, so windows that hold one are read both ways.
Windows of template words are joined by hash between documents and benchmark items. Windows
of placeholders alone would fit any list of numbers or names, so their words are compared
instead, and only for items that have nothing better. Each
value of an item must then stand for one value of the document, and windows that say
otherwise do not count, so a question asked again with new parameters is found and a
chance likeness is not.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewrank.llm.texts import bit_map, map_texts, mapped
from reviewrank.session import materialize

_NUMBER = regex.compile(r"[-+]?[$€£]?\d[\d.,:/]*(?:st|nd|rd|th)?(%?)")
#: Numbers in words. "One" is left out, as it is mostly no number.
NUMBERS = frozenset(
    "two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen eighteen nineteen"
    " twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion dozen half twice".split()
)
_QUANTITY = regex.compile(r"[-+]?[$€£]?\d[\d.,:/]*(\p{L}+)")
_NAME = regex.compile(r"\p{Lu}[\p{L}\p{M}'’-]*\p{Ll}[\p{L}\p{M}'’-]*")
#: Units of measure and currency that may stand for one another.
UNITS = frozenset(
    "mm cm m km in ft yd mi mg g kg lb oz ml l gal s sec min h hr hrs hours minutes seconds days weeks months years"
    " metres meters miles feet inches yards grams kilograms pounds ounces litres liters dollars euros cents mph kmh".split()
)
#: Words that open sentences and are no names.
OPENERS = frozenset(
    "a an the this that these those what which who whom whose when where why how if is are was were do does did can could"
    " will would shall should may might must has have had i you he she it we they there here his her its our their my your"
    " in on at by for from to of with without after before during since until while as so then thus hence and or but not no"
    " all any each every some both either neither one let given suppose assume find".split()
)
_SENTENCE_END = (".", "!", "?", ":")
_EDGES = " .,;:!?\"'()[]{}<>*#%&$|"

#: Words that a window must have besides placeholders, and an item in all.
LITERALS, SHORTEST = 2, 3
_MIX = np.uint64(0x9E3779B97F4A7C15)


class _Codes(dict):
    """Row numbers in ``table``, where each word met has its codes and marks."""

    #: Words from which on a worker forgets those it has met.
    REMEMBERED = 400_000

    def __init__(self) -> None:
        from xxhash import xxh64_intdigest

        super().__init__()
        self._hash = xxh64_intdigest
        self._kinds = [xxh64_intdigest(x) for x in ("<number>", "<unit>", "<quantity>", "<name>")]
        self.slots = np.array(self._kinds, np.uint64)
        self.table = np.zeros((4096, 6), np.uint64)

    def __missing__(self, word: str) -> int:
        at = self[word] = len(self)
        if at == len(self.table):
            self.table = np.concatenate([self.table, np.zeros_like(self.table)])
        self.table[at] = self._codes(word)
        return at

    def _codes(self, word: str) -> tuple[int, int, int, int, bool, bool]:
        """The code inside a sentence, both codes at its start, the word's own, whether it ends a sentence, and whether it is one."""
        core = word.strip(_EDGES)
        lower = core.lower()
        plain = self._hash(lower)
        number, unit, quantity, name = self._kinds
        if core.isalpha():
            slot = number if lower in NUMBERS else unit if lower in UNITS else None
        elif _NUMBER.fullmatch(core):
            slot = number
        else:
            slot = quantity if (joined := _QUANTITY.fullmatch(lower)) and joined[1] in UNITS else None
        if slot:
            codes = (slot, slot, slot)
        else:
            inside = name if core[:1].isupper() and _NAME.fullmatch(core) else plain
            codes = (inside, plain, plain if lower in OPENERS else inside)
        return (*codes, plain, word.endswith(_SENTENCE_END), bool(core))


@lru_cache(maxsize=1)
def _known() -> _Codes:
    """The words that a worker has met. It keeps them for its next tasks."""
    return _Codes()


def _template() -> Callable[[str], tuple[np.ndarray, np.ndarray, list[str]]]:
    """A function from a text to its words and three rows of their codes.

    A word that opens a sentence is itself in the first row, and in the second a name if it may
    be one. In the third row every word is itself.
    """
    known = _known()

    def run(text: str):
        if len(known) > known.REMEMBERED:
            known.clear()
        words = text.split()
        rows = np.fromiter(map(known.__getitem__, words), np.int64, len(words))
        table = known.table[rows]
        real = table[:, 5] == 1
        if not real.all():
            table, words = table[real], [w for w, r in zip(words, real) if r]
        first = np.ones(len(words), bool)
        first[1:] = table[:-1, 4] == 1
        codes = np.vstack([np.where(first, table[:, 1:3].T, table[:, 0]), table[:, 3]])
        slots = np.zeros(codes.shape, bool)
        for slot in known.slots:
            slots |= codes == slot
        return codes, slots, words

    return run


def _windows(codes: np.ndarray, size: int) -> np.ndarray:
    """A hash for each run of ``size`` codes."""
    total = np.full(max(0, len(codes) - size + 1), size, np.uint64)
    for k in range(size if len(total) else 0):
        total = (total ^ codes[k : len(codes) - size + 1 + k]) * _MIX
        total ^= total >> np.uint64(29)
    return total


def template_windows(docs: DataFrame, key: str, size: int, bitmap=None, short: Sequence[int] = ()) -> DataFrame:
    """Windows of every whole text: ``key``, ``window``, ``at`` (its first word), ``size``, ``exact`` and ``slots``
    (placeholder values).

    ``exact`` windows stand for their words. They are given where a window has too few besides
    placeholders, and everywhere in the sizes of ``short``. With ``bitmap``, a broadcast bit
    map of window hashes, other windows are left out.
    """

    def start():
        template = _template()
        wanted = None if bitmap is None else np.frombuffer(bitmap.value, np.uint8)
        fields = pa.struct([("window", pa.int64()), ("at", pa.int32()), ("size", pa.int32()), ("exact", pa.bool_()), ("slots", pa.list_(pa.string()))])

        def rows(text: str) -> list[dict]:
            codes, slots, words = template(text)
            plain, named = _windows(codes[0], size), _windows(codes[1], size)
            filled = np.cumsum(np.pad(slots[:2], ((0, 0), (1, 0))), axis=1)
            telling = filled[:, size:] - filled[:, : len(plain)] <= size - LITERALS
            found = [(0, size, plain, np.flatnonzero(telling[0])), (1, size, named, np.flatnonzero(telling[1] & (plain != named)))]
            if not telling[0].all():
                found.append((2, size, _windows(codes[2], size), np.flatnonzero(~telling[0])))
            found += [(2, n, w, np.arange(len(w))) for n in short for w in [_windows(codes[2], n)]]
            out = []
            for reading, length, windows, at in found:
                if wanted is not None:
                    at = at[mapped(wanted, windows[at])]
                for w, i in zip(windows[at].view(np.int64).tolist(), at.tolist()):
                    values = [words[j].strip(_EDGES).lower() for j in range(i, i + size) if slots[reading, j]] if reading < 2 else []
                    out.append({"window": w, "at": i, "size": length, "exact": reading == 2, "slots": values})
            return out

        return lambda texts: {"windows": pa.array([rows(t or "") for t in texts], pa.list_(fields))}

    found = map_texts(docs, start, "windows array<struct<window: bigint, at: int, size: int, exact: boolean, slots: array<string>>>", key)
    return found.select(key, F.inline("windows"))


def _consistent(windows: list | None) -> list | None:
    """The windows in which each item value stands for the document value that most windows give it."""
    if windows is None:
        return None
    votes = Counter(pair for w in windows for pair in {(s["item"], s["doc"]) for s in w["slots"]})
    chosen: dict[str, str] = {}
    for (item, doc), _ in sorted(votes.items(), key=lambda v: (-v[1], v[0][0] != v[0][1], v[0])):
        chosen.setdefault(item, doc)
    return [w for w in windows if all(chosen[s["item"]] == s["doc"] for s in w["slots"])]


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame, words: int = 5, min_share: float = 0.8) -> DataFrame:
    """Benchmark items that documents hold: ``doc_id``, ``item_id``, ``share`` and ``changed``.

    A document holds an item if it has at least ``min_share`` of the item's template
    windows of ``words`` words. In a stretch, a value of the item stands for one value of the
    document, which several may share; windows with another value are not counted. ``changed``
    says whether any of these values differ. Items with fewer words than a window, and lists
    of numbers or names, are found only word for word, and items with fewer than ``SHORTEST``
    words not at all. Null and empty texts hold nothing and are held by nothing; repeated rows
    count once.
    """
    spark = docs.sparkSession
    short = range(SHORTEST, words)
    windows = materialize(template_windows(benchmark.where("item_id is not null"), "item_id", words, short=short).distinct())
    # Windows in their own words count only where an item has no others: the longest ones it has.
    best = windows.groupBy("item_id").agg(F.min("exact").alias("exact"), F.max("size").alias("size"))
    items = windows.join(best, ["item_id", "exact", "size"])
    lengths = [r.size for r in items.where(F.col("size") < words).select("size").distinct().collect()]
    bitmap = spark.sparkContext.broadcast(bit_map(items.select("window")))
    hits = template_windows(docs.where("doc_id is not null"), "doc_id", words, bitmap, lengths).alias("d")
    sizes = items.groupBy("item_id").agg(F.count_distinct("at").alias("size"))
    met = hits.join(items.alias("i"), "window").select(
        "doc_id",
        "item_id",
        F.col("i.at").alias("at"),
        (F.col("d.at") - F.col("i.at")).alias("shift"),
        F.arrays_zip(F.col("i.slots").alias("item"), F.col("d.slots").alias("doc")).alias("slots"),
    )
    stretches = met.groupBy("doc_id", "item_id", "shift").agg(F.collect_set(F.struct("at", "slots")).alias("windows"))
    pairs = F.array_distinct(F.flatten("windows.slots"))
    conflict = F.size(F.array_distinct(F.transform(pairs, lambda s: s["item"]))) < F.size(pairs)
    # Only stretches with a conflict go through Python.
    settle = F.udf(_consistent, stretches.schema["windows"].dataType, useArrow=True)
    settled = stretches.withColumn("settled", settle(F.when(conflict, F.col("windows"))))
    consistent = settled.select("doc_id", "item_id", F.coalesce("settled", "windows").alias("windows"))
    changed = F.exists(F.flatten("windows.slots"), lambda s: s["item"] != s["doc"])
    shares = consistent.groupBy("doc_id", "item_id").agg(
        F.size(F.array_distinct(F.flatten(F.collect_list("windows.at")))).alias("found"), F.max(changed).alias("changed")
    )
    share = F.col("found") / F.col("size")
    return shares.join(sizes, "item_id").where(share >= min_share).select("doc_id", "item_id", share.alias("share"), "changed")


def contaminated_documents(docs: DataFrame, benchmark: DataFrame, words: int = 5, min_share: float = 0.8) -> DataFrame:
    """One row per document that holds benchmark items: ``doc_id``, ``n_items`` and ``item_ids`` in order."""
    found = find_benchmark_items(docs, benchmark, words, min_share)
    return found.groupBy("doc_id").agg(F.count("*").alias("n_items"), F.sort_array(F.collect_list("item_id")).alias("item_ids"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, words: int = 5, min_share: float = 0.8) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item."""
    found = find_benchmark_items(docs.select("doc_id", "text"), benchmark, words, min_share)
    return docs.join(found.select("doc_id").distinct(), "doc_id", "left_anti")
