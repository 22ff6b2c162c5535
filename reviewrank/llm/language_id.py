"""Language identification in two steps: the family first, then the language within it.

Texts become frequencies of hashed byte trigrams. A linear support vector machine per
family, one against the rest, picks the family; within it every pair of languages has a
machine of its own and the majority decides.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewrank.llm.texts import fold, map_texts
from reviewrank.session import materialize

#: Families of languages by ISO 639-1 code. A language that is not listed is a family of its own.
FAMILIES = {
    "Germanic": "af da de en fy is nl no sv yi",
    "Romance": "ca es fr gl it oc pt ro",
    "Slavic": "be bg cs hr mk pl ru sk sl sr uk",
    "Uralic": "et fi hu",
    "Turkic": "az kk tr uz",
    "Indic": "bn gu hi mr ne pa si ur",
}
_FAMILY = {code: family for family, codes in FAMILIES.items() for code in codes.split()}

SIZE = 4096
#: Languages whose whole samples make up one side of a family's machine.
SIDE = 4
_LETTER = regex.compile(r"\p{L}")


def _features(text: str) -> np.ndarray:
    """Square roots of the frequencies of hashed byte trigrams, letters in lower case: a unit vector."""
    b = np.frombuffer((" " + text.lower() + " ").encode("utf-8", "replace"), np.uint8).astype(np.uint32)
    h = (b[:-2] * 0x9E3779B1 + b[1:-1] * 0x85EBCA77 + b[2:] * 0xC2B2AE3D) >> np.uint32(20)
    counts = np.bincount(h, minlength=SIZE)
    return np.sqrt(counts / counts.sum()).astype(np.float32)


def _train(x: np.ndarray, y: np.ndarray, rounds: int = 30, cost: float = 10.0) -> np.ndarray:
    """A linear support vector machine (squared hinge loss) by dual coordinate descent; ``y`` is -1 or 1."""
    order = np.random.default_rng(0)
    # Both sides weigh the same, whatever their numbers.
    slack = 1 / (2 * cost * len(y) / (2 * np.where(y > 0, (y > 0).sum(), (y < 0).sum())))
    x = np.hstack([x, np.ones((len(x), 1), x.dtype)])
    square, alpha, w = np.square(x).sum(1) + slack, np.zeros(len(y)), np.zeros(x.shape[1])
    for _ in range(rounds):
        largest = 0.0
        for i in order.permutation(len(y)):
            gradient = y[i] * (x[i] @ w) - 1 + slack[i] * alpha[i]
            new = max(alpha[i] - gradient / square[i], 0.0)
            if step := new - alpha[i]:
                w += step * y[i] * x[i]
                alpha[i] = new
                largest = max(largest, abs(step))
        if largest < 1e-3:
            break
    return w


@dataclass
class LanguageModel:
    """Machines of the families, and of each pair of languages within a family."""

    families: dict[str, list[str]]
    family: np.ndarray
    pairs: dict[tuple[str, str], np.ndarray]

    def predict(self, x: np.ndarray) -> tuple[list[str], np.ndarray]:
        """The language of each row and a score from 0 to 1."""
        x = np.hstack([x, np.ones((len(x), 1), x.dtype)])
        sure = lambda margin: 1 / (1 + np.exp(-3 * np.clip(margin, -50, 50)))
        margins = x @ self.family.T
        best, names = margins.argmax(1), list(self.families)
        score = sure(margins[np.arange(len(x)), best]) if len(names) > 1 else np.ones(len(x))
        found = np.empty(len(x), object)
        for f, name in enumerate(names):
            rows, languages = np.flatnonzero(best == f), self.families[name]
            votes = np.zeros((len(rows), len(languages)))
            for (a, b), w in self.pairs.items():
                if a in languages:
                    p = sure(x[rows] @ w)
                    # Half a vote each way breaks ties by certainty.
                    votes[:, languages.index(a)] += (p >= 0.5) + p / 1000
                    votes[:, languages.index(b)] += (p < 0.5) + (1 - p) / 1000
                    weakest = np.maximum(p, 1 - p)
                    score[rows] = np.minimum(score[rows], weakest) if len(languages) == 2 else score[rows]
            found[rows] = np.array(languages, object)[votes.argmax(1)]
        return found.tolist(), score


def _machines(langs: list[str]) -> tuple[dict[str, list[str]], list[tuple]]:
    """The families of ``langs``, and who learns what: language, machine, side and share of the language's rows.

    Machine ``family`` tells a family from all others, machine ``a b`` two languages of one family.
    """
    families: dict[str, list[str]] = {}
    for lang in sorted(langs):
        families.setdefault(_FAMILY.get(lang, lang), []).append(lang)
    roles = []
    for name, members in families.items():
        if len(families) > 1:
            # Each side has as many rows as ``SIDE`` languages, however many there are.
            share = lambda n: min(1.0, SIDE / n)
            roles += [(lang, name, 1.0, share(len(members))) for lang in members]
            roles += [(lang, name, -1.0, share(len(langs) - len(members))) for lang in langs if lang not in members]
        for a, b in combinations(members, 2):
            roles += [(a, f"{a} {b}", 1.0, 1.0), (b, f"{a} {b}", -1.0, 1.0)]
    return families, roles


def fit(examples: DataFrame, per_language: int = 500) -> LanguageModel | None:
    """Learn from ``examples`` (``doc_id``, ``text``, ``lang``).

    The machines are fitted on a bounded sample: of each language the ``per_language``
    documents with the smallest hashes of their id. Their whole texts are measured where
    they are read. Each machine is trained in a task of its own, and only the trained
    weights are collected. Without examples there is no model.
    """
    # One share for each language, so that rows are drawn where they are read.
    counts = {r["lang"]: r["count"] for r in examples.groupBy("lang").count().collect()}
    if not counts:
        return None
    shares = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, 2.0 * per_language / n)])
    chance = F.pmod(F.xxhash64(F.col("doc_id"), F.lit(7)), F.lit(1_000_000)) / 1_000_000
    drawn = examples.where(chance < shares[F.col("lang")])

    def start():
        # Openings of texts as well, so that short texts are learned too.
        parts = lambda t: (t, t[: 20 + min(len(t), 4000) // 40])
        return lambda texts: {"x": pa.array([b"".join(_features(p).tobytes() for p in parts(t)) for t in texts], pa.binary())}

    near = map_texts(drawn.select("lang", chance.alias("chance"), "text"), start, "x binary", "lang", "chance")
    place = F.row_number().over(Window.partitionBy("lang").orderBy("chance", "x"))
    near = materialize(near.withColumn("place", place).where(F.col("place") <= per_language))
    families, roles = _machines(sorted(r.lang for r in near.select("lang").distinct().collect()))
    if not roles:
        return LanguageModel(families, np.zeros((1, SIZE + 1)), {})

    def train(table: pa.Table) -> pa.Table:
        table = table.sort_by([("lang", "ascending"), ("place", "ascending")])
        x = np.frombuffer(b"".join(table["x"].to_pylist()), np.float32).reshape(-1, SIZE)
        weights = _train(x, np.repeat(table["side"].to_numpy(), 2))
        return pa.table({"machine": table["machine"].slice(0, 1), "w": pa.array([weights.tobytes()], pa.binary())})

    parts = examples.sparkSession.createDataFrame(roles, "lang string, machine string, side double, share double")
    taught = near.join(F.broadcast(parts), "lang").where(F.col("place") <= F.ceil(F.col("share") * per_language))
    trained = taught.select("machine", "lang", "place", "side", "x").groupBy("machine").applyInArrow(train, "machine string, w binary")
    weights = {r.machine: np.frombuffer(r.w) for r in trained.collect()}
    pairs = {(a, b): weights[f"{a} {b}"] for members in families.values() for a, b in combinations(members, 2)}
    family = np.array([weights[name] for name in families]) if len(families) > 1 else np.zeros((1, SIZE + 1))
    return LanguageModel(families, family, pairs)


def identify_languages(docs: DataFrame, folds: int = 5, held_out: int = 0) -> DataFrame:
    """The language of every whole text: ``doc_id``, ``held_out``, ``lang_pred`` and ``score``.

    Learns from the rows with a ``lang`` outside the fold ``held_out``. ``lang_pred`` is a
    learned language, or ``und`` with score 0 if the text is null, has no letter or no
    language could be learned. Repeated rows are treated alike.
    """
    usable = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull()).where(fold("doc_id", folds) != held_out)
    model = docs.sparkSession.sparkContext.broadcast(fit(usable.select("doc_id", "text", "lang")))

    def start():
        learned = model.value

        def run(texts):
            langs, scores = np.full(len(texts), "und", object), np.zeros(len(texts))
            rows = [i for i, t in enumerate(texts) if learned and t and _LETTER.search(t)]
            for i in range(0, len(rows), 1000):
                part = rows[i : i + 1000]
                langs[part], scores[part] = learned.predict(np.array([_features(texts[r]) for r in part]))
            return {"lang_pred": pa.array(langs, pa.string()), "score": scores}

        return run

    found = map_texts(docs, start, "lang_pred string, score double")
    return found.select("doc_id", F.coalesce(fold("doc_id", folds) == held_out, F.lit(False)).alias("held_out"), "lang_pred", "score")
